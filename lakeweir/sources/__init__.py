"""Readers and writers for databases, message logs, lake tables and shared scratch space."""
