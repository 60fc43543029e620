"""Deterministic test data: tables that conform to a column catalog, and valid change logs for them."""
