"""Spark jobs that sync a data lake with its source databases and monitor the surrounding platform."""

__version__ = "0.1.0"
