"""Pure column expressions built from Spark functions, usable in both batch and streaming queries."""
