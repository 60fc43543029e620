"""Plans for snapshots, source metadata, table maintenance and test data."""
