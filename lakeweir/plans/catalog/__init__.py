"""Plans for the asset catalog, lineage and search."""
