"""The asset catalog: crawl ingestion, lineage and search indexes."""
