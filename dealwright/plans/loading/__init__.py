"""CSV export ingestion and the full refresh pipeline."""
