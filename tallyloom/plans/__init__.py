"""End-to-end pipelines: ingestion, resumable ingestion and the period close."""
