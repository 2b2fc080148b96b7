"""Structured Streaming jobs for ingestion, quality checks and star schema loads that resume from checkpoints."""
