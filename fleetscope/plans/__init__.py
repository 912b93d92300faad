"""Batch jobs: ingestion, history storage and retention, and the result-table refresh."""
