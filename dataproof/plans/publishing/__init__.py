"""Data ingestion and publishing: CSV, quality gates, quarantine and partition refreshes."""
