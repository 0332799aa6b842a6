"""Ingest issue reports from raw API responses and detect likely duplicates."""
