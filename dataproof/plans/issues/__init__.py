"""Ingesting, embedding and deduplicating issue reports."""
