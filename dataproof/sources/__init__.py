"""Readers and writers for platform tables, CSV files, document folders and result tables."""
