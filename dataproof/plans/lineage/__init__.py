"""Data quality analysis across the asset lineage graph."""
