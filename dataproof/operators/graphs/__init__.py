"""Lineage analysis and graph algorithms, implemented as iterative joins on an edge table."""
