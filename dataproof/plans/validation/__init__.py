"""Completeness, validity and uniqueness checks for individual tables."""
