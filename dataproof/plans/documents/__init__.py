"""Listing, reading and enriching documents."""
