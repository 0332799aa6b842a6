"""Timeliness checks based on the event log rather than the data itself.

`as_of` is always passed explicitly, never read from the wall clock, so results are reproducible.
"""
