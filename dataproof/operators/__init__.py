"""DataFrame transformations that depend on columns but not on where tables are stored."""
