"""Data quality checks and the writes gated on their results."""
