"""Vector similarity search that avoids all-pairs comparison."""
