"""Cross-system accuracy and consistency checks for replicas and ledgers."""
