"""What the corpus operators share: array helpers for tasks and a few exchanges between them."""
