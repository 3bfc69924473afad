"""Models trained on the corpus to replace static word lists and rate-limited services."""
