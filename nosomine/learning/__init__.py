"""Models trained on the corpus and its annotations."""
