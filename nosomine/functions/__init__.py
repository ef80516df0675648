"""Column expressions for text, name similarity and statistics."""
