"""Column expressions for collations, keyword patterns, names and text metrics."""
