"""Column expressions for type parsing, name normalization, wall-clock arithmetic and CSV."""
