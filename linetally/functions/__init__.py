"""Column expressions: tokenizing, word normalization, field parsing and number formatting."""
