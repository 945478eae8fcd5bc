"""Column expressions for money, time, identifiers and CSV text, all from built-in functions."""
