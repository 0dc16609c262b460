"""Column expressions for string cleaning, type conversion, calendar attributes and decimal arithmetic."""
