"""Readers for sales sheets, delivered files and stored tables. Schemas are never inferred."""
