"""Split a raw sheet into approved and rejected lines: staging, type conversion, deduplication and validation."""
