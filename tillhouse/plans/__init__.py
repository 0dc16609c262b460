"""End-to-end jobs, each a fixed sequence of writes to a warehouse."""
