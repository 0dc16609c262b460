"""Star schema storage and maintenance: dimensions, fact table, quarantine, batch summary and run log."""
