"""Load validation checks and reconciliation reports that explain differences between source and warehouse data."""
