"""Writers for record tables, update logs and reports."""
