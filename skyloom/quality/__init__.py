"""Data quality checks. Each check returns all of the violations it finds."""
