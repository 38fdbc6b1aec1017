"""Data quality checks for source issues that would make the published metrics incorrect."""
