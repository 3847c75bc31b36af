"""Data quality checks on the source tables, for issues that would otherwise silently affect study results."""
