"""Data quality checks for load errors, type conversions, key integrity and catalog matching."""
