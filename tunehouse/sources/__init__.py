"""Data source readers for input tables, files under a key prefix, and JSON Lines records."""
