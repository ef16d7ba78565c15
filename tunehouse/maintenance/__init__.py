"""Incremental table maintenance. Merging an incoming batch is idempotent."""
