"""Warehouse jobs for loading staging tables, building the star schema, reporting and publishing."""
