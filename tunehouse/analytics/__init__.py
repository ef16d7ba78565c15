"""Reports on songs, artists, listeners and traffic, computed from the staging tables."""
