"""Graph analytics for songs and artists."""
