"""Models of listeners, songs and load. Predictive models are trained only on events before a cutoff."""
