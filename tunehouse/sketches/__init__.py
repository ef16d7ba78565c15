"""Approximate aggregations using bounded-size sketches, for metrics that are expensive to compute exactly."""
