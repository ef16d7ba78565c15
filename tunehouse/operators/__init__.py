"""DataFrame operators not built into Spark, designed to stay parallel under heavy key skew."""
