"""Models that are trained and applied with Spark aggregations and MLlib."""
