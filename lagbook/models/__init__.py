"""Statistical models. Aggregation and scoring run in Spark; only parameters reach the driver."""
