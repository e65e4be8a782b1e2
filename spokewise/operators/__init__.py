"""DataFrame operators not built into Spark, designed to handle skew where one key has a third of the rows."""
