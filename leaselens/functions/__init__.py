"""Column expressions. Nothing in this package runs a Spark job."""
