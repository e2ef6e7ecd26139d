"""Column expressions. Nothing here reads data or triggers a Spark job."""
