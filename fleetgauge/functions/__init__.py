"""Column expressions. Nothing here shuffles data or starts a Spark job."""
