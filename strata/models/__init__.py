"""Models trained with Spark MLlib on the jobs' silver data."""
