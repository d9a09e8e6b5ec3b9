"""Transaction-risk analytics for a retail bank, written as plain PySpark jobs."""
