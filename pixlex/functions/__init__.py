"""Column expressions, and the small NumPy helpers that operators call inside Spark tasks."""
