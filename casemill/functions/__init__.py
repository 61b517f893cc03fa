"""Column expressions for text, dates, paths and labels, using only Spark built-in functions."""
