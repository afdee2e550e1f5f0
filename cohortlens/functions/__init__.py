"""Column expressions for score rules, numbers, CSV text and paths, using built-in Spark functions."""
