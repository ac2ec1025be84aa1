"""Column expressions that use only Spark built-in functions and work in both batch and streaming queries."""
