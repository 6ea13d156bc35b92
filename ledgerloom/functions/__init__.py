"""Column expressions used by the loaders and reports; all run inside Spark's generated code."""
