"""Column expressions that use only Spark built-in functions and run in generated code."""
