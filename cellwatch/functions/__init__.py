"""Column expressions.  Each function returns a ``Column`` built only from
Spark's built-in functions, so it runs inside whole-stage code generation and
works the same on batch and streaming DataFrames."""
