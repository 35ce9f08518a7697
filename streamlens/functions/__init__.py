"""Column expressions. Every function here returns a ``Column`` built from
Spark's native functions, so it runs inside whole-stage code generation."""
