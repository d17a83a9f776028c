"""Column expressions. All are built from native Spark functions and propagate nulls."""
