"""Column expressions used by the operators; all are native Spark functions, no Python UDFs."""
