"""Column-level building blocks: missing-value tests, keyed random draws and
closed-form statistical functions, all as native Spark expressions."""
