"""Column functions, all implemented as native Spark expressions."""
