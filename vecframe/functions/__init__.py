"""Column expressions: strict parsing, arithmetic, strings, arrays and SQL functions."""
