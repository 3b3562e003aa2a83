"""Column expressions: time and number parsing, strict JSON, measures and freshness labels."""
