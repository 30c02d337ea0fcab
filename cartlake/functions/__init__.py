"""Column expressions: time labels, exact money, brand keys, raw-field parsing."""
