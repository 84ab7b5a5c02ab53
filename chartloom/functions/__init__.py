"""Column expressions for parsing, escaping and rounding values."""
