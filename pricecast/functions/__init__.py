"""Column expressions: calendar parts, categories, split keys, message codec."""
