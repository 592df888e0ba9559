"""Column expressions: text, parsing, rounding, statistics and per-stock windows."""
