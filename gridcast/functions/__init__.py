"""Column expressions and small per-batch helpers used inside operators."""
