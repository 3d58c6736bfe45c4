"""Column expressions for field parsing, deterministic sampling and classification metrics."""
