"""Column-level building blocks: strict casts, quality rules and JSON helpers."""
