"""Composed jobs (bronze, silver, gold, full run) and the named queries."""
