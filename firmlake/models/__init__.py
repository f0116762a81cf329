"""The registry's tables as lazy DataFrames: staging, per-company aggregates, marts and history."""
