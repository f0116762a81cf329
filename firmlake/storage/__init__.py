"""Storage layer: versioned Parquet tables, their physical layout and shared scratch space."""
