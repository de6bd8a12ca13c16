"""Storage layer: the warehouse's Parquet tables and shared scratch space."""
