"""Storage layer: zones of Parquet tables, JSON exports and scratch space on shared storage."""
