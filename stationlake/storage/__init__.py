"""Storage layer: the shared scratch directory, partitioned Parquet tables and exports."""
