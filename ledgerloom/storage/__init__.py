"""Store results as Parquet tables with atomic refreshes, so readers never see a partial write."""
