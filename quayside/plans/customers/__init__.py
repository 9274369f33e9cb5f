"""The customer SCD2 dimension: incremental merges, data quality checks and joins."""
