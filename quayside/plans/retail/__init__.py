"""Point-of-sale pipelines: the daily batch, sales mart, reports, data quality checks, models and streams."""
