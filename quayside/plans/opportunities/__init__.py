"""Sales opportunities: an SCD Type 2 dimension loaded from full extracts, and reports on its history."""
