"""Data quality checks for the feeds: validation, deduplication, profiling, delivery health and tracking errors."""
