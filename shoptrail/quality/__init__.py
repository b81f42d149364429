"""Data quality checks on the logs and their loads, covering received, missing and dropped data."""
