"""Readers and writers for CSV deliveries, Parquet folders and relational databases."""
