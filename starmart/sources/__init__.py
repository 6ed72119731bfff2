"""Readers and writers for CSV deliveries, Parquet directories and the warehouse layers."""
