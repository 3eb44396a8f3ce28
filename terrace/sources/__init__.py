"""Readers and writers for CSV deliveries, API pages, databases, Parquet and scratch directories."""
