"""Sinks: published Parquet tables, CSV deliveries and scratch storage on the shared file system."""
