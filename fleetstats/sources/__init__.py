"""Readers of the raw feeds: Parquet, CSV, collector exports, JDBC, monitoring history and shipped log lines."""
