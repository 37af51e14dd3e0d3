"""Readers and writers: Parquet tables, JDBC warehouse, topic logs and the HTTP price feed."""
