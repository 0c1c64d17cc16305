"""Readers and writers: Parquet star, CSV, raw on-time text, JDBC, snapshots and reports."""
