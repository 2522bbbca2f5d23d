"""Readers: Parquet tables, JDBC tables and queries, report CSV lines, the patient API."""
