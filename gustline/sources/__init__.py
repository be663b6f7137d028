"""Readers and writers: Parquet tables, raw CSV exports, saved reports."""
