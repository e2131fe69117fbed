"""Readers and writers: Parquet tables, raw CSV folders, incremental tables and saved models."""
