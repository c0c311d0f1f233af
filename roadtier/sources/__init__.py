"""Readers and writers: Parquet tables and tiers, landing CSV files and lines."""
