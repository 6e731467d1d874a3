"""Readers and writers for text exports, Parquet tables, reports, SQL views and incrementally loaded tables."""
