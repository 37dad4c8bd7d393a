"""Readers: files in every CSV/TSV parse mode, text, Parquet and XML, the landing area, input tables."""
