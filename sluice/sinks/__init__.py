"""Writers: CSV, Parquet, save modes, partitioned and bucketed tables, catalog tables and views."""
