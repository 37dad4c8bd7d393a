"""Writers: CSV, Parquet, save modes, partitioned and bucketed layouts, catalog tables, views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAVE_MODES = ("append", "overwrite", "errorifexists", "error", "ignore")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", date_format: str = "yyyy-MM-dd",
              header: bool = True, rows_per_file: int = 0) -> None:
    """Write headed CSV that reads back unchanged with :func:`sluice.sources.files.scan_csv`.

    Quotes inside values are doubled, leading and trailing spaces are kept, NULL is an empty
    field and the empty string is written as ``""``. ``rows_per_file`` starts a new file after so many
    rows; 0 sets no limit.
    """
    (df.write.mode(mode)
       .option("header", header)
       .option("dateFormat", date_format)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("emptyValue", '""')
       .option("maxRecordsPerFile", rows_per_file)
       .csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", codec: str = "snappy") -> None:
    """Parquet output compressed with ``codec`` (``snappy``, ``gzip``, ``zstd``, ...)."""
    df.write.mode(mode).parquet(path, compression=codec)


def write_with_mode(df: DataFrame, path: str, fmt: str, mode: str) -> None:
    """Write in ``fmt`` under a save mode: append, overwrite, errorifexists (error) or ignore."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.mode(mode).format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "append",
                      dynamic_overwrite: bool = False, rebalance: bool = False) -> None:
    """Write one directory per value of ``by``.

    With ``rebalance`` rows are first shuffled on the partition columns (adaptive execution splits
    large ones), so each task writes few directories; that costs a full shuffle and pays off only
    when every task would otherwise hold many partition values. With ``dynamic_overwrite`` an
    overwrite replaces only the partitions present in ``df``.
    """
    by = list(by)
    source = df.hint("rebalance", *by) if rebalance else df
    writer = source.write.mode(mode).partitionBy(*by)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, n: int, by: Sequence[str],
                   sort_by: Sequence[str] = (), mode: str = "overwrite", path: str | None = None,
                   files_per_bucket: int = 4) -> None:
    """Save a catalog table hash-bucketed into ``n`` buckets, sorted within each file.

    Later joins and aggregates on ``by`` read the buckets without a shuffle. Rows are dealt by bucket
    first, so a bucket has at most ``files_per_bucket`` files however many tasks there are, and a
    bucket with a very frequent key is written by as many tasks.
    """
    bucket = F.pmod(F.hash(*by), F.lit(n))
    part = F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket))
    writer = df.repartition(bucket, part).write.mode(mode).format("parquet").bucketBy(n, *by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_table(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> None:
    """Create or replace a catalog table (Parquet)."""
    writer = df.write.mode(mode).format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def query_view(spark: SparkSession, df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return spark.sql(sql)
