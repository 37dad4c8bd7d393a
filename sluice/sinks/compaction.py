"""Merging the small files that frequent appends leave in a partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_FILE = 1_000_000


def _file_counts(table: DataFrame, by: str) -> DataFrame:
    files = table.groupBy(by, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(by).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def compact_partitions(spark: SparkSession, source: str, target: str, by: str, schema: T.StructType | None = None,
                       rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Copy the Parquet table at ``source``, partitioned by ``by``, to ``target`` with few files.

    Every row is kept as it is. ``source`` stays untouched and readers move to ``target``, a new folder,
    once this returns; after a crash midway, run it again with another folder. A partition gets at most
    one file for each ``rows_per_file`` rows, and never more than it had. Returns ``by``, ``rows``,
    ``files_before`` and ``files_after`` of each partition, NULL included.
    """
    read = spark.read.schema(schema) if schema else spark.read
    table = read.parquet(source)
    before = _file_counts(table, by)
    wanted = before.select(F.col(by).alias("_by"),
                           F.least(F.ceil(F.col("rows") / rows_per_file), "files").alias("_files"))
    # A row's place in its file decides, so a task that runs again deals the same rows.
    place: Column = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    (table.select(*table.columns, place.alias("_place"))
     .join(wanted, F.col(by).eqNullSafe(F.col("_by")))
     .repartition(by, F.pmod("_place", "_files")).select(*table.columns)
     .write.partitionBy(by).parquet(target))
    merged = _file_counts(spark.read.schema(table.schema).parquet(target), by)
    none = F.lit(0).cast("long")
    both = (before.select(by, none.alias("rows"), F.col("files").alias("files_before"), none.alias("files_after"))
            .unionByName(merged.select(by, "rows", none.alias("files_before"), F.col("files").alias("files_after"))))
    return both.groupBy(by).agg(*(F.sum(c).alias(c) for c in ("rows", "files_before", "files_after")))
