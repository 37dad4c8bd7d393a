"""The clickstream landing area read from real folders of files.

Builds the three tables :mod:`sluice.plans.landing` works on - listing, header texts and data
lines - from object-store or file-system folders:

* the listing comes from Spark's ``binaryFile`` source with only metadata columns selected, so no
  file content is read;
* header files are small and read whole (``wholetext``), one row per file;
* data lines are read with the text source (gzip is decompressed transparently, one task per
  compressed file), tagged with their file name through the ``_metadata`` column.

Any Hadoop-readable URI works (``s3a://``, ``abfss://``, ``gs://``, ``file:``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.landing import DATA_BUCKET, HEADER_BUCKET


def list_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """``(object_key, bucket, size_bytes, last_modified)`` for every file directly in ``root``.

    Hidden files (names starting with ``_`` or ``.``) and empty files are left out by Spark's file
    listing.
    """
    files = spark.read.format("binaryFile").load(root)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("object_key"),
        F.lit(bucket).alias("bucket"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    )


def landing_listing(spark: SparkSession, data_root: str, headers_root: str) -> DataFrame:
    """Listing of the data bucket and the header bucket together."""
    return list_objects(spark, data_root, DATA_BUCKET).unionByName(
        list_objects(spark, headers_root, HEADER_BUCKET))


def header_texts(spark: SparkSession, headers_root: str) -> DataFrame:
    """``(object_key, content)``: the whole text of each header file."""
    return spark.read.text(headers_root, wholetext=True).select(
        F.col("_metadata.file_name").alias("object_key"), F.col("value").alias("content"))


def data_lines(spark: SparkSession, data_root: str, glob: str = "hit_data_*.tsv.gz") -> DataFrame:
    """``(object_key, line)``: one row per line of every data file matching ``glob``.

    The glob keeps partial uploads and manifests from being read at all.
    """
    return spark.read.option("pathGlobFilter", glob).text(data_root).select(
        F.col("_metadata.file_name").alias("object_key"), F.col("value").alias("line"))
