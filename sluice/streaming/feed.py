"""Continuous ETL of the clickstream feed: landing folder to date-partitioned Parquet.

Files landing in a folder are picked up by Spark's file stream source, parsed under the layout of
a name file fixed when the stream starts, and appended to Parquet partitioned by event date. The
stream is stateless and append-only: a row lands in the partition of its own event date whenever its
file arrives, so late files need no watermark. The checkpoint records which files each micro-batch
took and the sink's commit log records which output files are complete, so a restart neither loses
nor repeats a file and readers never see a half-written batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.feed import drop_untimed, feed_rows, judged_rows, names_from_lines
from sluice.sources.files import scan_if_exists

DEFAULT_TRIGGER = "30 minutes"


def read_name_file(spark: SparkSession, names_path: str) -> list[str]:
    """Column names of a name file (one small text file), in file order."""
    return names_from_lines([r[0] for r in spark.read.text(names_path).collect()])


def read_feed_stream(spark: SparkSession, landing_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """New files below ``landing_path`` as a stream of text lines (column ``line``)."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_path).withColumnRenamed("value", "line")


def feed_output_schema(names: list[str]) -> T.StructType:
    from sluice.plans.feed import FEED_RENAMES

    return T.StructType(
        [T.StructField("times", T.TimestampNTZType())]
        + [T.StructField(FEED_RENAMES.get(n, n), T.StringType()) for n in names if n != "date_time"]
        + [T.StructField("dateof", T.DateType())])


def start_feed_stream(
    rows: DataFrame,
    out_path: str,
    checkpoint_path: str,
    trigger_interval: str = DEFAULT_TRIGGER,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append parsed rows to Parquet partitioned by ``dateof``.

    With ``available_now`` the stream processes every file present and stops (a drain); otherwise
    it polls for new files every ``trigger_interval`` until stopped.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).partitionBy("dateof"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger_interval)
    return writer.start(out_path)


def stream_clickstream(
    spark: SparkSession,
    landing_path: str,
    names_path: str,
    out_path: str,
    checkpoint_path: str,
    drop_rows_without_time: bool = False,
    available_now: bool = False,
    trigger_interval: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the feed ETL: schema from the name file, strict event times, browser renamed.

    Rows without a usable time are kept unless ``drop_rows_without_time``.
    """
    names = read_name_file(spark, names_path)
    rows = feed_rows(read_feed_stream(spark, landing_path, max_files_per_trigger), names)
    if drop_rows_without_time:
        rows = drop_untimed(rows)
    return start_feed_stream(rows, out_path, checkpoint_path, trigger_interval, available_now)


def read_feed_output(spark: SparkSession, out_path: str, names: list[str]) -> DataFrame:
    """The committed content of a feed output folder, read in batch."""
    schema = feed_output_schema(names)
    return spark.read.schema(schema).parquet(out_path).select(*schema.fieldNames())


def run_until_stopped(spark: SparkSession, landing_path: str, names_path: str, out_path: str,
                      checkpoint_path: str) -> None:
    """Entry point for a long-running deployment: poll every 30 minutes until the query stops."""
    stream_clickstream(spark, landing_path, names_path, out_path, checkpoint_path).awaitTermination()


def _write_batch_partials(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting the batch's own folder makes a replayed batch replace itself.
        batch.groupBy("dateof", "web_browser", "visitor_id").agg(F.count(F.lit(1)).alias("hits")) \
            .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return write


def stream_daily_counts(
    spark: SparkSession,
    landing_path: str,
    names_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    trigger_interval: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain per-day, per-browser partial counts as feed files land.

    Each micro-batch is parsed once and writes its hits per day, browser and visitor into a folder
    named by batch id, which it replaces if it is replayed after a restart.
    :func:`read_daily_counts` combines these partials, so counts are current after every batch
    without re-reading the raw feed.
    """
    names = read_name_file(spark, names_path)
    rows = feed_rows(read_feed_stream(spark, landing_path, max_files_per_trigger), names)
    writer = (rows.writeStream.foreachBatch(_write_batch_partials(out_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Hits and distinct visitors per (dateof, web_browser) from the stream's partials."""
    partials = spark.read.schema(
        "dateof date, web_browser string, visitor_id string, hits long, batch long").parquet(out_path)
    visitors = partials.groupBy("dateof", "web_browser", "visitor_id").agg(F.sum("hits").alias("hits"))
    return visitors.groupBy("dateof", "web_browser").agg(
        F.sum("hits").alias("hits"), F.count("visitor_id").alias("visitors"))


def _write_unseen(out_path: str, schema: T.StructType):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, rows = batch.sparkSession, batch.distinct()
        # One value for each calendar day; only these partitions of earlier batches can hold copies.
        days = [row[0] for row in rows.select("dateof").distinct().collect()]
        day = F.col("dateof").isin([d for d in days if d is not None])
        stored = scan_if_exists(spark, out_path, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
        earlier = stored.where((F.col("batch") < batch_id) & (day | F.col("dateof").isNull() if None in days else day))
        same = [rows[c].eqNullSafe(earlier[c]) for c in rows.columns]
        # A batch that is replayed after a restart replaces what it wrote before.
        (rows.join(earlier, reduce(Column.__and__, same), "left_anti")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dateof")
         .parquet(f"{out_path}/batch={batch_id}"))

    return write


def stream_unique_hits(
    spark: SparkSession,
    landing_path: str,
    names_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    trigger_interval: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The feed ETL for a source that resends lines: rows equal in all columns are stored once.

    A copy may come in any file and any time later, so each batch is compared with what the table
    already holds for its days. Read the table with :func:`read_feed_output`.
    """
    names = read_name_file(spark, names_path)
    rows = feed_rows(read_feed_stream(spark, landing_path, max_files_per_trigger), names)
    writer = (rows.writeStream.foreachBatch(_write_unseen(out_path, feed_output_schema(names)))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _write_sorted_out(out_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # One pass writes both kinds of lines; a batch that is replayed replaces what it wrote before.
        (batch.withColumn("quarantined", F.col("problem").isNotNull())
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("quarantined", "dateof")
         .parquet(f"{out_path}/batch={batch_id}"))

    return write


def stream_with_quarantine(
    spark: SparkSession,
    landing_path: str,
    names_path: str,
    out_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    trigger_interval: str = DEFAULT_TRIGGER,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The feed ETL that sets lines with a problem aside instead of storing half-empty rows.

    Every line that is not blank ends up either in :func:`read_accepted` or in :func:`read_quarantine`.
    """
    names = read_name_file(spark, names_path)
    rows = judged_rows(read_feed_stream(spark, landing_path, max_files_per_trigger), names)
    writer = (rows.writeStream.foreachBatch(_write_sorted_out(out_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _read_sorted_out(spark: SparkSession, out_path: str, names: list[str], quarantined: bool) -> DataFrame:
    schema = T.StructType(feed_output_schema(names).fields + [
        T.StructField("problem", T.StringType()), T.StructField("line", T.StringType()),
        T.StructField("batch", T.LongType()), T.StructField("quarantined", T.BooleanType())])
    return scan_if_exists(spark, out_path, schema).where(F.col("quarantined") == quarantined)


def read_accepted(spark: SparkSession, out_path: str, names: list[str]) -> DataFrame:
    """The feed rows that have no problem."""
    return _read_sorted_out(spark, out_path, names, False).select(*feed_output_schema(names).fieldNames())


def read_quarantine(spark: SparkSession, out_path: str, names: list[str]) -> DataFrame:
    """``line`` and ``problem`` of what was set aside, to be repaired and sent again in a new file."""
    return _read_sorted_out(spark, out_path, names, True).select("line", "problem")
