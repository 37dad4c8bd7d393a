"""Incremental clickstream ingest into one date-partitioned Parquet table, with an outcome ledger.

One run:

1. lists the data objects and derives each file's stamp (``file_key``);
2. keeps files the ledger does not know (anti join; optionally retrying files only ever skipped);
3. pairs each with the header file of the same stamp; a file without a usable header is skipped;
4. freezes that per-file plan with ``checkpoint()`` so later steps see the same files even though
   the ledger changes during the run;
5. splits the lines of loadable files by their own headers (one pass, no per-layout scans) and
   writes them to the run's own folder, partitioned by ``dateof`` inside;
6. appends one ledger row per considered file: ``loaded`` with its header width, or ``skipped``.

A run's number follows from the ledger, so a rerun after a crash between the data write and the
ledger append replaces the folder of the failed run as a whole, whichever files it considers. The
number of folders depends on runs and dates, not on files. Readers take only the runs that the ledger
lists, so rows of a run that crashed are never seen. Files with different layouts land in one table;
reading it back with the declared schema gives NULL for columns a file lacks. A run with nothing new
writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.scalars import parse_int
from sluice.operators.joins import pending_files
from sluice.plans.hits import HITS_CTE_SQL, parsed_hits
from sluice.plans.landing import (HIT_COLUMNS, column_positions, data_files, header_layouts,
                                  match_headers, split_fields, with_times)
from sluice.session import fresh_path, fresh_table_name, work_root
from sluice.sinks.writers import write_bucketed
from sluice.sources.files import partition_sizes, scan_if_exists
from sluice.sources.tables import read_table

HIT_TABLE_SCHEMA = T.StructType(
    [T.StructField("times", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in HIT_COLUMNS]
    + [T.StructField("dateof", T.DateType()), T.StructField("file_key", T.StringType())])

HIT_TABLE_COLUMNS = tuple(f.name for f in HIT_TABLE_SCHEMA.fields)

LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_columns", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


@dataclass
class IngestResult:
    """What one ingest run did. ``appended`` is None when no file was new."""

    run_id: int | None
    outcomes: DataFrame | None
    appended: DataFrame | None

    @property
    def header_widths(self) -> DataFrame | None:
        """Column count of each loaded file's header."""
        if self.outcomes is None:
            return None
        return self.outcomes.where(F.col("status") == "loaded").select("path", "n_columns")


def plan_ingest(listing: DataFrame, headers: DataFrame, ledger: DataFrame,
                retry_skipped: bool = False) -> DataFrame:
    """Per considered data file: path, object key, stamp, header names (NULL when unusable), status."""
    files = pending_files(data_files(listing), ledger, retry_skipped)
    matched = match_headers(files, header_layouts(headers))
    return matched.withColumn(
        "status", F.when(F.col("names").isNotNull(), F.lit("loaded")).otherwise(F.lit("skipped")))


def read_hit_table(spark: SparkSession, path: str, ledger: DataFrame) -> DataFrame:
    """The ingested table with every known column and ``run_id``; columns a file lacks read as NULL.

    Only runs that ``ledger`` lists count: what a crashed run left behind stays invisible. Before the first
    run there are no rows.
    """
    stored = scan_if_exists(spark, path, T.StructType(
        [*HIT_TABLE_SCHEMA.fields, T.StructField("run_id", T.LongType())]))
    runs = ledger.where("status = 'loaded'").select("run_id").distinct()
    return stored.join(runs, "run_id", "left_semi").select(*HIT_TABLE_COLUMNS, "run_id")


def ingest_run(
    spark: SparkSession,
    listing: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    out_path: str,
    ledger_path: str,
    retry_skipped: bool = False,
) -> IngestResult:
    """Load every new data file under its own header and record each considered file's outcome.

    ``ledger`` holds earlier outcomes; new outcomes are appended to the Parquet table at
    ``ledger_path`` (usually the table ``ledger`` was read from). Returns the run's outcomes and the
    rows it appended, read back from ``out_path``. ``out_path`` must belong to that ledger alone.
    """
    work_root(spark)
    plan = plan_ingest(listing, headers, ledger, retry_skipped)
    # Freeze the plan: the ledger is appended to below, which would change a recomputation.
    plan = plan.checkpoint(eager=True)
    if plan.isEmpty():
        return IngestResult(None, None, None)

    last = ledger.agg(F.max("run_id")).collect()[0][0]
    run_id = (last or 0) + 1

    loaded = plan.where(F.col("status") == "loaded")
    positions = column_positions(header_layouts(headers), loaded)
    rows = with_times(split_fields(lines, positions), HIT_COLUMNS)
    # No shuffle before the write: lines of one file sit in few tasks and cover few dates, so the
    # load stays a map-only job that writes few files.
    run_path = f"{out_path}/run_id={run_id}"
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("dateof").parquet(run_path))

    outcomes = plan.select(
        "path", "file_key", "status",
        F.when(F.col("status") == "loaded", F.col("n_columns")).cast("int").alias("n_columns"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.localtimestamp().alias("recorded_at"))
    outcomes.write.mode("append").parquet(ledger_path)

    appended = spark.read.schema(HIT_TABLE_SCHEMA).parquet(run_path).select(*HIT_TABLE_COLUMNS)
    return IngestResult(run_id, outcomes, appended)


def reload_hits(spark: SparkSession, listing: DataFrame, headers: DataFrame, lines: DataFrame,
                ledger: DataFrame, out_path: str, ledger_path: str) -> IngestResult:
    """Load again what ``ledger`` records as loaded, into a new table with a ledger of its own.

    For a table that was lost or is to be rebuilt. Each file is loaded once, however often it is recorded.
    """
    loaded = ledger.where("status = 'loaded'").select("path").distinct()
    files = listing.withColumn("path", F.concat_ws("/", "bucket", "object_key")).join(loaded, "path", "left_semi")
    return ingest_run(spark, files.select(*listing.columns), headers, lines, ledger.limit(0), out_path, ledger_path)


def empty_hits(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HIT_TABLE_SCHEMA)


def _ingest_from_tables(spark: SparkSession, root: str, out_path: str, retry_skipped: bool = False) -> DataFrame:
    listing = read_table(spark, root, "landing_objects")
    headers = read_table(spark, root, "header_texts")
    lines = read_table(spark, root, "hit_lines")
    ledger = read_table(spark, root, "ingest_ledger")
    result = ingest_run(spark, listing, headers, lines, ledger,
                        out_path, fresh_path(spark, "ingest-ledger"), retry_skipped)
    return result.appended if result.appended is not None else empty_hits(spark)


def ingest_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """One ingest run against the landing tables and ledger below ``root``; the appended rows."""
    return _ingest_from_tables(spark, root, fresh_path(spark, "hits-table"))


def ingest_retry_skipped(spark: SparkSession, root: str) -> DataFrame:
    """An ingest run that also reconsiders files only ever recorded as skipped."""
    return _ingest_from_tables(spark, root, fresh_path(spark, "hits-table"), retry_skipped=True)


def hit_storage_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes of each date partition after an ingest run, to find days to merge or move."""
    out = fresh_path(spark, "hits-table")
    if _ingest_from_tables(spark, root, out).isEmpty():
        return spark.createDataFrame([], "dateof date, files long, bytes long, largest_bytes long")
    return partition_sizes(spark, out, "dateof").withColumn("dateof", F.col("dateof").cast("date"))


# ------------------------------------------------------------------ ledger reconciliation

def reconcile(ledger: DataFrame, listing: DataFrame, bucket: str = "hits") -> DataFrame:
    """Object keys whose count of ``loaded`` ledger entries differs from their count in the listing.

    Both sides are tagged and aggregated together in one pass (no join): ``side`` names the
    side holding the key more often and ``excess`` the difference.
    """
    prefix = bucket + "/"
    left = ledger.where(F.col("status") == "loaded").select(
        F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("object_key"), F.lit(1).alias("d"))
    right = listing.where(F.col("bucket") == bucket).select("object_key", F.lit(-1).alias("d"))
    counts = left.unionByName(right).groupBy("object_key").agg(F.sum("d").alias("diff"))
    return counts.where(F.col("diff") != 0).select(
        "object_key",
        F.when(F.col("diff") > 0, F.lit("ledger")).otherwise(F.lit("listing")).alias("side"),
        F.abs("diff").cast("long").alias("excess"))


def reconcile_ledger_listing(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(read_table(spark, root, "ingest_ledger"),
                     read_table(spark, root, "landing_objects"))


# ------------------------------------------------------------------ bucketed hit table

def bucket_hits(spark: SparkSession, hits: DataFrame, table: str, buckets: int | None = None,
                path: str | None = None) -> DataFrame:
    """Store hits as a catalog table hash-bucketed by visitor and sorted by time in each bucket.

    Joins and aggregates by ``visitor_id`` on the stored table then need no shuffle. The bucket
    count defaults to the session's shuffle partition count, which a cluster sizes for its data.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = ["visitor_id", "hit_id", "times", "page_url", "dateof", "file_key"]
    write_bucketed(hits.select(*cols), table, n, ["visitor_id"], ["times"], path=path)
    return spark.table(table)


def bucket_hits_by_visitor(spark: SparkSession, root: str) -> DataFrame:
    table = fresh_table_name("hits_by_visitor")
    return bucket_hits(spark, parsed_hits(spark, root), table, path=fresh_path(spark, table))


# Buckets over which the hits of one visitor are spread where hits meet their visitor's entry page.
VISITOR_PARTS = 16


def entry_pages(parted: DataFrame, parts: int = VISITOR_PARTS) -> DataFrame:
    """Each hit with its visitor's entry page (the page of the visitor's first timed hit).

    ``parted`` is a table bucketed by ``visitor_id`` and ``part``, a number below ``parts`` that splits the hits
    of each visitor. Hits are read in place: only one row per visitor and part is shuffled, once to
    find the entry page and once to bring it to each part, so a very busy visitor is the work of many
    tasks. Hits without a visitor get no entry page.
    """
    timed = parted.where(F.col("visitor_id").isNotNull() & F.col("times").isNotNull())
    place = F.struct("times", parse_int("hit_id", "bigint").alias("n"))
    first = timed.groupBy("visitor_id", "part").agg(
        F.min(place).alias("place"), F.min_by("page_url", place).alias("page_url"))
    entry = first.groupBy("visitor_id").agg(F.min_by("page_url", "place").alias("entry_page"))
    copies = entry.select("visitor_id", "entry_page", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return parted.join(copies, ["visitor_id", "part"], "left").select(
        "visitor_id", "hit_id", "times", "page_url", "entry_page")


def hits_with_entry_page(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed hit next to its visitor's entry page, via a table bucketed by visitor and part."""
    table = fresh_table_name("hits_by_visitor_part")
    part = F.pmod(F.xxhash64("hit_id", "times", "page_url"), F.lit(VISITOR_PARTS)).cast("int")
    hits = parsed_hits(spark, root).select("visitor_id", "hit_id", "times", "page_url", part.alias("part"))
    write_bucketed(hits, table, int(spark.conf.get("spark.sql.shuffle.partitions")), ["visitor_id", "part"],
                   ["times"], path=fresh_path(spark, table))
    return entry_pages(spark.table(table))


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _ingest_sql(loaded_only: bool) -> str:
    status = " WHERE status = 'loaded'" if loaded_only else ""
    cols = ", ".join(HIT_TABLE_COLUMNS)
    return HITS_CTE_SQL + f"""
SELECT {cols} FROM hits
WHERE 'hits/hit_data_' || file_key || '.tsv.gz' NOT IN (SELECT path FROM ingest_ledger{status})
"""


INGEST_CLICKSTREAM_SQL = _ingest_sql(loaded_only=False)
INGEST_RETRY_SKIPPED_SQL = _ingest_sql(loaded_only=True)

RECONCILE_LEDGER_LISTING_SQL = """
WITH l AS (
  SELECT CASE WHEN starts_with(path, 'hits/') THEN substr(path, 6) ELSE path END AS object_key,
         count(*) AS n
  FROM ingest_ledger WHERE status = 'loaded' GROUP BY 1
), r AS (
  SELECT object_key, count(*) AS n FROM landing_objects WHERE bucket = 'hits' GROUP BY 1
)
SELECT coalesce(l.object_key, r.object_key) AS object_key,
       CASE WHEN coalesce(l.n, 0) > coalesce(r.n, 0) THEN 'ledger' ELSE 'listing' END AS side,
       CAST(abs(coalesce(l.n, 0) - coalesce(r.n, 0)) AS BIGINT) AS excess
FROM l FULL OUTER JOIN r ON l.object_key = r.object_key
WHERE coalesce(l.n, 0) <> coalesce(r.n, 0)
"""

HITS_WITH_ENTRY_PAGE_SQL = HITS_CTE_SQL + """
, ranked AS (
  SELECT visitor_id, page_url,
         row_number() OVER (PARTITION BY visitor_id ORDER BY times, TRY_CAST(hit_id AS BIGINT)) AS a
  FROM hits WHERE visitor_id IS NOT NULL AND times IS NOT NULL
), entry AS (SELECT visitor_id, page_url AS entry_page FROM ranked WHERE a = 1)
SELECT h.visitor_id, h.hit_id, h.times, h.page_url, e.entry_page
FROM hits h LEFT JOIN entry e ON h.visitor_id = e.visitor_id
"""
