"""A stored summary of hits per day that follows the ingested table run by run.

After an ingest run only the days that its files touch are counted again. Counts are exact: the
distinct visitors of such a day are counted over all its rows, old and new. Days are written before
the runs they cover are noted, so a refresh that crashed is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.hits import HITS_CTE_SQL, landing_tables
from sluice.plans.ingest import LEDGER_SCHEMA, ingest_run, read_hit_table, reload_hits
from sluice.session import fresh_path
from sluice.sources.files import scan_if_exists
from sluice.sources.tables import read_table

TOTALS_SCHEMA = "dateof date, hits long, visitors long, files long"


def refresh_totals(spark: SparkSession, hits_path: str, ledger: DataFrame, totals_path: str) -> list:
    """Bring the summary at ``totals_path`` up to date with the runs in ``ledger``; returns the days counted.

    Rows of runs that the ledger does not list do not count. Without new runs nothing is written.
    """
    covered = scan_if_exists(spark, f"{totals_path}/runs", "run_id long")
    runs = ledger.where("status = 'loaded'").select("run_id").distinct().join(covered, "run_id", "left_anti").collect()
    if not runs:
        return []
    hits = read_hit_table(spark, hits_path, ledger)
    # One value for each calendar day, which then prunes the partitions that are read.
    days = [row[0] for row in hits.where(F.col("run_id").isin([row[0] for row in runs]))
            .select("dateof").distinct().collect()]
    touched = F.col("dateof").isin([day for day in days if day is not None])
    if None in days:
        touched = touched | F.col("dateof").isNull()
    (hits.where(touched).groupBy("dateof").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("file_key").alias("files"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dateof")
     .parquet(f"{totals_path}/days"))
    spark.createDataFrame(runs, "run_id long").write.mode("append").parquet(f"{totals_path}/runs")
    return days


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """``hits``, ``visitors`` and ``files`` (those with a row on the day) per ``dateof``."""
    return scan_if_exists(spark, f"{totals_path}/days", TOTALS_SCHEMA).select("dateof", "hits", "visitors", "files")


def refresh_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """The summary over all loaded files, after it was built for earlier runs and refreshed for a new one."""
    listing, headers, lines = landing_tables(spark, root)
    ledger = read_table(spark, root, "ingest_ledger")
    hits, own_ledger, totals = (fresh_path(spark, name) for name in ("hits-table", "ingest-ledger", "daily-totals"))
    recorded = lambda: scan_if_exists(spark, own_ledger, LEDGER_SCHEMA)
    reload_hits(spark, listing, headers, lines, ledger, hits, own_ledger)
    refresh_totals(spark, hits, recorded(), totals)
    ingest_run(spark, listing, headers, lines, ledger.unionByName(recorded()), hits, own_ledger)
    refresh_totals(spark, hits, recorded(), totals)
    return read_totals(spark, totals)


# ------------------------------------------------------------------ reference SQL (DuckDB)

REFRESH_DAILY_TOTALS_SQL = HITS_CTE_SQL + """
SELECT dateof, count(*) AS hits, count(DISTINCT visitor_id) AS visitors, count(DISTINCT file_key) AS files
FROM hits
WHERE 'hits/hit_data_' || file_key || '.tsv.gz' NOT IN (
  SELECT path FROM ingest_ledger
  WHERE path NOT IN (SELECT path FROM ingest_ledger WHERE status = 'loaded'))
GROUP BY dateof
"""
