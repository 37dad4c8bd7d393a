"""What is wrong with the lines of each landed data file, to tell its sender before totals look too small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.scalars import parse_event_time
from sluice.plans.hits import HITS_CTE_SQL, landing_tables
from sluice.plans.landing import data_files, header_layouts, is_blank, match_headers

LINE_COUNTS = ("lines", "blank", "repeated", "wrong_width", "untimed")


def file_quality(listing: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per data file: its header's width and how many lines it has, and how many of each fault.

    ``repeated`` counts lines beyond the first of equal ones, by a 64-bit hash. ``wrong_width`` lines have more
    or fewer values than the header has names, ``untimed`` ones no usable ``date_time``. The last three leave blank
    lines out; the last two are NULL for a file without a usable header, since nothing can be said.
    """
    files = match_headers(data_files(listing), header_layouts(headers)).select("object_key", "names", "n_columns")
    split = lines.select("object_key", F.xxhash64("line").alias("digest"), is_blank("line").alias("blank"),
                         F.split("line", "\t", -1).alias("parts"))
    place = F.array_position("names", F.lit("date_time")).cast("int")
    time = F.when(place > 0, F.get("parts", place - 1))
    judged = split.join(files, "object_key").select(
        "object_key", "digest", "blank", (F.size("parts") != F.col("n_columns")).alias("wrong_width"),
        parse_event_time(time, allow_t_and_z=True).isNull().alias("untimed"))
    # Equal lines have equal faults, so only narrow rows are shuffled, and one for each different line.
    different = judged.groupBy("object_key", "digest", "blank", "wrong_width", "untimed").agg(
        F.count(F.lit(1)).alias("n"))
    filled = ~F.col("blank")
    among = lambda fault: F.sum(F.when(fault, F.col("n")))
    counted = different.groupBy("object_key").agg(
        F.sum("n").alias("lines"), among(F.col("blank")).alias("blank"),
        F.sum(F.when(filled, F.col("n") - 1)).alias("repeated"),
        among(filled & F.col("wrong_width")).alias("wrong_width"), among(filled & F.col("untimed")).alias("untimed"))
    known = {"wrong_width": F.col("n_columns").isNotNull(), "untimed": F.col("n_columns").isNotNull()}
    return files.join(counted, "object_key", "left").select(
        "object_key", "n_columns",
        *(F.when(known.get(c, F.lit(True)), F.coalesce(c, F.lit(0))).alias(c) for c in LINE_COUNTS))


def landing_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Faults of every data file in the landing area, those without a header included."""
    return file_quality(*landing_tables(spark, root))


# ------------------------------------------------------------------ reference SQL (DuckDB)

LANDING_FILE_QUALITY_SQL = HITS_CTE_SQL + r"""
, l AS (
  SELECT o.object_key, u.names, h.line, h.line IS NOT NULL AND NOT regexp_matches(h.line, '^\s*$') AS filled
  FROM landing_objects o LEFT JOIN usable u ON o.object_key = u.object_key
  LEFT JOIN hit_lines h ON h.object_key = o.object_key WHERE o.bucket = 'hits'
), timed AS (SELECT file_key, count(times) AS n FROM hits GROUP BY 1)
SELECT l.object_key, any_value(len(names)) AS n_columns, count(line) AS lines,
       count(line) FILTER (WHERE NOT filled) AS blank,
       count(*) FILTER (WHERE filled) - count(DISTINCT line) FILTER (WHERE filled) AS repeated,
       CASE WHEN any_value(len(names)) > 0 THEN
         count(*) FILTER (WHERE filled AND len(string_split(line, chr(9))) <> len(names)) END AS wrong_width,
       CASE WHEN any_value(len(names)) > 0 THEN
         count(*) FILTER (WHERE filled) - coalesce(any_value(timed.n), 0) END AS untimed
FROM l LEFT JOIN timed ON l.object_key = 'hit_data_' || timed.file_key || '.tsv.gz'
GROUP BY l.object_key
"""
