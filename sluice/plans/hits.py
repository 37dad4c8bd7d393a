"""Analytics over parsed clickstream hits, answered straight from the landing-area tables.

Every query here starts from :func:`parsed_hits`: all non-blank lines of every data file with a
usable header, the ingest ledger ignored, repeated lines kept. The row-level work is JVM-side
expressions; aggregates run with map-side partial aggregation, which absorbs a visitor holding a
large share of all lines before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.patterns import find_all
from sluice.functions.scalars import epoch_seconds, epoch_to_text, parse_int
from sluice.operators.inference import with_inferred_types
from sluice.operators.sketches import heavy_hitters, rolling_distinct, store_daily_distinct
from sluice.operators.windows import running_max
from sluice.plans.landing import data_files, header_layouts, match_headers, parse_hits
from sluice.session import fresh_path
from sluice.sources.tables import read_table


def landing_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The listing, header texts and data lines of the landing area stored below ``root``."""
    return (read_table(spark, root, "landing_objects"), read_table(spark, root, "header_texts"),
            read_table(spark, root, "hit_lines"))


def parsed_hits(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    listing, headers, lines = landing_tables(spark, root)
    return parse_hits(listing, headers, lines, keep=keep)


def daily_hits_by_browser(spark: SparkSession, root: str) -> DataFrame:
    """Hits and distinct visitors per event day and browser."""
    hits = parsed_hits(spark, root)
    return hits.groupBy("dateof", "browser").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("visitor_id").alias("visitors"))


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    """Distinct visitors per day, exact and as a HyperLogLog++ estimate with relative error ``rsd``."""
    hits = parsed_hits(spark, root)
    return hits.groupBy("dateof").agg(
        F.count_distinct("visitor_id").alias("exact_visitors"),
        F.approx_count_distinct("visitor_id", rsd).alias("approx_visitors"))


def heaviest_visitors(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Visitors with at least ``share`` of all hits, such as bots and monitors, and about how many they have."""
    return heavy_hitters(parsed_hits(spark, root), "visitor_id", share, out="hits")


def rolling_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    """About how many different visitors the last 7 and 28 days had, for each day, from stored summaries."""
    path = fresh_path(spark, "daily-visitors")
    store_daily_distinct(_timed_visitor_hits(spark, root), "dateof", "visitor_id", path)
    return rolling_distinct(spark.read.parquet(path), (7, 28), day="dateof", out="visitors_{}d")


def _stamp_date(file_key_col: str = "file_key"):
    """The date written by the first eight digits of a file stamp (``yyyyMMdd``)."""
    digits = F.replace(F.col(file_key_col), F.lit("-"), F.lit(""))
    return F.try_to_date(F.substring(digits, 1, 8), "yyyyMMdd")


def late_hits_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per loadable data file: rows, rows timed before the file's stamp date, and untimed rows.

    Files without lines still appear, with zero counts.
    """
    listing, headers, lines = landing_tables(spark, root)
    files = match_headers(data_files(listing), header_layouts(headers)).where(
        F.col("names").isNotNull()).select("file_key", _stamp_date().alias("stamp_date"))
    per_file = parse_hits(listing, headers, lines).groupBy("file_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dateof") < _stamp_date()).alias("late_rows"),
        F.count_if(F.col("times").isNull()).alias("untimed_rows"))
    return files.join(per_file, "file_key", "left").select(
        "file_key", "stamp_date",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("rows", "late_rows", "untimed_rows")])


def time_spent_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of non-negative time spent per hit, by connection type.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the aggregate is partial
    on the map side; its rank error is at most ``1 / accuracy`` of the group size.
    """
    hits = parsed_hits(spark, root)
    return (
        hits.select("connection_type", parse_int("time_spent_sec", "bigint").alias("t"))
        .where(F.col("t") >= 0)
        .groupBy("connection_type")
        .agg(F.percentile_approx("t", [0.25, 0.5, 0.75], accuracy).alias("q"))
        .select("connection_type", *[F.col("q")[i].cast("long").alias(n)
                                     for i, n in enumerate(("p25", "p50", "p75"))])
    )


def _timed_visitor_hits(spark: SparkSession, root: str) -> DataFrame:
    return parsed_hits(spark, root).where(
        F.col("visitor_id").isNotNull() & F.col("times").isNotNull())


def visitor_first_last_page(spark: SparkSession, root: str) -> DataFrame:
    """Entry and exit page of each visitor, by event time then numeric hit id."""
    hits = _timed_visitor_hits(spark, root)
    order = F.struct(F.col("times"), parse_int("hit_id", "bigint"))
    page = F.struct(F.col("times").alias("t"), F.col("page_url").alias("p"))
    agg = hits.groupBy("visitor_id").agg(
        F.min_by(page, order).alias("first"), F.max_by(page, order).alias("last"))
    return agg.select(
        "visitor_id",
        F.col("first.t").alias("first_time"), F.col("first.p").alias("first_page"),
        F.col("last.t").alias("last_time"), F.col("last.p").alias("last_page"))


def visitor_running_max_time_spent(spark: SparkSession, root: str) -> DataFrame:
    """Per hit, the longest time spent by its visitor so far (ties on time and hit id together)."""
    hits = _timed_visitor_hits(spark, root).select(
        "visitor_id", "hit_id", "times", parse_int("time_spent_sec").alias("time_spent"))
    out = running_max(
        hits, "time_spent", "visitor_id",
        order_by=[F.col("times"), parse_int("hit_id", "bigint")],
        bucket_key=F.unix_timestamp("times"),
        out="running_max")
    return out.select("visitor_id", "hit_id", "times", "time_spent", "running_max")


# A visit ends when more than this many seconds pass without a hit.
VISIT_GAP_SECONDS = 1800


def timed_places(hits: DataFrame, *more: str, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Timed hits of known visitors: ``visitor_id``, ``hit_id``, ``slot``, ``place`` and the columns ``more``.

    ``place`` puts a visitor's hits in order: by time, numeric id and page, then by the columns ``more``. A
    ``slot`` is as long as the gap between visits, so it never holds two visits.
    """
    slot = F.floor(F.unix_timestamp("times") / gap_seconds).alias("slot")
    place = F.struct("times", parse_int("hit_id", "bigint").alias("n"), "page_url", *more)
    return hits.where(F.col("visitor_id").isNotNull() & F.col("times").isNotNull()).select(
        "visitor_id", "hit_id", slot, place.alias("place"))


def visit_slots(timed: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``first`` and ``last`` place of each visitor's slots, and the ``session_start`` of the visit they belong to.

    Only slots, a few dozen a day however busy the visitor, have to be put in order.
    """
    slots = timed.groupBy("visitor_id", "slot").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    by_slot = Window.partitionBy("visitor_id").orderBy("slot")
    before = F.lag("last.times").over(by_slot)
    begins = before.isNull() | (F.col("first.times") > before + F.make_dt_interval(secs=F.lit(gap_seconds)))
    start = F.max(F.when(F.col("begins"), F.col("first.times"))).over(by_slot)
    return slots.withColumn("begins", begins).withColumn("session_start", start)


def sessions(hits: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Visits of each visitor: first and last time, distinct hits, entry and exit page."""
    timed = timed_places(hits, gap_seconds=gap_seconds)
    visits = visit_slots(timed, gap_seconds)
    bounds = visits.groupBy("visitor_id", "session_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    counted = (timed.select("visitor_id", "slot", "hit_id").distinct()
               .join(visits.select("visitor_id", "slot", "session_start"), ["visitor_id", "slot"])
               .groupBy("visitor_id", "session_start").agg(F.count_distinct("hit_id").alias("hits")))
    return bounds.join(counted, ["visitor_id", "session_start"]).select(
        "visitor_id", "session_start", F.col("last.times").alias("session_end"), "hits",
        F.col("first.page_url").alias("entry_page"), F.col("last.page_url").alias("exit_page"))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's visits, across midnight and files, parted by half an hour without a hit."""
    return sessions(parsed_hits(spark, root))


def hits_rollup_day_connection(spark: SparkSession, root: str) -> DataFrame:
    """Hit totals per (day, connection type), per day and overall, with the grouping level."""
    hits = parsed_hits(spark, root)
    return hits.rollup("dateof", "connection_type").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("hits")
    ).select("dateof", "connection_type", "level", "hits")


def typed_hits(spark: SparkSession, root: str) -> DataFrame:
    """Numeric clickstream fields cast without failing: unparseable text becomes NULL."""
    hits = parsed_hits(spark, root, keep=("line_no",))
    return hits.select(
        "file_key", "line_no",
        parse_int("hit_id", "bigint").alias("hit_id"),
        parse_int("page_event").alias("page_event"),
        parse_int("time_spent_sec").alias("time_spent_sec"))


def hit_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's strict text time as epoch seconds and back as UTC text."""
    hits = parsed_hits(spark, root, keep=("line_no",))
    return hits.select("file_key", "line_no", "date_time",
                       epoch_seconds("date_time").alias("epoch_seconds")).withColumn(
        "back_to_text", epoch_to_text("epoch_seconds"))


def url_digit_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal run of ASCII digits in each hit's page URL, left to right."""
    hits = parsed_hits(spark, root, keep=("line_no",))
    return hits.select("file_key", "line_no", find_all("page_url", "[0-9]+").alias("runs"))


def header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per data file: the width and names of its header, NULL when it has no usable header.

    A quick check of layout drift across files before or after an ingest run.
    """
    listing, headers, _ = landing_tables(spark, root)
    files = data_files(listing).where(F.col("file_key").isNotNull())
    return match_headers(files, header_layouts(headers)).select(
        "object_key", "file_key", F.col("n_columns").cast("int").alias("n_columns"),
        F.col("names").alias("column_names"))


def infer_hit_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Parsed hits with each text field converted to the narrowest type all its values fit.

    Types are inferred from the values with one aggregate pass (integers, doubles, booleans,
    timestamps, else text); values that do not fit become NULL.
    """
    from sluice.plans.landing import HIT_COLUMNS

    hits = parsed_hits(spark, root, keep=("line_no",))
    return with_inferred_types(hits, list(HIT_COLUMNS))


# ------------------------------------------------------------------ reference SQL (DuckDB)

PARSED_HITS_SQL = r"""
WITH files AS (
  SELECT object_key, regexp_extract(object_key, '^hit_data_([0-9-]+)\.tsv\.gz$', 1) AS file_key
  FROM landing_objects
  WHERE bucket = 'hits' AND regexp_matches(object_key, '^hit_data_[0-9-]+\.tsv\.gz$')
), layouts AS (
  SELECT regexp_extract(object_key, '^column_headers_([0-9-]+)\.tsv$', 1) AS file_key,
         list_filter(list_transform(regexp_split_to_array(content, '\r\n|[\t\r\n]'),
                                    lambda x: trim(x)), lambda x: x <> '') AS names
  FROM header_texts
  WHERE regexp_matches(object_key, '^column_headers_[0-9-]+\.tsv$')
), usable AS (
  SELECT f.object_key, f.file_key, l.names
  FROM files f JOIN layouts l ON f.file_key = l.file_key
  WHERE len(l.names) > 0
), split AS (
  SELECT h.line_no, u.file_key, string_split(h.line, chr(9)) AS parts, u.names
  FROM hit_lines h JOIN usable u ON h.object_key = u.object_key
  WHERE NOT regexp_matches(h.line, '^\s*$')
), cols AS (
  SELECT line_no, file_key,
    {cols}
  FROM split
), parsed_hits AS (
  SELECT *,
    CASE WHEN regexp_matches(date_time,
              '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?$')
         THEN try_strptime(substr(date_time, 1, 10) || ' ' || substr(date_time, 12, 8),
                           '%Y-%m-%d %H:%M:%S') END AS times
  FROM cols
), hits AS (
  SELECT *, CAST(times AS DATE) AS dateof FROM parsed_hits
)
"""

_HIT_FIELDS = ("date_time", "hit_id", "visitor_id", "page_url", "referrer", "accept_language",
               "browser", "carrier", "connection_type", "page_event", "time_spent_sec",
               "user_agent", "country_code")

HITS_CTE_SQL = PARSED_HITS_SQL.format(cols=",\n    ".join(
    f"nullif(CASE WHEN list_position(names, '{c}') > 0 "
    f"THEN parts[list_position(names, '{c}')] END, '') AS {c}" for c in _HIT_FIELDS))

DAILY_HITS_BY_BROWSER_SQL = HITS_CTE_SQL + """
SELECT dateof, browser, count(*) AS hits, count(DISTINCT visitor_id) AS visitors
FROM hits GROUP BY dateof, browser
"""

LATE_HITS_BY_FILE_SQL = HITS_CTE_SQL + """
, stamps AS (
  SELECT file_key, try_strptime(substr(replace(file_key, '-', ''), 1, 8), '%Y%m%d')::DATE AS stamp_date
  FROM usable
)
SELECT s.file_key, s.stamp_date,
       count(h.file_key) AS rows,
       count(h.file_key) FILTER (WHERE h.dateof < s.stamp_date) AS late_rows,
       count(h.file_key) FILTER (WHERE h.file_key IS NOT NULL AND h.times IS NULL) AS untimed_rows
FROM stamps s LEFT JOIN hits h ON h.file_key = s.file_key
GROUP BY s.file_key, s.stamp_date
"""

VISITOR_FIRST_LAST_PAGE_SQL = HITS_CTE_SQL + """
, ordered AS (
  SELECT visitor_id, times, page_url,
         row_number() OVER (PARTITION BY visitor_id ORDER BY times, TRY_CAST(hit_id AS BIGINT)) AS a,
         row_number() OVER (PARTITION BY visitor_id
                            ORDER BY times DESC, TRY_CAST(hit_id AS BIGINT) DESC) AS d
  FROM hits WHERE visitor_id IS NOT NULL AND times IS NOT NULL
)
SELECT visitor_id,
       max(times) FILTER (WHERE a = 1) AS first_time, max(page_url) FILTER (WHERE a = 1) AS first_page,
       max(times) FILTER (WHERE d = 1) AS last_time, max(page_url) FILTER (WHERE d = 1) AS last_page
FROM ordered GROUP BY visitor_id
"""

VISITOR_RUNNING_MAX_TIME_SPENT_SQL = HITS_CTE_SQL + """
SELECT visitor_id, hit_id, times,
       CASE WHEN regexp_matches(time_spent_sec, '^-?[0-9]+$')
            THEN TRY_CAST(time_spent_sec AS INTEGER) END AS time_spent,
       max(CASE WHEN regexp_matches(time_spent_sec, '^-?[0-9]+$')
                THEN TRY_CAST(time_spent_sec AS INTEGER) END)
         OVER (PARTITION BY visitor_id ORDER BY times, TRY_CAST(hit_id AS BIGINT)
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max
FROM hits WHERE visitor_id IS NOT NULL AND times IS NOT NULL
"""

HITS_ROLLUP_DAY_CONNECTION_SQL = HITS_CTE_SQL + """
SELECT dateof, connection_type, CAST(grouping(dateof, connection_type) AS INTEGER) AS level,
       count(*) AS hits
FROM hits GROUP BY ROLLUP (dateof, connection_type)
"""

TYPED_HITS_SQL = HITS_CTE_SQL + """
SELECT file_key, line_no,
  CASE WHEN regexp_matches(hit_id, '^-?[0-9]+$') THEN TRY_CAST(hit_id AS BIGINT) END AS hit_id,
  CASE WHEN regexp_matches(page_event, '^-?[0-9]+$') THEN TRY_CAST(page_event AS INTEGER) END
    AS page_event,
  CASE WHEN regexp_matches(time_spent_sec, '^-?[0-9]+$') THEN TRY_CAST(time_spent_sec AS INTEGER) END
    AS time_spent_sec
FROM hits
"""

HIT_EPOCH_SECONDS_SQL = HITS_CTE_SQL + """
, e AS (
  SELECT file_key, line_no, date_time,
    CASE WHEN regexp_matches(date_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN epoch(try_strptime(date_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS epoch_seconds
  FROM hits
)
SELECT *, strftime(make_timestamp(epoch_seconds * 1000000), '%Y-%m-%d %H:%M:%S') AS back_to_text
FROM e
"""

URL_DIGIT_RUNS_SQL = HITS_CTE_SQL + """
SELECT file_key, line_no, regexp_extract_all(page_url, '[0-9]+') AS runs FROM hits
"""

HEADER_AUDIT_SQL = r"""
WITH files AS (
  SELECT object_key, regexp_extract(object_key, '^hit_data_([0-9-]+)\.tsv\.gz$', 1) AS file_key
  FROM landing_objects
  WHERE bucket = 'hits' AND regexp_matches(object_key, '^hit_data_[0-9-]+\.tsv\.gz$')
), layouts AS (
  SELECT regexp_extract(object_key, '^column_headers_([0-9-]+)\.tsv$', 1) AS file_key,
         list_filter(list_transform(regexp_split_to_array(content, '\r\n|[\t\r\n]'),
                                    lambda x: trim(x)), lambda x: x <> '') AS names
  FROM header_texts
  WHERE regexp_matches(object_key, '^column_headers_[0-9-]+\.tsv$')
), usable AS (SELECT * FROM layouts WHERE len(names) > 0)
SELECT f.object_key, f.file_key, CAST(len(u.names) AS INTEGER) AS n_columns, u.names AS column_names
FROM files f LEFT JOIN usable u ON f.file_key = u.file_key
"""

VISITOR_SESSIONS_SQL = HITS_CTE_SQL + """
, t AS (
  SELECT visitor_id, times, hit_id, page_url,
         CASE WHEN regexp_matches(hit_id, '^-?[0-9]+$') THEN TRY_CAST(hit_id AS BIGINT) END AS n
  FROM hits WHERE visitor_id IS NOT NULL AND times IS NOT NULL
), g AS (
  SELECT *, times - lag(times) OVER (PARTITION BY visitor_id ORDER BY times) > INTERVAL 30 MINUTE AS late
  FROM t
), s AS (
  SELECT *, count(*) FILTER (WHERE late) OVER (PARTITION BY visitor_id ORDER BY times) AS visit FROM g
), r AS (
  SELECT *, row_number() OVER (PARTITION BY visitor_id, visit
                               ORDER BY times, n NULLS FIRST, page_url NULLS FIRST) AS i,
         row_number() OVER (PARTITION BY visitor_id, visit
                            ORDER BY times DESC, n DESC NULLS LAST, page_url DESC NULLS LAST) AS j
  FROM s
)
SELECT visitor_id, min(times) AS session_start, max(times) AS session_end, count(DISTINCT hit_id) AS hits,
       max(page_url) FILTER (WHERE i = 1) AS entry_page, max(page_url) FILTER (WHERE j = 1) AS exit_page
FROM r GROUP BY visitor_id, visit
"""
