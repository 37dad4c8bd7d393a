"""Stored summaries, sketches, storage reports, table comparison and the restored decision archive."""

from __future__ import annotations

import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sql_compare import assert_matches_sql, duckdb_rows

from sluice.operators.relational import table_diff
from sluice.operators.sketches import heavy_hitters, rolling_distinct, store_daily_distinct
from sluice.plans import daily_totals, decision_archive, hits, ingest, stock
from sluice.plans.decisions import quote_responses
from sluice.session import fresh_path
from sluice.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def root(data_root, request):
    return f"{data_root}/{request.param}"


def test_heaviest_visitors_within_bounds(spark, root):
    exact = dict(duckdb_rows(hits.HITS_CTE_SQL + "SELECT visitor_id, count(*) FROM hits "
                             "WHERE visitor_id IS NOT NULL GROUP BY 1", root))
    total = sum(exact.values())
    found = {row.visitor_id: row.hits for row in hits.heaviest_visitors(spark, root).collect()}
    assert {v for v, n in exact.items() if n >= total / 100} <= set(found)
    assert all(exact[v] >= 0.008 * total and abs(n - exact[v]) <= 0.002 * total for v, n in found.items())


def test_heavy_hitters_among_far_more_values_than_are_tracked(spark):
    rows = spark.range(0, 300_000, 1, 6).select(
        F.when(F.col("id") % 40 == 0, "heavy").when(F.col("id") % 5 == 1, None)
        .otherwise(F.col("id").cast("string")).alias("v"))
    (row,) = heavy_hitters(rows, "v", 0.01, tracked=1000).collect()
    assert row.v == "heavy" and 0 <= row.rows - 7500 <= 300_000 * 3.5 / 1000
    assert heavy_hitters(rows.limit(0), "v", 0.01).count() == 0


def test_rolling_visitors_within_bounds(spark, root):
    exact = {row[0]: row[1:] for row in duckdb_rows(hits.HITS_CTE_SQL + """
        , d AS (SELECT DISTINCT dateof, visitor_id FROM hits WHERE dateof IS NOT NULL AND visitor_id IS NOT NULL)
        SELECT t.dateof, count(DISTINCT d.visitor_id) FILTER (WHERE t.dateof - d.dateof < 7),
               count(DISTINCT d.visitor_id)
        FROM (SELECT DISTINCT dateof FROM d) t JOIN d ON t.dateof - d.dateof BETWEEN 0 AND 27 GROUP BY 1""", root)}
    rows = hits.rolling_active_visitors(spark, root).collect()
    assert {row.dateof for row in rows} == set(exact)
    for row in rows:
        for got, want in zip(row[1:], exact[row.dateof]):
            assert abs(got - want) <= max(2, 0.15 * want)


def test_new_days_leave_stored_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "visitors")
    days = spark.sql("SELECT DATE'2025-01-01' AS d, 'a' AS v UNION ALL SELECT DATE'2025-01-02', 'a'")
    store_daily_distinct(days, "d", "v", path)
    before = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part")}
    # More rows of an old day, a day after a gap, and rows that do not count.
    store_daily_distinct(spark.sql("SELECT DATE'2025-01-02' AS d, 'b' AS v UNION ALL SELECT DATE'2025-01-04', 'c' "
                                   "UNION ALL SELECT NULL, 'x' UNION ALL SELECT DATE'2025-01-09', NULL"), "d", "v", path)
    assert all(os.path.getmtime(f"{path}/{f}") == at for f, at in before.items())
    got = {row.day.day: tuple(row)[1:] for row in rolling_distinct(spark.read.parquet(path), (1, 3)).collect()}
    assert got == {1: (1, 1), 2: (2, 2), 4: (1, 3)}


def test_storage_adds_up_to_the_table(spark, root, monkeypatch):
    made = []
    monkeypatch.setattr(ingest, "fresh_path", lambda spark, name: made.append(fresh_path(spark, name)) or made[-1])
    report = ingest.hit_storage_by_day(spark, root).collect()
    files = [os.path.join(d, f) for d, _, names in os.walk(made[0].removeprefix("file:")) for f in names
             if f.endswith(".parquet") and not f.startswith((".", "_"))]
    assert sum(row.files for row in report) == len(files)
    assert sum(row.bytes for row in report) == sum(map(os.path.getsize, files))
    days = {row[0] for row in duckdb_rows(ingest.INGEST_CLICKSTREAM_SQL.replace(
        ", ".join(ingest.HIT_TABLE_COLUMNS), "DISTINCT dateof"), root)}
    assert {row.dateof for row in report} == days


def test_daily_totals_match_sql(spark, root):
    assert_matches_sql(daily_totals.refresh_daily_totals(spark, root), daily_totals.REFRESH_DAILY_TOTALS_SQL, root)


def test_totals_follow_runs_and_ignore_crashed_ones(spark, tmp_path):
    # Two small data files made up for the test; the second brings a row for a day of the first.
    listing = spark.createDataFrame([(f"hit_data_2024010{i}-1.tsv.gz", "hits") for i in (1, 2)], "object_key string, bucket string")
    headers = spark.createDataFrame([(f"column_headers_2024010{i}-1.tsv", "date_time\tvisitor_id") for i in (1, 2)],
                                    "object_key string, content string")
    lines = spark.createDataFrame([
        ("hit_data_20240101-1.tsv.gz", 1, "2024-01-01 10:00:00\ta"), ("hit_data_20240101-1.tsv.gz", 2, "2023-12-31 10:00:00\ta"),
        ("hit_data_20240102-1.tsv.gz", 1, "2024-01-01 11:00:00\tb"), ("hit_data_20240102-1.tsv.gz", 2, "soon\tc")],
        "object_key string, line_no int, line string")
    table, kept, totals = (str(tmp_path / name) for name in ("table", "ledger", "totals"))
    ledger = lambda: spark.read.schema(ingest.LEDGER_SCHEMA).parquet(kept)
    one = listing.where("object_key LIKE '%0101%'")
    ingest.ingest_run(spark, one, headers, lines, spark.createDataFrame([], ingest.LEDGER_SCHEMA), table, kept)
    assert len(daily_totals.refresh_totals(spark, table, ledger(), totals)) == 2
    got = lambda: {str(row.dateof): tuple(row)[1:] for row in daily_totals.read_totals(spark, totals).collect()}
    assert got() == {"2024-01-01": (1, 1, 1), "2023-12-31": (1, 1, 1)}
    # A run whose outcomes are recorded elsewhere looks as if it had crashed before its ledger entries.
    crashed = ingest.ingest_run(spark, listing, headers, lines, ledger(), table, str(tmp_path / "lost"))
    assert crashed.appended.count() == 2 and ingest.read_hit_table(spark, table, ledger()).count() == 2
    assert daily_totals.refresh_totals(spark, table, ledger(), totals) == []
    assert got() == {"2024-01-01": (1, 1, 1), "2023-12-31": (1, 1, 1)}
    ingest.ingest_run(spark, listing, headers, lines, ledger(), table, kept)
    assert {str(day) for day in daily_totals.refresh_totals(spark, table, ledger(), totals)} == {"2024-01-01", "None"}
    assert got() == {"2024-01-01": (2, 2, 2), "2023-12-31": (1, 1, 1), "None": (1, 1, 1)}
    assert daily_totals.refresh_totals(spark, table, ledger(), totals) == []


ROWS = st.lists(st.tuples(st.integers(0, 2) | st.none(), st.sampled_from(["a", "b", None])), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS)
def test_table_diff_equals_counting(spark, left, right):
    one, two = (spark.createDataFrame(rows, "n int, t string") for rows in (left, right))
    got = Counter((row.n, row.t, row._side) for row in table_diff(one, two, buckets=3).collect())
    missing, extra = Counter(left) - Counter(right), Counter(right) - Counter(left)
    assert got == Counter({(*row, "missing"): n for row, n in missing.items()}) + Counter(
        {(*row, "extra"): n for row, n in extra.items()})


def test_stockouts_match_sql(spark, root):
    assert_matches_sql(stock.stockout_periods(spark, root), stock.STOCKOUT_PERIODS_SQL, root)


def test_restored_decisions_agree_or_fail(spark, root, tmp_path):
    responses = quote_responses(spark, root)
    archive, out = str(tmp_path / "archive"), str(tmp_path / "restored")
    kept = responses.where("msg_id % 50 <> 0")
    decision_archive.archive_decisions(kept, archive, documents_per_file=20)
    restored = decision_archive.restore_decisions(kept, archive, out)
    assert restored.count() == decision_archive.archivable(kept).count() > 0
    with pytest.raises(ValueError, match="does not agree"):
        decision_archive.restore_decisions(responses, archive, out)


def test_restoring_more_files_takes_no_more_memory():
    document = "<LinePlacementDecision><quote_id>Q1</quote_id><reasons><reason><LIS>Y</LIS></reason></reasons></LinePlacementDecision>"
    content = f"<decisions>{document * 2000}</decisions>".encode()

    def peak(files):
        batch = pa.record_batch([pa.nulls(files, pa.date32()), pa.array([content] * files)], ["day", "content"])
        tracemalloc.start()
        try:
            assert sum(b.num_rows for b in decision_archive._decisions_of_files(iter([batch]))) == 2000 * files
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(1)
    assert peak(10) < 1.5 * peak(1)


def test_archive_reads_alike_by_elements_and_by_row_tags(spark, root):
    by_line = {(row.company, row.line): row.decisions for row in
               decision_archive.archived_decisions_by_line(spark, root).collect()}
    restored = decision_archive.restore_archived_decisions(spark, root).groupBy("company", "line").count().collect()
    assert by_line == {(row.company, row.line): row["count"] for row in restored}
    assert read_table(spark, root, "quote_responses").count() >= sum(by_line.values()) > 0
