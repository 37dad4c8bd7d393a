"""Notes regex jobs and the bucketed moving averages, against DuckDB and hand-worked cases."""

from __future__ import annotations

import pytest
from sql_compare import assert_matches_sql
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.functions.patterns import reformat_dates
from sluice.operators.windows import moving_average, running_max, sliding_mean
from sluice.plans import notes, stock

NOTE_CASES = [
    ("split_note_entries", notes.split_note_entries, notes.SPLIT_NOTE_ENTRIES_SQL),
    ("whole_date_notes", notes.whole_date_notes, notes.WHOLE_DATE_NOTES_SQL),
    ("first_date_in_notes", notes.first_date_in_notes, notes.FIRST_DATE_IN_NOTES_SQL),
    ("note_years", notes.note_years, notes.NOTE_YEARS_SQL),
    ("redact_note_dates", notes.redact_note_dates, notes.REDACT_NOTE_DATES_SQL),
    ("note_years_only_text", notes.note_years_only_text, notes.NOTE_YEARS_ONLY_TEXT_SQL),
    ("note_timeline", notes.note_timeline, notes.NOTE_TIMELINE_SQL),
    ("reformat_note_dates", notes.reformat_note_dates, notes.REFORMAT_NOTE_DATES_SQL),
]


@pytest.mark.parametrize("name,query,sql", NOTE_CASES, ids=[c[0] for c in NOTE_CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_notes_match_sql(spark, data_root, tables, name, query, sql):
    root = f"{data_root}/{tables}"
    assert_matches_sql(query(spark, root), sql, root)


def test_split_entries_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "a\nb??c???d??"), (2, None), (3, ""), (4, "plain"), (5, "x????y"), (6, "??")],
        "note_id long, note_text string")
    got = sorted(tuple(r) for r in notes.split_entries(df, "note_text").collect())
    assert got == [(1, 1, "a\nb"), (1, 2, "c"), (1, 3, "?d"), (4, 1, "plain"),
                   (5, 1, "x"), (5, 2, ""), (5, 3, "y"), (6, 1, "")]


def test_reformat_dates_cases(spark):
    df = spark.createDataFrame(
        [("a 2020-03-04 b 2021-12-01",), ("2025-13-01 and 2025-00-09",), ("2025-03-012025-03-09",),
         ("",), (None,), ("no dates",)], "t string")
    got = [r[0] for r in df.select(reformat_dates("t")).collect()]
    assert got == ["a Mar 04, 2020 b Dec 01, 2021", "2025-13-01 and 2025-00-09",
                   "Mar 01, 2025Mar 09, 2025", "", None, "no dates"]


STOCK_CASES = [
    ("moving_average_stock", stock.moving_average_stock, stock.MOVING_AVERAGE_STOCK_SQL),
    ("sliding_mean_stock", stock.sliding_mean_stock, stock.SLIDING_MEAN_STOCK_SQL),
    ("moving_average_by_sku", stock.moving_average_by_sku, stock.MOVING_AVERAGE_BY_SKU_SQL),
]


@pytest.mark.parametrize("name,query,sql", STOCK_CASES, ids=[c[0] for c in STOCK_CASES])
@pytest.mark.parametrize("bucket_rows", [1_000_000, 37])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stock_match_sql(spark, data_root, tables, bucket_rows, name, query, sql):
    root = f"{data_root}/{tables}"
    assert_matches_sql(query(spark, root, bucket_rows=bucket_rows), sql, root)


def _series(spark, values):
    return spark.createDataFrame([(v, i) for i, v in enumerate(values)], "stock int, er long")


@pytest.mark.parametrize("values,avg3,mean3", [
    (list(range(1, 101)), [1.0, 1.5] + [float(i) for i in range(2, 100)], list(range(2, 100))),
    ([1, 2, 2, 7], [1.0, 1.5, 5 / 3, 11 / 3], [1, 3]),
    ([-1, -2, -4], [-1.0, -1.5, -7 / 3], [-2]),
    ([5, 6], [5.0, 5.5], []),
])
def test_series_cases(spark, values, avg3, mean3):
    df = _series(spark, values)
    for bucket_rows in (1_000_000, 2):
        avg = [r["moving_avg"] for r in
               moving_average(df, "stock", "er", 3, bucket_rows=bucket_rows).orderBy("er").collect()]
        assert avg == pytest.approx(avg3)
        mean = [r["mean"] for r in
                sliding_mean(df, "stock", "er", 3, bucket_rows=bucket_rows).orderBy("start_key")
                .collect()]
        assert mean == mean3


def _brute_trailing(values, n):
    out = []
    for i in range(len(values)):
        frame = [v for v in values[max(0, i - n + 1): i + 1] if v is not None]
        out.append(sum(frame) / len(frame) if frame else None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40),
       n=st.integers(1, 5), bucket_rows=st.integers(1, 7), gap=st.integers(1, 9))
def test_bucketed_trailing_mean_equals_brute_force(spark, values, n, bucket_rows, gap):
    df = spark.createDataFrame([(v, i * gap) for i, v in enumerate(values)], "stock int, er long")
    got = [r["moving_avg"] for r in
           moving_average(df, "stock", "er", n, bucket_rows=bucket_rows).orderBy("er").collect()]
    want = _brute_trailing(values, n)
    assert got == pytest.approx(want, nan_ok=True) if want else got == []


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 30),
                               st.one_of(st.none(), st.integers(0, 99))), max_size=40),
       bucket_span=st.integers(1, 6))
def test_bucketed_running_max_equals_brute_force(spark, rows, bucket_span):
    df = spark.createDataFrame(rows, "g string, t long, v int")
    got = sorted((tuple(r) for r in running_max(
        df, "v", "g", [F.col("t")], F.col("t"), bucket_span=bucket_span).collect()), key=repr)

    def brute(g, t):
        vals = [v for (gg, tt, v) in rows if gg == g and tt <= t and v is not None]
        return max(vals) if vals else None

    want = sorted(((g, t, v, brute(g, t)) for (g, t, v) in rows), key=repr)
    assert got == want


def test_global_window_never_single_partition(spark, sf001):
    plan = stock.moving_average_stock(spark, sf001, bucket_rows=100)._jdf.queryExecution() \
        .executedPlan().toString()
    # The data rows are windowed per bucket; only the boundary table has a global window.
    assert "hashpartitioning(_bucket" in plan


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]),
                               st.one_of(st.none(), st.integers(-5, 12), st.just(-2**31))), max_size=40))
def test_rank_by_value_equals_plain_window(spark, rows):
    from pyspark.sql import Window

    from sluice.operators.windows import rank_by_value

    df = spark.createDataFrame(rows, "g string, v int")
    got = rank_by_value(df, "g", "v").select(
        "g", "v", "rank", "dense_rank", "running_max").collect()
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = df.select("g", "v", F.rank().over(w), F.dense_rank().over(w),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_order_buckets_stay_even_on_skewed_and_extreme_keys(spark):
    from sluice.operators.windows import order_buckets

    keys = [-9 * 10**18, 9 * 10**18, *range(2000), *range(10**6, 10**6 + 10)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "er long, stock int")
    sizes = [r["count"] for r in order_buckets(df, F.col("er"), 100).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 250 and len(sizes) >= 15
    got = moving_average(df, "stock", "er", 2, bucket_rows=100).orderBy("er").collect()
    ordered = [i for _, i in sorted((k, i) for i, k in enumerate(keys))]
    assert [r["moving_avg"] for r in got] == pytest.approx(_brute_trailing(ordered, 2))
