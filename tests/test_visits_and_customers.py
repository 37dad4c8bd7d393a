"""Page flow, traffic sources, retention, customer segments, cancellations, decision changes, unique feed hits."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from sql_compare import assert_matches_sql

from sluice.operators.windows import count_smaller
from sluice.plans import customers, decisions, quotes, visits


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (visits.page_flow, visits.PAGE_FLOW_SQL), (visits.traffic_sources, visits.TRAFFIC_SOURCES_SQL),
    (visits.visitor_retention, visits.VISITOR_RETENTION_SQL), (customers.customer_segments, customers.CUSTOMER_SEGMENTS_SQL),
    (customers.match_cancellations, customers.MATCH_CANCELLATIONS_SQL)], ids=lambda p: getattr(p, "__name__", ""))
def test_queries_match_sql(spark, data_root, tables, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{tables}"), sql, f"{data_root}/{tables}")


def test_moves_of_a_visit_across_slots(spark):
    at = lambda minutes: dt.datetime(2025, 3, 1, 23, 50) + dt.timedelta(minutes=minutes)
    # Made-up hits: one visit over midnight with a link click between views, and one after a long pause.
    rows = [("v", at(0), "1", "/a?x=1", "0"), ("v", at(0), "1", "/a?x=1", "0"), ("v", at(20), "2", "/b", "10"),
            ("v", at(45), "3", "/a#top", "0"), ("v", at(75), "4", "/c", "0"), ("v", at(200), "5", "/c", "12")]
    hits = spark.createDataFrame(rows, "visitor_id string, times timestamp_ntz, hit_id string, page_url string, page_event string")
    assert {tuple(row) for row in visits.page_moves(hits).collect()} == {
        (None, "/a", 1, 1), ("/a", "/a", 1, 1), ("/a", "/c", 1, 1), ("/c", None, 1, 1)}


def test_smaller_rows_are_counted_across_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 37 * 5).alias("k"))
    keys = [i % 37 * 5 for i in range(1000)]
    got = {row.k: row.below for row in count_smaller(rows, F.col("k"), "below", bucket_rows=100).distinct().collect()}
    assert got == {k: sum(other < k for other in keys) for k in keys}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_decision_changes_equal_comparison_one_by_one(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    reasons = defaultdict(set)
    for row in decisions.flatten_decision_reasons(spark, root).collect():
        reasons[row.msg_id].add(row.Profile)
    accepted = {row.msg_id for row in decisions.decision_header_fields(spark, root).collect()}
    messages = decisions.quote_responses(spark, root).withColumn("started", quotes.message_time("msg_start_ts"))
    by_quote = defaultdict(set)
    for row in messages.where("quote_id IS NOT NULL").collect():
        if row.msg_id in accepted:
            by_quote[row.quote_id].add((row.started is not None, row.started or dt.datetime.min, row.msg_id))
    want = set()
    for quote, of in by_quote.items():
        ids = [key[-1] for key in sorted(of)]
        for before, after in zip(ids, ids[1:]):
            want |= {(quote, after, before, p, "added") for p in reasons[after] - reasons[before]}
            want |= {(quote, after, before, p, "dropped") for p in reasons[before] - reasons[after]}
    got = [tuple(row) for row in quotes.decision_changes(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == want
