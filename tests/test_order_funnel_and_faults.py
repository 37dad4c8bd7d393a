"""Order funnel, faults of landed files, and feed lines set aside by the stream."""

from __future__ import annotations

import datetime as dt

import pytest
from sql_compare import assert_matches_sql

from sluice.plans import landing_quality, visits


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (visits.order_funnel, visits.ORDER_FUNNEL_SQL),
    (landing_quality.landing_file_quality, landing_quality.LANDING_FILE_QUALITY_SQL)],
    ids=lambda p: getattr(p, "__name__", ""))
def test_queries_match_sql(spark, data_root, tables, query, sql):
    assert_matches_sql(query(spark, f"{data_root}/{tables}"), sql, f"{data_root}/{tables}")


def _reached(pages: list[str], steps: tuple[str, ...]) -> int:
    taken = 0
    for page in pages:
        taken += taken < len(steps) and page == steps[taken]
    return taken


@pytest.mark.parametrize("steps", [("a",), ("a", "b", "c"), ("c", "a", "b", "x")])
def test_steps_count_only_in_order_and_across_slots(spark, steps):
    # Made-up visits: every order of four pages, a view each 12 minutes, so that visits span several half hours.
    start, orders = dt.datetime(2025, 3, 1, 22, 7), {}
    for number in range(4 ** 4):
        orders[f"v{number}"] = ["abcx"[number // 4 ** place % 4] for place in range(4)]
    rows = [(visitor, start + dt.timedelta(minutes=12 * i), str(i), f"https://shop.example/{page}/item-1?x=/a", "0")
            for visitor, pages in orders.items() for i, page in enumerate(pages)]
    rows += [("link", start, "1", "/a", "10"), (None, start, "1", "/a", "0"), ("none", start, "1", None, "0")]
    hits = spark.createDataFrame(
        rows, "visitor_id string, times timestamp_ntz, hit_id string, page_url string, page_event string")
    got = {row.visitor_id: row.reached for row in visits.steps_reached(hits, steps).collect()}
    assert got == {v: _reached(pages, steps) for v, pages in orders.items()} | {"link": 0, "none": 0}
