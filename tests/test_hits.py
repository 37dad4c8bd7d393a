"""Clickstream analytics over the landing tables, checked against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from sql_compare import assert_matches_sql, duckdb_rows

from sluice.plans import hits

CASES = [
    ("daily_hits_by_browser", hits.daily_hits_by_browser, hits.DAILY_HITS_BY_BROWSER_SQL),
    ("late_hits_by_file", hits.late_hits_by_file, hits.LATE_HITS_BY_FILE_SQL),
    ("visitor_first_last_page", hits.visitor_first_last_page, hits.VISITOR_FIRST_LAST_PAGE_SQL),
    ("visitor_running_max_time_spent", hits.visitor_running_max_time_spent,
     hits.VISITOR_RUNNING_MAX_TIME_SPENT_SQL),
    ("visitor_sessions", hits.visitor_sessions, hits.VISITOR_SESSIONS_SQL),
    ("hits_rollup_day_connection", hits.hits_rollup_day_connection,
     hits.HITS_ROLLUP_DAY_CONNECTION_SQL),
    ("typed_hits", hits.typed_hits, hits.TYPED_HITS_SQL),
    ("hit_epoch_seconds", hits.hit_epoch_seconds, hits.HIT_EPOCH_SECONDS_SQL),
    ("url_digit_runs", hits.url_digit_runs, hits.URL_DIGIT_RUNS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_hits_match_sql(spark, data_root, tables, name, query, sql):
    root = f"{data_root}/{tables}"
    assert_matches_sql(query(spark, root), sql, root)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimated_daily_visitors_are_close(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    exact = dict(duckdb_rows(hits.HITS_CTE_SQL + "SELECT dateof, count(DISTINCT visitor_id) FROM hits GROUP BY 1", root))
    rows = hits.approx_daily_visitors(spark, root).collect()
    assert {row.dateof: row.exact_visitors for row in rows} == exact
    # Three times the relative standard error of 0.05 that the estimate is asked for.
    assert all(abs(row.approx_visitors - row.exact_visitors) <= 0.15 * row.exact_visitors for row in rows)
