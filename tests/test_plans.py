"""Plan properties: JVM-only evaluation outside XML parsing, and quantile rank bounds."""

from __future__ import annotations

import math

import pytest
from sql_compare import duckdb_rows

from sluice.plans import (decisions, hits, reason_profiles,
                          stock)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_xml_parsed_once_per_document(spark, sf001):
    plan = _plan(decisions.flatten_decision_reasons(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1


def test_landing_lines_are_not_shuffled(spark, sf001):
    plan = _plan(hits.parsed_hits(spark, sf001))
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_time_spent_quartiles_within_rank_bound(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    values = {}
    for conn, t in duckdb_rows(hits.HITS_CTE_SQL + """
        SELECT connection_type, CAST(time_spent_sec AS BIGINT) FROM hits
        WHERE regexp_matches(time_spent_sec, '^-?[0-9]+$')
          AND CAST(time_spent_sec AS BIGINT) >= 0""", root):
        values.setdefault(conn, []).append(t)
    rows = hits.time_spent_quantiles(spark, root).collect()
    assert {r.connection_type for r in rows} == set(values)
    for r in rows:
        group = sorted(values[r.connection_type])
        n = len(group)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_plan_size_does_not_grow_with_ranges(spark):
    from sluice.operators.windows import moving_average

    series = spark.range(40_000).selectExpr("id AS er", "CAST(id % 7 AS INT) AS stock")
    few, many = (len(_plan(moving_average(series, "stock", "er", 3, bucket_rows=rows)).splitlines())
                 for rows in (20_000, 20))
    assert few == many
