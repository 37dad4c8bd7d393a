"""Incremental ingest, ledger reconciliation, feed parse modes and the feed stream."""

from __future__ import annotations

import os

import pytest
from sql_compare import assert_matches_sql, duckdb_rows
from pyspark.sql import functions as F

from sluice.plans import hits, ingest
from sluice.session import fresh_path
from sluice.sources.tables import read_table


def _landing(spark, root):
    return (read_table(spark, root, "landing_objects"), read_table(spark, root, "header_texts"),
            read_table(spark, root, "hit_lines"), read_table(spark, root, "ingest_ledger"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(ingest.ingest_clickstream(spark, root), ingest.INGEST_CLICKSTREAM_SQL, root)
    assert_matches_sql(ingest.ingest_retry_skipped(spark, root), ingest.INGEST_RETRY_SKIPPED_SQL,
                       root)


def test_ingest_rerun_and_replay_add_nothing(spark, sf001):
    listing, headers, lines, ledger = _landing(spark, sf001)
    out, ledger_path = fresh_path(spark, "t-out"), fresh_path(spark, "t-ledger")
    first = ingest.ingest_run(spark, listing, headers, lines, ledger, out, ledger_path)
    stored = lambda path, *ledgers: sum(ingest.read_hit_table(spark, path, spark.read.parquet(of)).count() for of in ledgers)
    n = stored(out, ledger_path)
    assert first.appended.count() == n > 0
    widths = {r["path"]: r["n_columns"] for r in first.header_widths.collect()}
    assert widths and all(w in (11, 13) for w in widths.values())

    # A rerun sees the appended ledger and does nothing.
    seen = ledger.unionByName(spark.read.parquet(ledger_path))
    again = ingest.ingest_run(spark, listing, headers, lines, seen, out, ledger_path)
    assert again.appended is None
    assert stored(out, ledger_path) == n

    # A replay after a crash before the ledger append replaces the run, also if it takes other files.
    ingest.ingest_run(spark, listing, headers, lines, ledger, out, fresh_path(spark, "t-ledger2"))
    assert stored(out, ledger_path) == n
    path = first.header_widths.first().path
    one = listing.where(F.concat_ws("/", "bucket", "object_key") == path)
    replayed = fresh_path(spark, "t-ledger3")
    more, fewer = (ingest.ingest_run(spark, files, headers, lines, ledger.limit(0), out + "-replayed", kept)
                   for files, kept in ((listing, fresh_path(spark, "t-ledger4")), (one, replayed)))
    assert fewer.run_id == more.run_id == 1
    assert stored(out + "-replayed", replayed) == fewer.appended.count()

    outcomes = spark.read.parquet(ledger_path)
    assert outcomes.where("status = 'skipped' AND n_columns IS NOT NULL").count() == 0
    # Every data object in the listing that the old ledger lacked was recorded exactly once.
    new_objects = {r[0] for r in duckdb_rows(
        "SELECT 'hits/' || object_key FROM landing_objects WHERE bucket = 'hits' "
        "AND 'hits/' || object_key NOT IN (SELECT path FROM ingest_ledger)", sf001)}
    assert sorted(r["path"] for r in outcomes.collect()) == sorted(new_objects)


def test_mixed_layouts_read_back_merged(spark, sf001):
    listing, headers, lines, _ = _landing(spark, sf001)
    empty_ledger = spark.createDataFrame([], ingest.LEDGER_SCHEMA)
    out = fresh_path(spark, "t-layouts")
    result = ingest.ingest_run(spark, listing, headers, lines, empty_ledger, out,
                               fresh_path(spark, "t-l"))
    table = ingest.read_hit_table(spark, out, result.outcomes)
    assert tuple(table.columns) == (*ingest.HIT_TABLE_COLUMNS, "run_id")
    with_agent = table.where(F.col("user_agent").isNotNull()).select("file_key").distinct().count()
    without = table.where(F.col("user_agent").isNull()).select("file_key").distinct().count()
    assert with_agent > 0 and without > 0
    assert result.appended.count() == hits.parsed_hits(spark, sf001).count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reconcile_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(ingest.reconcile_ledger_listing(spark, root),
                       ingest.RECONCILE_LEDGER_LISTING_SQL, root)


def test_bucketed_table(spark, sf001):
    table = ingest.bucket_hits_by_visitor(spark, sf001)
    assert table.count() == hits.parsed_hits(spark, sf001).count()
    plan = table.groupBy("visitor_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, "aggregating on the bucket key must not shuffle"


def test_buckets_have_few_files(spark, tmp_path):
    from collections import Counter

    from sluice.session import fresh_table_name
    from sluice.sinks.writers import write_bucketed

    # Many tasks, and one key that has nine tenths of all rows.
    df = spark.range(0, 20_000, 1, 40).selectExpr("id", "IF(id % 10 = 0, id, -1) AS k")
    name = fresh_table_name("few_files")
    write_bucketed(df, name, 4, ["k"], path=str(tmp_path / name), files_per_bucket=3)
    files = [f for f in os.listdir(tmp_path / name) if f.endswith(".parquet")]
    assert max(Counter(f.split("_")[1].split(".")[0] for f in files).values()) <= 3
    assert spark.table(name).count() == 20_000


def test_inferred_types(spark, sf001):
    df = hits.infer_hit_column_types(spark, sf001)
    types = dict(df.dtypes)
    assert types["hit_id"] in ("int", "bigint") and types["visitor_id"] == "string"
    assert types["date_time"] == "string"  # junk times keep the column textual


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_cli_ingest_from_folders_is_incremental(spark, tmp_path, capsys):
    import gzip

    from sluice.cli import main

    # A landing area made up for the test: one loadable file, one without a header.
    data, heads = tmp_path / "hits", tmp_path / "headers"
    os.makedirs(data), os.makedirs(heads)
    with gzip.open(data / "hit_data_20240101-1.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("2024-01-01 15:00:00\tv1\tb1\n2023-12-31 23:00:00\tv2\tb2\n")
    with gzip.open(data / "hit_data_20240102-1.tsv.gz", "wt", encoding="utf-8") as f:
        f.write("2024-01-02 15:00:00\tv3\tb3\n")
    _write(str(heads / "column_headers_20240101-1.tsv"), "date_time\tvisitor_id\tbrowser\n")
    args = ["ingest", "--data", str(data), "--headers", str(heads),
            "--ledger", str(tmp_path / "ledger"), "--out", str(tmp_path / "table")]
    assert main(args) == 0
    first = capsys.readouterr().out
    assert "loaded hits/hit_data_20240101-1.tsv.gz (3 columns)" in first
    assert "skipped hits/hit_data_20240102-1.tsv.gz" in first
    stored = lambda: ingest.read_hit_table(spark, str(tmp_path / "table"), spark.read.parquet(str(tmp_path / "ledger")))
    table = stored()
    assert sorted(r.dateof.isoformat() for r in table.collect()) == ["2023-12-31", "2024-01-01"]
    assert main(args) == 0
    assert "nothing written" in capsys.readouterr().out
    # The header arrives later; only a retry run loads the skipped file.
    _write(str(heads / "column_headers_20240102-1.tsv"), "date_time\tvisitor_id\tbrowser\n")
    assert main(args) == 0
    assert "nothing written" in capsys.readouterr().out
    assert main(args + ["--retry-skipped"]) == 0
    assert "loaded hits/hit_data_20240102-1.tsv.gz" in capsys.readouterr().out
    assert stored().count() == 3


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_header_audit_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(hits.header_audit(spark, root), hits.HEADER_AUDIT_SQL, root)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_entry_pages_match_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(ingest.hits_with_entry_page(spark, root), ingest.HITS_WITH_ENTRY_PAGE_SQL,
                       root)


def test_entry_page_join_reads_buckets_in_place(spark, sf001):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        plan = ingest.hits_with_entry_page(spark, sf001)._jdf.queryExecution().executedPlan() \
            .toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # Hits come from their buckets; only the entry pages, one row per visitor and part, are shuffled.
    assert "Exchange" not in plan[plan.index("SortMergeJoin"):plan.index("FileScan")]
