"""Quote overview, evidence counts, decision archive, sales load, visits and compaction."""

from __future__ import annotations

import datetime as dt
import glob
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F
from sql_compare import assert_matches_sql, duckdb_rows, normalized_rows

from sluice.plans import decision_archive, decisions, hits, invoices, notes, quotes, reason_profiles, sales
from sluice.sinks.compaction import compact_partitions
from sluice.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quote_overview_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    found = quotes.quote_overview(spark, root)
    assert found.select("built_at").distinct().count() == 1
    flat = found.select("quote_id", "messages", "latest_message.*", "fragments", "notes", "last_noted_date")
    assert_matches_sql(flat, quotes.QUOTE_OVERVIEW_SQL, root)


def test_message_time_forms(spark):
    forms = {"2025-03-01 04:05:06": dt.datetime(2025, 3, 1, 4, 5, 6), "2025-03-01T04:05:06Z": dt.datetime(2025, 3, 1, 4, 5, 6),
             "2025-03-01T04:05:06.5": dt.datetime(2025, 3, 1, 4, 5, 6, 500000),
             "2025-03-01 04:05:06.123456789Z": dt.datetime(2025, 3, 1, 4, 5, 6, 123456),
             "2025-03-01 04:05:06.": None, "2025-02-30 04:05:06": None, "2025-03-01": None, "20250301": None}
    df = spark.createDataFrame([(k,) for k in forms], "t string").select("t", quotes.message_time("t").alias("at"))
    assert {r["t"]: r["at"] for r in df.collect()} == forms


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_evidence_use_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(reason_profiles.evidence_use_by_profile(spark, root),
                       reason_profiles.EVIDENCE_USE_BY_PROFILE_SQL, root)


def test_timeline_takes_own_function(spark):
    df = spark.createDataFrame([("q", 1, "a b"), (None, 2, None)], "quote_id string, note_id long, note_text string")
    words = notes.timeline(df, lambda text: ((w,) for w in (text or "").split()), "word string")
    assert sorted(tuple(r) for r in words.collect()) == [("q", 1, "a"), ("q", 1, "b")]


def test_visits_end_after_more_than_the_gap(spark):
    rows = [("v", "1", "10:00:00", "a"), ("v", "2", "10:30:00", "b"), ("v", "2", "10:59:59", "c"),
            ("v", None, "11:30:00", "d"), ("v", "3", "11:30:00", None), (None, "9", "11:30:00", "x")]
    df = spark.createDataFrame(rows, "visitor_id string, hit_id string, t string, page_url string").withColumn(
        "times", F.concat(F.lit("2025-03-01 "), "t").cast("timestamp_ntz"))
    found = sorted((r.session_start.hour, r.session_end.minute, r.hits, r.entry_page, r.exit_page)
                   for r in hits.sessions(df).collect())
    assert found == [(10, 59, 2, "a", "c"), (11, 30, 1, "d", None)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_archive_holds_every_accepted_decision(spark, data_root, tmp_path, tables):
    responses = decisions.quote_responses(spark, f"{data_root}/{tables}")
    out = str(tmp_path / "archive")
    decision_archive.archive_decisions(responses, out, documents_per_file=7)
    report = decision_archive.archive_report(spark, out).collect()
    accepted = decisions.unique_decisions(responses.where(F.col("response_xml").contains("<LinePlacementDecision")))
    assert sum(r["documents"] for r in report) == accepted.count() > 0
    assert sum(r["reasons"] for r in report) == decisions.flat_reasons(accepted).count()
    files = glob.glob(f"{out}/day=*/part=*/*.txt")
    assert sum(r["files"] for r in report) == len(files) > len(report)
    stored = sorted(d.findtext("quote_id") or "" for f in files for d in ET.parse(f).getroot())
    assert stored == sorted(r[0] for r in accepted.select("decision.quoteId").collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sales_account_for_every_line(spark, data_root, tmp_path, tables):
    root = f"{data_root}/{tables}"
    office, tills = read_table(spark, root, "invoice_lines"), read_table(spark, root, "invoice_csv")
    out, aside = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    for _ in range(2):
        sales.load_sales(office, tills, out, aside)
    found = sales.read_sales(spark, out)
    assert found.select("loaded_at").distinct().count() == 1
    columns = ["InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice", "CustomerId", "Country", "date"]
    assert normalized_rows(found.where("source = 'office'").select(columns).collect()) == normalized_rows(
        duckdb_rows(invoices.EXPORT_INVOICES_CSV_SQL, root))
    parsed = invoices.with_invoice_date(invoices.parse_invoice_csv(tills)).select(columns)
    assert normalized_rows(found.where("source = 'till'").select(columns).collect()) == normalized_rows(parsed.collect())
    filled = tills.where(~F.col("line").rlike(r"\A\s*\z")).count()
    assert parsed.count() + spark.read.parquet(aside).count() == filled


def test_sales_need_all_declared_columns(spark, data_root, tmp_path):
    office, tills = (read_table(spark, f"{data_root}/odd", name) for name in ("invoice_lines", "invoice_csv"))
    with pytest.raises(ValueError, match="Country"):
        sales.load_sales(office.drop("Country"), tills, str(tmp_path / "a"), str(tmp_path / "b"))
    assert not list(tmp_path.iterdir())


def test_compaction_keeps_rows_and_bounds_files(spark, tmp_path):
    source, target = str(tmp_path / "many"), str(tmp_path / "few")
    rows = spark.range(300).select(F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("k"), (F.col("id") % 50).alias("v"))
    for _ in range(2):
        rows.repartition(5).write.mode("append").partitionBy("k").parquet(source)
    report = {r["k"]: (r["rows"], r["files_before"], r["files_after"])
              for r in compact_partitions(spark, source, target, "k", rows_per_file=100).collect()}
    assert set(report) == {None, 1, 2}
    assert all(n == 200 and before == 10 and 1 <= after <= 2 for n, before, after in report.values())
    assert normalized_rows(spark.read.parquet(source).collect()) == normalized_rows(spark.read.parquet(target).collect())
