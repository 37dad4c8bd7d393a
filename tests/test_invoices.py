"""Invoice analytics checked against DuckDB reference SQL, plus tolerance checks for sketches."""

from __future__ import annotations

import math

import pytest
from sql_compare import assert_matches_sql, duckdb_rows, normalized_rows

from sluice.plans import invoices as inv

CASES = [
    ("invoice_totals", inv.invoice_totals, inv.INVOICE_TOTALS_SQL),
    ("invoice_quantity_stats", inv.invoice_quantity_stats, inv.INVOICE_QUANTITY_STATS_SQL),
    ("invoice_stock_codes", inv.invoice_stock_codes, inv.INVOICE_STOCK_CODES_SQL),
    ("invoice_summary_stats", inv.invoice_summary_stats, inv.INVOICE_SUMMARY_STATS_SQL),
    ("country_price_dispersion", inv.country_price_dispersion, inv.COUNTRY_PRICE_DISPERSION_SQL),
    ("quantity_shape_moments", inv.quantity_shape_moments, inv.QUANTITY_SHAPE_MOMENTS_SQL),
    ("quantity_price_correlation", inv.quantity_price_correlation,
     inv.QUANTITY_PRICE_CORRELATION_SQL),
    ("distinct_products_per_country", inv.distinct_products_per_country,
     inv.DISTINCT_PRODUCTS_PER_COUNTRY_SQL),
    ("customer_first_last_purchase", inv.customer_first_last_purchase,
     inv.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    ("purchase_ranking", inv.purchase_ranking, inv.PURCHASE_RANKING_SQL),
    ("purchase_ranking_via_sql", inv.purchase_ranking_via_sql, inv.PURCHASE_RANKING_SQL),
    ("customer_peak_purchase_day", inv.customer_peak_purchase_day, inv.CUSTOMER_PEAK_PURCHASE_DAY_SQL),
    ("products_bought_together", inv.products_bought_together, inv.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("quantity_rollup_date_country", inv.quantity_rollup_date_country,
     inv.QUANTITY_ROLLUP_DATE_COUNTRY_SQL),
    ("quantity_cube_date_country", inv.quantity_cube_date_country,
     inv.QUANTITY_CUBE_DATE_COUNTRY_SQL),
    ("top_invoices_by_value", inv.top_invoices_by_value, inv.TOP_INVOICES_BY_VALUE_SQL),
    ("export_invoices_csv", inv.export_invoices_csv, inv.EXPORT_INVOICES_CSV_SQL),
    ("expensive_or_postage_lines", inv.expensive_or_postage_lines,
     inv.EXPENSIVE_OR_POSTAGE_LINES_SQL),
    ("drop_incomplete_invoice_lines", inv.drop_incomplete_invoice_lines,
     inv.DROP_INCOMPLETE_INVOICE_LINES_SQL),
    ("fill_missing_invoice_fields", inv.fill_missing_invoice_fields,
     inv.FILL_MISSING_INVOICE_FIELDS_SQL),
    ("fabricated_quantity", inv.fabricated_quantity, inv.FABRICATED_QUANTITY_SQL),
    ("write_mode_outcomes", inv.write_mode_outcomes, inv.WRITE_MODE_OUTCOMES_SQL),
    ("color_cleaned_descriptions", inv.color_cleaned_descriptions,
     inv.COLOR_CLEANED_DESCRIPTIONS_SQL),
    ("leet_descriptions", inv.leet_descriptions, inv.LEET_DESCRIPTIONS_SQL),
    ("simple_color_lines", inv.simple_color_lines, inv.SIMPLE_COLOR_LINES_SQL),
    ("description_word_counts", inv.description_word_counts, inv.DESCRIPTION_WORD_COUNTS_SQL),
    ("lines_with_word", inv.lines_with_word, inv.LINES_WITH_WORD_SQL),
    ("parse_invoice_dates", inv.parse_invoice_dates, inv.PARSE_INVOICE_DATES_SQL),
    ("invoice_date_offsets", inv.invoice_date_offsets, inv.INVOICE_DATE_OFFSETS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_invoices_match_sql(spark, data_root, tables, name, query, sql):
    root = f"{data_root}/{tables}"
    assert_matches_sql(query(spark, root), sql, root)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_tolerance(spark, data_root, tables):
    rows = inv.approx_distinct_customers(spark, f"{data_root}/{tables}").collect()
    want = dict(duckdb_rows(
        "SELECT Country, count(DISTINCT CustomerId) FROM invoice_lines GROUP BY Country",
        f"{data_root}/{tables}"))
    assert {r["Country"] for r in rows} == set(want)
    for r in rows:
        assert r["exact_customers"] == want[r["Country"]]
        assert abs(r["approx_customers"] - r["exact_customers"]) <= max(
            0.3 * r["exact_customers"], 2)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_unit_price_quantiles_within_rank_bound(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    values = sorted(v for (v,) in duckdb_rows(
        "SELECT UnitPrice FROM invoice_lines WHERE UnitPrice IS NOT NULL", root))
    n = len(values)
    rows = inv.unit_price_quantiles(spark, root).collect()
    assert sorted(r["prob"] for r in rows) == [0.25, 0.5, 0.75]
    for r in rows:
        target = math.ceil(r["prob"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks, "quantile must be a value present in the data"
        assert min(abs(k - target) for k in ranks) <= 0.05 * n


def test_quantity_pivot_matches_rollup_cells(spark, sf001):
    pivot = inv.quantity_pivot_by_country(spark, sf001)
    cells = {}
    for row in pivot.collect():
        d = row["date"]
        for country in pivot.columns[1:]:
            if row[country] is not None:
                cells[(d, country)] = row[country]
    base = {(r["date"], r["Country"]): r["total_quantity"]
            for r in inv.quantity_rollup_date_country(spark, sf001).where("level = 0").collect()
            if r["total_quantity"] is not None}
    assert cells == base


def test_normalize_descriptions(spark, odd_dir):
    rows = {r["Description"]: r for r in inv.normalize_descriptions(spark, odd_dir).collect()}
    for d, r in rows.items():
        assert r["lower_desc"] == d.lower() and r["upper_desc"] == d.upper()
        assert r["trimmed"] == d.strip(" ") and r["ltrimmed"] == d.lstrip(" ")
        assert r["rtrimmed"] == d.rstrip(" ")
        assert r["padded"] == (d[:30] if len(d) >= 30 else d.rjust(30))
        assert r["initcap_desc"] == " ".join(w[:1].upper() + w[1:].lower() for w in d.split(" "))
    assert normalized_rows([(d,) for d in rows]) == normalized_rows(duckdb_rows(
        "SELECT DISTINCT Description FROM invoice_lines WHERE Description IS NOT NULL", odd_dir))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_export_round_trip_is_exact(spark, data_root, tables):
    assert inv.export_round_trip_diff(spark, f"{data_root}/{tables}").count() == 0


def test_export_keeps_line_breaks(spark, tmp_path):
    row = ("1", "S", 'made-up "name",\nsecond line', 1, "3/1/2025 8:05", 1.5, 7, "UK")
    lines = spark.createDataFrame([row], "InvoiceNo string, StockCode string, Description string, Quantity int, "
                                         "InvoiceDate string, UnitPrice double, CustomerId long, Country string")
    inv.export_invoices(lines, str(tmp_path / "out"))
    back = inv.scan_csv(spark, str(tmp_path / "out"), inv.INVOICE_EXPORT_SCHEMA, header=True,
                        date_format="yyyy-MM-dd", multi_line=True).collect()
    assert [r.Description for r in back] == [row[2]]


def test_invoice_csv_drops_malformed_records(spark):
    # Records made up for the test; those after the gap are malformed.
    good = ['1,a,"x, ""y""",3,3/2/2025 11:53,4.95,12004,Japan', ',,"",,,,,', '2,b\\,say "hi" ,-3,,5,,"UK"',
            '"4",c,"line\nbreak","7",,"1.50","9",']
    bad = ['', '  ', '1,2,3', '1,a,x,3,,4.95,12004,Japan,', '1,a,"x,3,,4.95,12004,Japan', '1,a,"x"y,3,,4,1,J',
           '1,a,x,3.0,,4.95,12004,Japan', '1,a,x,3,,4.,12004,Japan', '1,a,x,3000000000,,4,1,J', '1,a,x, 3,,4,1,J']
    df = spark.createDataFrame([(r,) for r in good + bad] + [(None,)], "line string")
    parsed = inv.parse_invoice_csv(df)
    assert {tuple(r) for r in parsed.collect()} == {
        ("1", "a", 'x, "y"', 3, "3/2/2025 11:53", 4.95, 12004, "Japan"), (None,) * 8,
        ("2", "b\\", 'say "hi" ', -3, None, 5.0, None, "UK"), ("4", "c", "line\nbreak", 7, None, 1.5, 9, None)}
    assert parsed.count() == parsed.select("Country").count() == len(good)
    assert dict(parsed.dtypes)["Quantity"] == "int" and dict(parsed.dtypes)["CustomerId"] == "bigint"
