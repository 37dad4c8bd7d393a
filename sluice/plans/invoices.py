"""Retail invoice analytics: aggregates, rankings, grouping sets, text clean-up and exports.

All queries read the ``invoice_lines`` table (one row per invoice line, repeated lines kept) and
are composed from ``sluice.operators`` and ``sluice.functions``. Invoice time is the
``M/d/yyyy H:mm`` text in ``InvoiceDate``, parsed zone-free; lines whose text does not parse get a
NULL time and date.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.scalars import (change_case, contains_any, days_between, empty_to_null, has_word,
                                      months_apart, pad_text, parse_int, parse_us_minute, power_offset,
                                      replace_terms, shift_days, split_words, translate_chars,
                                      trim_text)
from sluice.operators import aggregates as agg
from sluice.operators.relational import (drop_nulls, fill_nulls, flag_and_filter, table_diff,
                                         take_rows)
from sluice.operators.windows import rank_by_value
from sluice.session import fresh_path, fresh_table_name
from sluice.sinks.writers import query_view, write_csv, write_with_mode
from sluice.sources.files import scan_csv
from sluice.sources.tables import read_table

# Simple colour words replaced by a token in descriptions.
SIMPLE_COLORS = ("BLACK", "WHITE", "RED", "GREEN", "BLUE")


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def with_invoice_date(df: DataFrame) -> DataFrame:
    """Add ``invoice_ts`` (zone-free timestamp) and ``date`` parsed from ``InvoiceDate``."""
    return df.withColumn("invoice_ts", parse_us_minute("InvoiceDate")).withColumn(
        "date", F.to_date("invoice_ts"))


# ------------------------------------------------------------------ aggregates

def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    q = F.col("Quantity")
    return invoice_lines(spark, root).groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(q).cast("long").alias("qty_sum"),
        F.sum_distinct(q).cast("long").alias("qty_sum_distinct"),
        F.min(q).alias("qty_min"), F.max(q).alias("qty_max"),
        F.avg(q).alias("qty_avg"))


def invoice_quantity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and population deviation of quantity, requested as (column, function) pairs."""
    out = agg.group_aggregate(invoice_lines(spark, root), "InvoiceNo",
                              [("Quantity", "count"), ("Quantity", "avg"),
                               ("Quantity", "stddev_pop")])
    return out.select("InvoiceNo", *[F.col(f"Quantity_{f}").alias(f"quantity_{f}")
                                     for f in ("count", "avg", "stddev_pop")])


def invoice_stock_codes(spark: SparkSession, root: str) -> DataFrame:
    out = agg.collect_values(invoice_lines(spark, root), "StockCode", "InvoiceNo")
    return out.select("InvoiceNo", F.col("StockCode_list").alias("codes_list"),
                      F.col("StockCode_set").alias("codes_set"))


def invoice_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return agg.summary_stats(invoice_lines(spark, root), ["Quantity", "UnitPrice"])


def country_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return agg.dispersion(invoice_lines(spark, root), "UnitPrice", "Country")


def quantity_shape_moments(spark: SparkSession, root: str) -> DataFrame:
    return agg.shape_moments(invoice_lines(spark, root), "Quantity", "Country")


def quantity_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    lines = invoice_lines(spark, root)
    both = F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    x, y = F.when(both, F.col("Quantity").cast("double")), F.when(both, F.col("UnitPrice"))
    return lines.groupBy("Country").agg(
        F.covar_pop(x, y).alias("covar_pop"), F.covar_samp(x, y).alias("covar_samp"),
        F.when(F.regr_count(y, x) >= 2, agg.safe_corr(x, y)).alias("corr"))


def distinct_products_per_country(spark: SparkSession, root: str) -> DataFrame:
    return agg.count_distinct(invoice_lines(spark, root), "StockCode", "Country", out="products")


def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.1) -> DataFrame:
    return agg.approx_distinct(invoice_lines(spark, root), "CustomerId", rsd, "Country",
                               out="approx_customers", exact_out="exact_customers")


def unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return agg.approx_quantiles(invoice_lines(spark, root), "UnitPrice", [0.25, 0.5, 0.75],
                                rel_error=1e-4)


def customer_first_last_purchase(spark: SparkSession, root: str) -> DataFrame:
    lines = with_invoice_date(invoice_lines(spark, root)).where(
        F.col("CustomerId").isNotNull() & F.col("invoice_ts").isNotNull())
    order = F.struct("invoice_ts", "InvoiceNo")
    out = agg.first_last(lines, ["InvoiceNo", "invoice_ts"], order, "CustomerId")
    return out.select("CustomerId",
                      F.col("first_InvoiceNo").alias("first_invoice"),
                      F.col("first_invoice_ts").alias("first_time"),
                      F.col("last_InvoiceNo").alias("last_invoice"),
                      F.col("last_invoice_ts").alias("last_time"))


# ------------------------------------------------------------------ windows

def _ranking_input(spark: SparkSession, root: str) -> DataFrame:
    return with_invoice_date(invoice_lines(spark, root)).where(F.col("CustomerId").isNotNull())


def purchase_ranking_frames(lines: DataFrame) -> DataFrame:
    """Rank, dense rank and running maximum of quantity per customer and day, as table operations.

    Lines are ordered by quantity descending, NULLs last. A customer-day holding a large share of
    all lines is reduced to its distinct quantities first (see
    :func:`sluice.operators.windows.rank_by_value`).
    """
    ranked = rank_by_value(lines.select("CustomerId", "date", "Quantity"), ["CustomerId", "date"],
                           "Quantity", descending=True, rank_out="quantityRank",
                           dense_out="quantityDenseRank", max_out="maxPurchaseQuantity")
    return ranked.select("CustomerId", "date", "Quantity", "quantityRank", "quantityDenseRank",
                         "maxPurchaseQuantity")


PURCHASE_RANKING_VIEW_SQL = """
SELECT CustomerId, date, Quantity,
       rank() OVER w AS quantityRank,
       dense_rank() OVER w AS quantityDenseRank,
       max(Quantity) OVER (PARTITION BY CustomerId, date ORDER BY Quantity DESC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS maxPurchaseQuantity
FROM {view}
WINDOW w AS (PARTITION BY CustomerId, date ORDER BY Quantity DESC NULLS LAST)
"""


def purchase_ranking_sql(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The same ranking written as SQL over a temporary view."""
    view = fresh_table_name("purchase_lines")
    lines.createOrReplaceTempView(view)
    return spark.sql(PURCHASE_RANKING_VIEW_SQL.format(view=view))


def purchase_ranking(spark: SparkSession, root: str) -> DataFrame:
    return purchase_ranking_frames(_ranking_input(spark, root))


def purchase_ranking_via_sql(spark: SparkSession, root: str) -> DataFrame:
    return purchase_ranking_sql(spark, _ranking_input(spark, root))


# Per customer and day first, so that only days have to be compared.
PEAK_PURCHASE_DAY_VIEW_SQL = """
WITH days AS (
  SELECT CustomerId, date, max(Quantity) AS quantity FROM {view}
  WHERE CustomerId IS NOT NULL AND date IS NOT NULL AND Quantity IS NOT NULL
  GROUP BY CustomerId, date
), peaks AS (
  SELECT CustomerId, date, quantity, max(quantity) OVER (PARTITION BY CustomerId) AS peak FROM days
)
SELECT CustomerId, date, quantity AS maxPurchaseQuantity FROM peaks WHERE quantity = peak
"""


def customer_peak_purchase_day(spark: SparkSession, root: str) -> DataFrame:
    """The days on which each customer bought their largest quantity in one line, asked in SQL."""
    view = fresh_table_name("dated_invoice_lines")
    return query_view(spark, with_invoice_date(invoice_lines(spark, root)), view,
                      PEAK_PURCHASE_DAY_VIEW_SQL.format(view=view))


def product_pairs(lines: DataFrame) -> DataFrame:
    """For every two stock codes that share an invoice: invoices with both, and with each.

    An invoice is first reduced to its distinct codes, so its pairs are bounded by the catalogue,
    however many lines it has. Cancellations (numbers starting with C) are left out.
    """
    held = lines.where(~F.col("InvoiceNo").startswith("C") & F.col("StockCode").isNotNull()).select(
        "InvoiceNo", "StockCode").distinct()
    one, other = held.toDF("InvoiceNo", "code_a"), held.toDF("InvoiceNo", "code_b")
    pairs = (one.join(other, "InvoiceNo").where("code_a < code_b")
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("invoices")))
    alone = held.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(alone.toDF("code_a", "invoices_a"), "code_a")
            .join(alone.toDF("code_b", "invoices_b"), "code_b")
            .select("code_a", "code_b", "invoices", "invoices_a", "invoices_b"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How many invoices hold each two products together, for recommendations and shelf planning."""
    return product_pairs(invoice_lines(spark, root))


# ------------------------------------------------------------------ grouping sets and pivots

def quantity_rollup_date_country(spark: SparkSession, root: str) -> DataFrame:
    lines = with_invoice_date(invoice_lines(spark, root))
    return agg.rollup_totals(lines, ["date", "Country"], F.sum("Quantity").cast("long"),
                             "total_quantity")


def quantity_cube_date_country(spark: SparkSession, root: str) -> DataFrame:
    lines = with_invoice_date(invoice_lines(spark, root))
    return agg.cube_totals(lines, ["date", "Country"], F.sum("Quantity").cast("long"),
                           "total_quantity")


def quantity_pivot_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per date, one summed-quantity column per country (columns in country order).

    The distinct countries are collected first - a short list of names - so the pivot itself
    needs no extra job and the column set is explicit.
    """
    lines = with_invoice_date(invoice_lines(spark, root)).select("date", "Country", "Quantity")
    countries = sorted(r[0] for r in lines.select("Country").distinct().collect()
                       if r[0] is not None)
    out = agg.pivot_totals(lines.withColumn("Quantity", F.col("Quantity").cast("long")),
                           "date", "Country", "Quantity", countries)
    return out


# ------------------------------------------------------------------ top-k

def top_invoices_by_value(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` invoices of largest total value (ties by invoice number), ranked 1..k."""
    values = invoice_lines(spark, root).groupBy("InvoiceNo").agg(
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("value"))
    order = [F.col("value").desc_nulls_last(), F.col("InvoiceNo").asc()]
    top = take_rows(values, k, order)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "InvoiceNo", "value")


# ------------------------------------------------------------------ filters and null handling

def expensive_or_postage_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = invoice_lines(spark, root)
    cond = (F.col("StockCode") == "DOT") & (
        (F.col("UnitPrice") > 600) | F.coalesce(F.col("Description").contains("POSTAGE"),
                                                F.lit(False)))
    return flag_and_filter(lines, "isExpensive", cond).select(
        "InvoiceNo", "StockCode", "Description", "UnitPrice", "isExpensive")


def drop_incomplete_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return drop_nulls(invoice_lines(spark, root), "any")


def fill_missing_invoice_fields(spark: SparkSession, root: str) -> DataFrame:
    return fill_nulls(invoice_lines(spark, root),
                      {"Description": "UNKNOWN", "CustomerId": 0, "Quantity": 0})


def fabricated_quantity(spark: SparkSession, root: str) -> DataFrame:
    lines = invoice_lines(spark, root)
    return lines.select("CustomerId", power_offset(F.col("Quantity") * F.col("UnitPrice"), 2.0, 5.0)
                        .cast("double").alias("realQuantity"))


# ------------------------------------------------------------------ text

def _descriptions(spark: SparkSession, root: str) -> DataFrame:
    return invoice_lines(spark, root).select("Description").where(
        F.col("Description").isNotNull()).distinct()


def normalize_descriptions(spark: SparkSession, root: str) -> DataFrame:
    d = F.col("Description")
    return _descriptions(spark, root).select(
        "Description",
        change_case(d, "lower").alias("lower_desc"), change_case(d, "upper").alias("upper_desc"),
        change_case(d, "initcap").alias("initcap_desc"),
        trim_text(d, "both").alias("trimmed"), trim_text(d, "left").alias("ltrimmed"),
        trim_text(d, "right").alias("rtrimmed"), pad_text(d, 30, " ", "left").alias("padded"))


def color_cleaned_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return _descriptions(spark, root).select(
        "Description", replace_terms("Description", SIMPLE_COLORS, "COLOR").alias("color_cleaned"))


def leet_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return _descriptions(spark, root).select(
        "Description", translate_chars("Description", "LET", "137").alias("leet"))


def simple_color_lines(spark: SparkSession, root: str) -> DataFrame:
    lines = invoice_lines(spark, root)
    return flag_and_filter(lines, "hasSimpleColor", contains_any("Description", ["BLACK", "WHITE"])) \
        .select("InvoiceNo", "StockCode", "Description", "hasSimpleColor")


def description_word_counts(spark: SparkSession, root: str) -> DataFrame:
    words = invoice_lines(spark, root).select(F.explode(split_words("Description")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"))


def lines_with_word(spark: SparkSession, root: str, word: str = "WHITE") -> DataFrame:
    return invoice_lines(spark, root).where(has_word("Description", word)).select(
        "InvoiceNo", "StockCode", "Description")


# ------------------------------------------------------------------ dates

def parse_invoice_dates(spark: SparkSession, root: str) -> DataFrame:
    dates = invoice_lines(spark, root).select("InvoiceDate").distinct()
    return with_invoice_date(dates).select("InvoiceDate", "invoice_ts",
                                           F.col("date").alias("invoice_date"))


def invoice_date_offsets(spark: SparkSession, root: str, ref_date: str = "2025-06-30") -> DataFrame:
    pairs = with_invoice_date(invoice_lines(spark, root)).select("InvoiceNo", "date").distinct()
    ref = F.lit(ref_date).cast("date")
    return pairs.select(
        "InvoiceNo", "date",
        shift_days("date", 5).alias("plus_5"), shift_days("date", -5).alias("minus_5"),
        days_between("date", ref).alias("days_to_ref"),
        months_apart("date", ref).alias("months_to_ref"))


# ------------------------------------------------------------------ sinks

INVOICE_EXPORT_SCHEMA = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("date", T.DateType()),
])


# Values may hold line breaks, so each exported file is read back by one task and must stay small.
EXPORT_FILE_ROWS = 1_000_000


def export_invoices(lines: DataFrame, path: str) -> None:
    """Write invoice lines as headed CSV with an ISO ``date`` column, replacing earlier output."""
    out = with_invoice_date(lines).select(*[f.name for f in INVOICE_EXPORT_SCHEMA.fields])
    write_csv(out, path, mode="overwrite", date_format="yyyy-MM-dd", rows_per_file=EXPORT_FILE_ROWS)


def export_invoices_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export invoice lines to CSV below the session's work folder and read them back."""
    path = fresh_path(spark, "invoices-csv")
    export_invoices(invoice_lines(spark, root), path)
    return scan_csv(spark, path, INVOICE_EXPORT_SCHEMA, header=True, date_format="yyyy-MM-dd",
                    multi_line=True)


# A CSV value: in quotes, where an inner quote is written twice, or plain up to the next comma.
_CSV_VALUE = r"""(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)"""

INVOICE_CSV_COLUMNS = ("InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
                       "CustomerId", "Country")


def read_invoice_csv(records: DataFrame, record: str = "line") -> DataFrame:
    """``records`` with ``invoice_line``, the typed values of each headerless CSV record.

    It is NULL for malformed and blank records. A record is malformed if it does not have exactly one value per column, leaves a quote open, has
    text after a closing quote, or holds a number that does not fit its type. Empty values are NULL.
    """
    # With a comma in front, every value is matched together with its comma, empty ones too.
    line = F.concat(F.lit(","), F.col(record))
    whole = rf"\A(?:,{_CSV_VALUE}){{{len(INVOICE_CSV_COLUMNS)}}}\z"
    values = F.when(line.rlike(whole), F.regexp_extract_all(line, F.lit(f",({_CSV_VALUE})"), F.lit(1)))

    def plain(i: int) -> Column:
        value = F.get("_values", i)
        inner = F.replace(F.expr(f"substring(_values[{i}], 2, length(_values[{i}]) - 2)"), F.lit('""'), F.lit('"'))
        return empty_to_null(F.when(value.startswith('"'), inner).otherwise(value))

    # Exploding a single value keeps it from being worked out again wherever it is used.
    once = lambda value: F.explode(F.array(value))
    texts = records.withColumn("_values", once(values)).withColumn(
        "_texts", F.struct(*(plain(i).alias(name) for i, name in enumerate(INVOICE_CSV_COLUMNS))))
    price = F.col("_texts.UnitPrice")
    numbers = {"Quantity": parse_int("_texts.Quantity"), "CustomerId": parse_int("_texts.CustomerId", "bigint"),
               "UnitPrice": F.when(price.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), price.try_cast("double"))}
    fits = F.col("_values").isNotNull()
    for name, number in numbers.items():
        fits = fits & (F.col(f"_texts.{name}").isNull() | number.isNotNull())
    typed = F.struct(*(numbers.get(name, F.col(f"_texts.{name}")).alias(name) for name in INVOICE_CSV_COLUMNS))
    return texts.withColumn("invoice_line", once(F.when(fits, typed))).drop("_values", "_texts")


def parse_invoice_csv(records: DataFrame, record: str = "line") -> DataFrame:
    """The typed invoice lines of ``read_invoice_csv`` without malformed and blank records."""
    return read_invoice_csv(records, record).where("invoice_line IS NOT NULL").select("invoice_line.*")


def invoice_csv_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """The tills' CSV exports as typed invoice lines, without their malformed records."""
    return parse_invoice_csv(read_table(spark, root, "invoice_csv"))


def export_round_trip_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose count differs between the invoice lines and their CSV export read back.

    An export check for downstream consumers: empty when every value survives the CSV round trip.
    ``_side`` says whether a row is missing from the export or extra in it.
    """
    lines = with_invoice_date(invoice_lines(spark, root)).select(
        *[f.name for f in INVOICE_EXPORT_SCHEMA.fields])
    return table_diff(lines, export_invoices_csv(spark, root))


WRITE_MODES = ("append", "overwrite", "errorifexists", "ignore")


def write_mode_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Rows left in a target that already holds the data, after a second write per save mode."""
    lines = invoice_lines(spark, root)
    results = []
    for mode in WRITE_MODES:
        target = fresh_path(spark, f"write-mode-{mode}")
        write_with_mode(lines, target, "parquet", "errorifexists")
        failed = False
        try:
            write_with_mode(lines, target, "parquet", mode)
        except AnalysisException:
            failed = True
        results.append((mode, spark.read.parquet(target).count(), failed))
    schema = "mode string, rows_after bigint, second_write_failed boolean"
    return spark.createDataFrame(results, schema)


# ------------------------------------------------------------------ reference SQL (DuckDB)

_INVOICE_TS_SQL = (
    "CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$') "
    "THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END")

INVOICE_TOTALS_SQL = """
SELECT InvoiceNo, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS qty_sum,
       CAST(sum(DISTINCT Quantity) AS BIGINT) AS qty_sum_distinct,
       min(Quantity) AS qty_min, max(Quantity) AS qty_max, avg(Quantity) AS qty_avg
FROM invoice_lines GROUP BY InvoiceNo
"""

INVOICE_QUANTITY_STATS_SQL = """
SELECT InvoiceNo, count(Quantity) AS quantity_count, avg(Quantity) AS quantity_avg,
       stddev_pop(Quantity) AS quantity_stddev_pop
FROM invoice_lines GROUP BY InvoiceNo
"""

INVOICE_STOCK_CODES_SQL = """
SELECT InvoiceNo, list_sort(list(StockCode) FILTER (WHERE StockCode IS NOT NULL)) AS codes_list,
       list_sort(list(DISTINCT StockCode) FILTER (WHERE StockCode IS NOT NULL)) AS codes_set
FROM invoice_lines GROUP BY InvoiceNo
"""

INVOICE_SUMMARY_STATS_SQL = """
SELECT 'Quantity' AS column_name, count(Quantity) AS count, avg(Quantity) AS mean,
       stddev_pop(Quantity) AS stddev_pop, CAST(min(Quantity) AS DOUBLE) AS min,
       CAST(max(Quantity) AS DOUBLE) AS max FROM invoice_lines
UNION ALL
SELECT 'UnitPrice', count(UnitPrice), avg(UnitPrice), stddev_pop(UnitPrice), min(UnitPrice),
       max(UnitPrice) FROM invoice_lines
"""

COUNTRY_PRICE_DISPERSION_SQL = """
SELECT Country, var_pop(UnitPrice) AS var_pop, var_samp(UnitPrice) AS var_samp,
       stddev_pop(UnitPrice) AS stddev_pop, stddev_samp(UnitPrice) AS stddev_samp
FROM invoice_lines GROUP BY Country
"""

QUANTITY_SHAPE_MOMENTS_SQL = """
WITH m AS (SELECT Country, avg(Quantity) AS mu FROM invoice_lines GROUP BY Country),
p AS (
  SELECT l.Country, count(l.Quantity) AS n,
         sum(power(l.Quantity - m.mu, 2)) AS s2, sum(power(l.Quantity - m.mu, 3)) AS s3,
         sum(power(l.Quantity - m.mu, 4)) AS s4
  FROM invoice_lines l JOIN m ON l.Country = m.Country GROUP BY l.Country
)
SELECT Country,
       CASE WHEN n > 0 AND s2 > 0 THEN (s3 / n) / power(s2 / n, 1.5) END AS skewness,
       CASE WHEN n > 0 AND s2 > 0 THEN (s4 / n) / power(s2 / n, 2) - 3 END AS kurtosis
FROM p
"""

QUANTITY_PRICE_CORRELATION_SQL = """
WITH b AS (SELECT Country, CAST(Quantity AS DOUBLE) AS x, UnitPrice AS y FROM invoice_lines
           WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL)
SELECT c.Country, covar_pop(x, y) AS covar_pop,
       CASE WHEN count(x) >= 2 THEN covar_samp(x, y) END AS covar_samp,
       CASE WHEN count(x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM (SELECT DISTINCT Country FROM invoice_lines) c LEFT JOIN b ON b.Country = c.Country
GROUP BY c.Country
"""

DISTINCT_PRODUCTS_PER_COUNTRY_SQL = """
SELECT Country, count(DISTINCT StockCode) AS products FROM invoice_lines GROUP BY Country
"""

CUSTOMER_FIRST_LAST_PURCHASE_SQL = f"""
WITH t AS (SELECT CustomerId, InvoiceNo, {_INVOICE_TS_SQL} AS ts FROM invoice_lines)
SELECT CustomerId, arg_min(InvoiceNo, (ts, InvoiceNo)) AS first_invoice, min(ts) AS first_time,
       arg_max(InvoiceNo, (ts, InvoiceNo)) AS last_invoice, max(ts) AS last_time
FROM t WHERE CustomerId IS NOT NULL AND ts IS NOT NULL GROUP BY CustomerId
"""

PURCHASE_RANKING_SQL = f"""
WITH t AS (SELECT CustomerId, CAST({_INVOICE_TS_SQL} AS DATE) AS date, Quantity FROM invoice_lines
           WHERE CustomerId IS NOT NULL)
SELECT CustomerId, date, Quantity,
       CAST(rank() OVER w AS INTEGER) AS quantityRank,
       CAST(dense_rank() OVER w AS INTEGER) AS quantityDenseRank,
       max(Quantity) OVER (PARTITION BY CustomerId, date) AS maxPurchaseQuantity
FROM t
WINDOW w AS (PARTITION BY CustomerId, date ORDER BY Quantity DESC NULLS LAST)
"""

QUANTITY_ROLLUP_DATE_COUNTRY_SQL = f"""
WITH t AS (SELECT CAST({_INVOICE_TS_SQL} AS DATE) AS date, Country, Quantity FROM invoice_lines)
SELECT date, Country, CAST(grouping(date, Country) AS INTEGER) AS level,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM t GROUP BY ROLLUP (date, Country)
"""

QUANTITY_CUBE_DATE_COUNTRY_SQL = f"""
WITH t AS (SELECT CAST({_INVOICE_TS_SQL} AS DATE) AS date, Country, Quantity FROM invoice_lines)
SELECT date, Country, CAST(grouping(date, Country) AS INTEGER) AS level,
       CAST(sum(Quantity) AS BIGINT) AS total_quantity
FROM t GROUP BY CUBE (date, Country)
"""

TOP_INVOICES_BY_VALUE_SQL = """
WITH v AS (SELECT InvoiceNo, sum(Quantity * UnitPrice) AS value FROM invoice_lines GROUP BY InvoiceNo)
SELECT CAST(row_number() OVER (ORDER BY value DESC NULLS LAST, InvoiceNo) AS INTEGER) AS rank,
       InvoiceNo, value
FROM v ORDER BY value DESC NULLS LAST, InvoiceNo LIMIT 10
"""

EXPORT_INVOICES_CSV_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerId, Country,
       CAST({_INVOICE_TS_SQL} AS DATE) AS date
FROM invoice_lines
"""

EXPENSIVE_OR_POSTAGE_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, UnitPrice, true AS isExpensive FROM invoice_lines
WHERE StockCode = 'DOT' AND (UnitPrice > 600 OR coalesce(contains(Description, 'POSTAGE'), false))
"""

DROP_INCOMPLETE_INVOICE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE InvoiceNo IS NOT NULL AND StockCode IS NOT NULL AND Description IS NOT NULL
  AND Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
  AND NOT isnan(UnitPrice) AND CustomerId IS NOT NULL AND Country IS NOT NULL
"""

FILL_MISSING_INVOICE_FIELDS_SQL = """
SELECT InvoiceNo, StockCode, coalesce(Description, 'UNKNOWN') AS Description,
       coalesce(Quantity, 0) AS Quantity, InvoiceDate, UnitPrice,
       coalesce(CustomerId, 0) AS CustomerId, Country
FROM invoice_lines
"""

FABRICATED_QUANTITY_SQL = """
SELECT CustomerId, power(Quantity * UnitPrice, 2) + 5 AS realQuantity FROM invoice_lines
"""

WRITE_MODE_OUTCOMES_SQL = """
SELECT * FROM (VALUES
  ('append', (SELECT 2 * count(*) FROM invoice_lines), false),
  ('overwrite', (SELECT count(*) FROM invoice_lines), false),
  ('errorifexists', (SELECT count(*) FROM invoice_lines), true),
  ('ignore', (SELECT count(*) FROM invoice_lines), false)) AS t(mode, rows_after, second_write_failed)
"""

COLOR_CLEANED_DESCRIPTIONS_SQL = """
SELECT DISTINCT Description, regexp_replace(Description, 'BLACK|WHITE|RED|GREEN|BLUE', 'COLOR', 'g')
  AS color_cleaned
FROM invoice_lines WHERE Description IS NOT NULL
"""

LEET_DESCRIPTIONS_SQL = """
SELECT DISTINCT Description, translate(Description, 'LET', '137') AS leet
FROM invoice_lines WHERE Description IS NOT NULL
"""

SIMPLE_COLOR_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, true AS hasSimpleColor FROM invoice_lines
WHERE contains(Description, 'BLACK') OR contains(Description, 'WHITE')
"""

DESCRIPTION_WORD_COUNTS_SQL = """
SELECT word, count(*) AS uses
FROM (SELECT unnest(string_split(Description, ' ')) AS word FROM invoice_lines
      WHERE Description IS NOT NULL)
GROUP BY word
"""

LINES_WITH_WORD_SQL = """
SELECT InvoiceNo, StockCode, Description FROM invoice_lines
WHERE list_contains(string_split(Description, ' '), 'WHITE')
"""

PARSE_INVOICE_DATES_SQL = f"""
SELECT InvoiceDate, {_INVOICE_TS_SQL} AS invoice_ts, CAST({_INVOICE_TS_SQL} AS DATE) AS invoice_date
FROM (SELECT DISTINCT InvoiceDate FROM invoice_lines)
"""

INVOICE_DATE_OFFSETS_SQL = f"""
WITH d AS (SELECT DISTINCT InvoiceNo, CAST({_INVOICE_TS_SQL} AS DATE) AS date FROM invoice_lines),
r AS (SELECT DATE '2025-06-30' AS ref)
SELECT InvoiceNo, date, CAST(date + INTERVAL 5 DAY AS DATE) AS plus_5,
       CAST(date - INTERVAL 5 DAY AS DATE) AS minus_5,
       CAST(date - ref AS INTEGER) AS days_to_ref,
       CASE WHEN date IS NULL THEN NULL
            WHEN day(date) = day(ref) OR (date = last_day(date) AND ref = last_day(ref))
            THEN CAST((year(date) - year(ref)) * 12 + month(date) - month(ref) AS DOUBLE)
            ELSE round((year(date) - year(ref)) * 12 + month(date) - month(ref)
                       + (day(date) - day(ref)) / 31.0, 8) END AS months_to_ref
FROM d, r
"""

# The export is exact, so the difference is empty.
EXPORT_ROUND_TRIP_DIFF_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, UnitPrice, CustomerId, Country,
       CAST(NULL AS DATE) AS date, '' AS _side
FROM invoice_lines WHERE false
"""

CUSTOMER_PEAK_PURCHASE_DAY_SQL = f"""
WITH t AS (SELECT CustomerId, CAST({_INVOICE_TS_SQL} AS DATE) AS date, Quantity FROM invoice_lines),
m AS (SELECT CustomerId, max(Quantity) AS peak FROM t WHERE date IS NOT NULL GROUP BY CustomerId)
SELECT DISTINCT t.CustomerId, t.date, m.peak AS maxPurchaseQuantity
FROM t JOIN m ON t.CustomerId = m.CustomerId AND t.Quantity = m.peak WHERE t.date IS NOT NULL
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
           WHERE NOT starts_with(InvoiceNo, 'C') AND StockCode IS NOT NULL),
n AS (SELECT StockCode, count(*) AS n FROM h GROUP BY StockCode)
SELECT a.StockCode AS code_a, b.StockCode AS code_b, count(*) AS invoices,
       any_value(na.n) AS invoices_a, any_value(nb.n) AS invoices_b
FROM h a JOIN h b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
JOIN n na ON na.StockCode = a.StockCode JOIN n nb ON nb.StockCode = b.StockCode
GROUP BY a.StockCode, b.StockCode
"""
