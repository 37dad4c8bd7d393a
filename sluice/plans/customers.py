"""Customers of the shop: whom to address, and which purchases cancelled goods go back to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.windows import count_smaller, running_max
from sluice.plans.invoices import invoice_lines, with_invoice_date
from sluice.sources.tables import read_table

SCORES = 5


def _is_cancellation() -> Column:
    return F.col("InvoiceNo").startswith("C")


def segments(lines: DataFrame) -> DataFrame:
    """Last purchase, purchases and value of each customer, each also scored from 1 (lowest) to 5.

    A score says in which fifth of all customers one stands, counted by those with a strictly smaller
    value, so equal customers get equal scores. Cancellations lower the value only.
    """
    bought = lambda c: F.when(~_is_cancellation(), F.col(c))
    # Decimals add up to the same value in any order.
    value = F.sum(F.col("Quantity") * F.col("UnitPrice").cast("decimal(18,6)"))
    customers = (with_invoice_date(lines).where("CustomerId IS NOT NULL AND date IS NOT NULL").groupBy("CustomerId").agg(
        F.max(bought("date")).alias("last_date"), F.count_distinct(bought("InvoiceNo")).alias("invoices"),
        F.round(F.coalesce(value, F.lit(0)), 2).alias("value")).where("last_date IS NOT NULL"))
    n = customers.count()
    for score, key in (("recency", F.unix_date("last_date")), ("frequency", F.col("invoices")),
                       ("monetary", (F.col("value") * 100).cast("long"))):
        customers = count_smaller(customers, key, score)
    scored = [(1 + F.floor(F.col(c) * SCORES / F.lit(n))).cast("int").alias(c) for c in ("recency", "frequency", "monetary")]
    return customers.select("CustomerId", "last_date", "invoices", F.col("value").cast("double").alias("value"), *scored)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """How recently, how often and for how much each customer bought."""
    return segments(invoice_lines(spark, root))


def cancelled_purchases(lines: DataFrame) -> DataFrame:
    """Each cancelled product of an invoice with the latest purchase of it by the same customer until then."""
    timed = with_invoice_date(lines)
    cancelled = (timed.where(_is_cancellation()).groupBy("InvoiceNo", "StockCode", "CustomerId", F.col("invoice_ts").alias("cancelled_at"))
                 .agg((-F.sum(F.coalesce("Quantity", F.lit(0)))).cast("long").alias("units")))
    bought = timed.where(~_is_cancellation() & (F.col("Quantity") > 0) & F.col("invoice_ts").isNotNull()
                         & F.col("CustomerId").isNotNull())
    purchase = F.struct(F.col("invoice_ts").alias("purchased_at"), F.col("InvoiceNo").alias("purchase_no"))
    # Purchases and cancellations form one series for each customer and product, in which the
    # latest purchase so far is a running maximum.
    findable = F.col("CustomerId").isNotNull() & F.col("cancelled_at").isNotNull()
    series = bought.select("CustomerId", "StockCode", F.col("invoice_ts").alias("at"), purchase.alias("purchase")).distinct().unionByName(
        cancelled.where(findable).withColumn("at", F.col("cancelled_at")), allowMissingColumns=True)
    found = running_max(series, "purchase", ["CustomerId", "StockCode"], [F.col("at")], F.unix_timestamp("at"),
                        out="latest", bucket_span=86_400).where("units IS NOT NULL")
    columns = ["InvoiceNo", "StockCode", "CustomerId", "cancelled_at", "units"]
    return found.select(*columns, "latest.purchase_no", "latest.purchased_at").unionByName(
        cancelled.where(~findable).select(*columns), allowMissingColumns=True)


def match_cancellations(spark: SparkSession, root: str) -> DataFrame:
    """The purchase that each cancelled product goes back to, if there is one."""
    return cancelled_purchases(read_table(spark, root, "invoice_lines"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

_TIMED_LINES_SQL = r"""
WITH l AS (
  SELECT *, CASE WHEN regexp_matches(InvoiceDate, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
                 THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS ts, InvoiceNo LIKE 'C%' AS cancels
  FROM invoice_lines
)
"""

CUSTOMER_SEGMENTS_SQL = _TIMED_LINES_SQL + """
, c AS (
  SELECT CustomerId, max(CAST(ts AS DATE)) FILTER (WHERE NOT cancels) AS last_date,
         count(DISTINCT InvoiceNo) FILTER (WHERE NOT cancels) AS invoices,
         round(coalesce(sum(Quantity * CAST(UnitPrice AS DECIMAL(18, 6))), 0), 2) AS value
  FROM l WHERE CustomerId IS NOT NULL AND ts IS NOT NULL GROUP BY 1
), k AS (SELECT * FROM c WHERE last_date IS NOT NULL), r AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_date) - 1 AS a, rank() OVER (ORDER BY invoices) - 1 AS b,
         rank() OVER (ORDER BY value) - 1 AS d
  FROM k
)
SELECT CustomerId, last_date, invoices, CAST(value AS DOUBLE) AS value, CAST(1 + 5 * a // n AS INTEGER) AS recency,
       CAST(1 + 5 * b // n AS INTEGER) AS frequency, CAST(1 + 5 * d // n AS INTEGER) AS monetary
FROM r
"""

MATCH_CANCELLATIONS_SQL = _TIMED_LINES_SQL + """
, c AS (
  SELECT InvoiceNo, StockCode, CustomerId, ts, -sum(coalesce(Quantity, 0)) AS units FROM l WHERE cancels GROUP BY 1, 2, 3, 4
), m AS (
  SELECT c.*, p.InvoiceNo AS purchase_no, p.ts AS purchased_at,
         row_number() OVER (PARTITION BY c.InvoiceNo, c.StockCode, c.CustomerId, c.ts
                            ORDER BY p.ts DESC NULLS LAST, p.InvoiceNo DESC) AS i
  FROM c LEFT JOIN l p ON NOT p.cancels AND p.Quantity > 0 AND p.CustomerId = c.CustomerId
                      AND p.StockCode = c.StockCode AND p.ts <= c.ts
)
SELECT InvoiceNo, StockCode, CustomerId, ts AS cancelled_at, CAST(units AS BIGINT) AS units, purchase_no, purchased_at
FROM m WHERE i = 1
"""
