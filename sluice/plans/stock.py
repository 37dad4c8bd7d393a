"""Moving averages over the stock series, globally and per SKU, without single-task windows.

The series is ordered by the unique key ``er`` (gaps allowed). See
:mod:`sluice.operators.windows` for how the order is cut into buckets so that neither the global
series nor the SKU holding a large share of rows is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from sluice.operators.windows import DEFAULT_BUCKET_ROWS, moving_average, running_max, sliding_mean
from sluice.sources.tables import read_table


def stock_series(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_series")


def moving_average_stock(spark: SparkSession, root: str, n: int = 3,
                         bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Trailing ``n``-row mean of stock over the whole series (N rows give N results)."""
    series = stock_series(spark, root).select("er", "stock")
    return moving_average(series, "stock", "er", n, bucket_rows=bucket_rows).select(
        "er", "stock", "moving_avg")


def sliding_mean_stock(spark: SparkSession, root: str, n: int = 3,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Truncated integer mean of every full run of ``n`` consecutive stock values."""
    return sliding_mean(stock_series(spark, root), "stock", "er", n, start_col="start_er",
                        out="mean", bucket_rows=bucket_rows)


def moving_average_by_sku(spark: SparkSession, root: str, n: int = 3,
                          bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Trailing ``n``-row mean of stock within each SKU's own series."""
    series = stock_series(spark, root).select("er", "sku", "stock")
    return moving_average(series, "stock", "er", n, by="sku", bucket_rows=bucket_rows).select(
        "er", "sku", "stock", "moving_avg")


def out_of_stock(series: DataFrame) -> DataFrame:
    """Runs of rows without stock in each SKU's series: first and last key, rows, lowest stock, key of return.

    All rows of a run have the same last row with stock before them and the same next one after them.
    Those two are running extremes, which are found without gathering a SKU's series in one task. Rows
    with NULL stock are passed over; ``back_er`` is NULL while a SKU is still out of stock.
    """
    known = series.where(F.col("stock").isNotNull()).withColumns({
        "stocked": F.when(F.col("stock") > 0, F.col("er")), "reverse": -F.col("er"),
        "stocked_reverse": F.when(F.col("stock") > 0, -F.col("er"))})
    placed = running_max(known, "stocked", "sku", [F.col("er")], F.col("er"), out="before")
    placed = running_max(placed, "stocked_reverse", "sku", [F.col("reverse")], F.col("reverse"), out="after")
    return (placed.where("stock <= 0").groupBy("sku", "before", "after").agg(
                F.min("er").alias("first_er"), F.max("er").alias("last_er"), F.count(F.lit(1)).alias("rows"),
                F.min("stock").alias("lowest"))
            .select("sku", "first_er", "last_er", "rows", "lowest", (-F.col("after")).alias("back_er")))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each SKU was out of stock, for how long, and when stock came back."""
    return out_of_stock(stock_series(spark, root))


# ------------------------------------------------------------------ reference SQL (DuckDB)

MOVING_AVERAGE_STOCK_SQL = """
SELECT er, stock, avg(stock) OVER (ORDER BY er ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM stock_series
"""

SLIDING_MEAN_STOCK_SQL = """
WITH w AS (
  SELECT er, count(*) OVER f AS rows_in, count(stock) OVER f AS vals,
         sum(stock) OVER f AS s, min(er) OVER f AS start_er
  FROM stock_series
  WINDOW f AS (ORDER BY er ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT start_er, CASE WHEN vals = 3 THEN CAST(trunc(s / 3) AS INTEGER) END AS mean
FROM w WHERE rows_in = 3
"""

MOVING_AVERAGE_BY_SKU_SQL = """
SELECT er, sku, stock,
       avg(stock) OVER (PARTITION BY sku ORDER BY er ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_avg
FROM stock_series
"""

STOCKOUT_PERIODS_SQL = """
WITH s AS (
  SELECT *, max(CASE WHEN stock > 0 THEN er END) OVER (PARTITION BY sku ORDER BY er) AS before,
         min(CASE WHEN stock > 0 THEN er END)
           OVER (PARTITION BY sku ORDER BY er ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS back_er
  FROM stock_series WHERE stock IS NOT NULL
)
SELECT sku, min(er) AS first_er, max(er) AS last_er, count(*) AS rows, min(stock) AS lowest, back_er
FROM s WHERE stock <= 0 GROUP BY sku, before, back_er
"""
