"""Summaries of fixed size that answer questions about very many rows within a stated error.

They are built where rows are read and merged afterwards, so no value is ever shuffled by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values that a frequency summary tracks. Counts are too high by at most 3.5 / 16384 of all rows.
TRACKED_VALUES = 10_000
# Size of a distinct-count summary, as the logarithm of its registers: a standard error of 1.6 %.
LOG_REGISTERS = 12


def heavy_hitters(df: DataFrame, col: str, share: float, out: str = "rows",
                  tracked: int = TRACKED_VALUES) -> DataFrame:
    """Values of ``col`` that make up at least ``share`` of its non-NULL rows, with about how many they have.

    None is missed. Those listed have at most 3.5 / ``tracked`` of all rows less than asked for, and than
    ``out`` says. Work and memory do not depend on the number of different values.
    """
    most = int(1 / (share - 3.5 / tracked)) + 1
    found = df.where(F.col(col).isNotNull()).agg(
        F.count(F.lit(1)).alias("all"),
        F.call_function("approx_top_k", F.col(col), F.lit(most), F.lit(tracked)).alias("top"))
    return (found.select("all", F.inline("top")).where(F.col("count") >= F.col("all") * share)
            .select(F.col("item").alias(col), F.col("count").alias(out)))


def store_daily_distinct(df: DataFrame, day: str, col: str, path: str) -> None:
    """Add one distinct-count summary of ``col`` for each ``day`` in ``df`` to the table at ``path``.

    Earlier summaries stay as they are. A day may get further ones when more of its rows arrive. Rows
    without a day or a value do not count.
    """
    (df.where(F.col(day).isNotNull() & F.col(col).isNotNull()).groupBy(F.col(day).alias("day"))
     .agg(F.hll_sketch_agg(col, F.lit(LOG_REGISTERS)).alias("summary")).write.mode("append").parquet(path))


def rolling_distinct(stored: DataFrame, spans: Sequence[int], day: str = "day", out: str = "distinct_{}d") -> DataFrame:
    """For each stored day, about how many distinct values the last so many days have, for each of ``spans``.

    A value seen on several days counts once. Days without rows are part of a span.
    """
    last = F.explode(F.sequence("day", F.date_add("day", max(spans) - 1)))
    spread = stored.select("day", "summary", last.alias("last"))
    within = lambda days: F.when(F.datediff("last", "day") < days, F.col("summary"))
    return (spread.groupBy("last").agg(
                *(F.hll_sketch_estimate(F.hll_union_agg(within(days))).alias(out.format(days)) for days in spans),
                F.count_if(F.col("last") == F.col("day")).alias("own"))
            .where("own > 0").drop("own").withColumnRenamed("last", day))
