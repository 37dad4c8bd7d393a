"""Ordered-window computations that never gather a whole series or a hot group in one task.

Spark evaluates a window per ``partitionBy`` group inside one task, and a window without
``partitionBy`` inside a single task for the whole table. Both break down at scale when a series is
global or one group (a visitor, a SKU) holds a large share of all rows. The functions here take the
same path for groups of every size:

* trailing frames run inside ranges of the order key, cut at quantiles of all rows, so a range holds
  about ``bucket_rows`` rows however its keys are spread. Only the first ``n - 1`` rows of each range
  are evaluated again, over the first and last ``n - 1`` rows of every range;
* the running maximum runs inside fixed spans of the order key, on top of the maximum of all earlier
  spans, which comes from one pre-aggregated row per group and span;
* ranks are taken among a group's distinct values, counted before the shuffle, and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target rows per range of the order key.
DEFAULT_BUCKET_ROWS = 1_000_000


def _as_list(x: str | Sequence[str] | None) -> list[str]:
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


def _join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Null-safe left join on ``keys``; the right side's key columns are dropped afterwards."""
    renamed = right.select(
        *[F.col(c).alias(prefix + c) for c in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = F.lit(True)
    for c in keys:
        cond = cond & left[c].eqNullSafe(renamed[prefix + c])
    return left.join(renamed, cond, "left").drop(*[prefix + c for c in keys])


def _range_number(key: Column, cuts: Sequence[int]) -> Column:
    """Number of ``cuts`` (sorted) that are not above ``key``, by binary search.

    The cuts are one literal array and the search is one expression, so plans stay as small for many
    thousand ranges as for two.
    """
    sorted_cuts = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.get(sorted_cuts, found + step - 1) <= key, found + step).otherwise(found))


def order_buckets(df: DataFrame, order_key: Column, bucket_rows: int = DEFAULT_BUCKET_ROWS,
                  bucket_col: str = "_bucket") -> DataFrame:
    """Add ``bucket_col``, a number that never decreases with the integral ``order_key``.

    Buckets are cut at approximate quantiles of all rows, found in one pass over the key alone, so each
    holds about ``bucket_rows`` rows; a few stray keys change nothing. NULL keys are in bucket 0.
    """
    keys = df.select(order_key.cast("long").alias("_okey"))
    wanted = -(-keys.count() // bucket_rows)
    shares = [i / wanted for i in range(1, wanted)]
    cuts = keys.agg(F.percentile_approx("_okey", shares, 20 * wanted)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    return df.withColumn(bucket_col, _range_number(order_key.cast("long"), cuts) if cuts else F.lit(0))


def count_smaller(df: DataFrame, order_key: Column, out: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add to each row how many rows of the whole table have a strictly smaller integral ``order_key``.

    Rows are counted inside ranges of the key, on top of the sizes of all earlier ranges. Equal keys
    share a range and get the same number.
    """
    ranged = order_buckets(df, order_key, bucket_rows)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row for each range, so this window without groups is small.
    earlier = F.coalesce(F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.rank().over(Window.partitionBy("_bucket").orderBy(order_key)) - 1
    return (ranged.withColumn("_inside", inside).join(sizes.select("_bucket", earlier.alias("_earlier")), "_bucket")
            .withColumn(out, F.col("_earlier") + F.col("_inside")).select(*[c for c in df.columns if c != out], out))


def running_max(
    df: DataFrame,
    col: str,
    by: str | Sequence[str],
    order_by: Sequence[Column],
    bucket_key: Column,
    out: str = "running_max",
    bucket_span: int = 3600,
) -> DataFrame:
    """Largest non-NULL ``col`` from the start of each group up to and including each row.

    Rows are ordered by ``order_by``; rows tied on it share one position (a RANGE frame), so the
    result does not depend on how ties are broken. ``bucket_key`` is an integral expression that
    never decreases along ``order_by`` (for example event time in seconds). Rows whose keys fall into
    the same ``bucket_span`` meet in one task; it does not change the result.
    """
    by = _as_list(by)
    keys = by + ["_bucket"]
    b = df.withColumn("_bucket", F.floor(bucket_key / F.lit(bucket_span)))
    local = b.withColumn("_local_max", F.max(col).over(Window.partitionBy(*keys).orderBy(*order_by)))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (b.groupBy(*keys).agg(F.max(col).alias("_span_max"))
             .select(*keys, F.max("_span_max").over(earlier).alias("_carry")))
    return _join_on_keys(local, carry, keys, "_ck_").withColumn(
        out, F.greatest("_local_max", "_carry")).drop("_local_max", "_carry", "_bucket")


def trailing_rows(
    df: DataFrame,
    order_col: str,
    n: int,
    aggregates: Callable[[Window], dict[str, Column]],
    by: str | Sequence[str] = (),
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Aggregates over each row and the ``n - 1`` rows before it, per group, ordered by a unique key.

    ``aggregates(window)`` returns named aggregate columns over the given frame; ``order_col`` must
    be integral and unique within a group. Inside a bucket the frame is evaluated directly. The first
    ``n - 1`` rows of each bucket, whose frames may reach into earlier buckets, are evaluated again
    over the boundary table (first and last ``n - 1`` rows of every bucket) and the two parts are
    concatenated, so no join is needed.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    by = _as_list(by)
    b = order_buckets(df, F.col(order_col), bucket_rows)
    keys = by + ["_bucket"]
    frame = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(n - 1), 0)
    aggs = aggregates(frame)
    names = list(aggs)
    b = b.withColumns({
        **aggs,
        "_pos": F.row_number().over(Window.partitionBy(*keys).orderBy(order_col)),
        "_cnt": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })
    out_cols = [c for c in df.columns if c not in names] + names
    if n == 1:
        return b.select(*out_cols)
    inner = b.where(F.col("_pos") >= n).select(*out_cols)
    # Every row whose frame crosses a bucket start is among the first n-1 rows of its bucket, and
    # every earlier row such a frame reaches is among the last n-1 rows of its own bucket.
    edge = b.where((F.col("_pos") < n) | (F.col("_pos") > F.col("_cnt") - (n - 1))).drop(*names)
    frame_group = Window.partitionBy(*by).orderBy(order_col).rowsBetween(-(n - 1), 0)
    head = edge.withColumns(aggregates(frame_group)).where(F.col("_pos") < n).select(*out_cols)
    return inner.unionByName(head)


def moving_average(
    df: DataFrame,
    col: str,
    order_col: str,
    n: int = 3,
    by: str | Sequence[str] = (),
    out: str = "moving_avg",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Trailing mean of the non-NULL ``col`` values over each row and the ``n - 1`` before it.

    Short frames at a series start count, so N rows give N results; a frame of only NULLs gives
    NULL.
    """
    return trailing_rows(df, order_col, n, lambda w: {out: F.avg(col).over(w)}, by, bucket_rows)


def sliding_mean(
    df: DataFrame,
    col: str,
    order_col: str,
    n: int = 3,
    by: str | Sequence[str] = (),
    start_col: str = "start_key",
    out: str = "mean",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Integer mean of every full run of ``n`` consecutive values: N rows give N - n + 1 results.

    The sum is divided by ``n`` and truncated toward zero; a run holding a NULL gives NULL.
    ``start_col`` is the order key of the run's first row.
    """
    def aggs(w: Window) -> dict[str, Column]:
        return {
            "_run_rows": F.count(F.lit(1)).over(w),
            "_run_values": F.count(col).over(w),
            "_run_sum": F.sum(F.col(col).cast("long")).over(w),
            "_run_start": F.min(order_col).over(w),
        }

    runs = trailing_rows(df.select(*_as_list(by), order_col, col), order_col, n, aggs, by,
                         bucket_rows)
    return runs.where(F.col("_run_rows") == n).select(
        *_as_list(by),
        F.col("_run_start").alias(start_col),
        F.when(F.col("_run_values") == n, F.expr(f"_run_sum div {int(n)}").cast("int")).alias(out),
    )


def rank_rows(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
              out: str = "rank") -> DataFrame:
    """Rank with gaps after ties inside each group."""
    return df.withColumn(out, F.rank().over(Window.partitionBy(*by).orderBy(*order_by)))


def dense_rank_rows(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
                    out: str = "dense_rank") -> DataFrame:
    """Rank without gaps inside each group."""
    return df.withColumn(out, F.dense_rank().over(Window.partitionBy(*by).orderBy(*order_by)))


def rank_by_value(
    df: DataFrame,
    by: str | Sequence[str],
    col: str,
    descending: bool = True,
    rank_out: str = "rank",
    dense_out: str = "dense_rank",
    max_out: str = "running_max",
) -> DataFrame:
    """Rank, dense rank and running maximum of rows ordered by one column per group.

    Rows are ordered by ``col`` (descending by default) with NULLs last; equal values tie, and the
    NULLs tie with each other. ``rank`` is 1 plus the rows ordered strictly before, ``dense_rank``
    1 plus the distinct values ordered strictly before, and ``running_max`` the largest non-NULL
    value from the group's first row up to this one.

    Rows are counted per group and value before anything is shuffled, the distinct values are ranked,
    and their ranks are joined to the rows.
    """
    by = _as_list(by)
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    so_far = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = df.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_rows")).select(
        *by, col,
        (F.sum("_rows").over(so_far) - F.col("_rows") + 1).cast("int").alias(rank_out),
        F.count(F.lit(1)).over(so_far).cast("int").alias(dense_out),
        F.max(col).over(so_far).alias(max_out))
    return _join_on_keys(df, ranks, [*by, col], "_rk_")
