"""Grouped and whole-table aggregates.

Each function takes ``by`` (a column name or names; empty for one whole-table row) and returns a
``DataFrame``. All aggregates are Spark built-ins with partial (map-side) aggregation, so a hot
group is reduced on every executor before the shuffle. Statistics follow the population or sample
definitions named in their output columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _grouped(df: DataFrame, by: str | Sequence[str], *aggs: Column) -> DataFrame:
    keys = _by(by)
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct rows of a projection (all columns when none are named)."""
    return (df.select(*cols) if cols else df).distinct()


def count_distinct(df: DataFrame, col: str, by: str | Sequence[str] = (), out: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return _grouped(df, by, F.count_distinct(col).alias(out or f"{col}_distinct"))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.05, by: str | Sequence[str] = (),
                    out: str | None = None, exact_out: str | None = None) -> DataFrame:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``.

    With ``exact_out`` the exact count is returned alongside, for checking the estimate.
    """
    aggs = [F.approx_count_distinct(col, rsd).alias(out or f"{col}_approx_distinct")]
    if exact_out:
        aggs.insert(0, F.count_distinct(col).alias(exact_out))
    return _grouped(df, by, *aggs)


def first_last(df: DataFrame, cols: Sequence[str], order_by: Column, by: str | Sequence[str] = (),
               prefix: tuple[str, str] = ("first_", "last_")) -> DataFrame:
    """Values of ``cols`` at the smallest and the largest ``order_by`` of each group."""
    row = F.struct(*[F.col(c) for c in cols])
    agg = _grouped(df, by, F.min_by(row, order_by).alias("_first"),
                   F.max_by(row, order_by).alias("_last"))
    return agg.select(*_by(by),
                      *[F.col(f"_first.{c}").alias(prefix[0] + c) for c in cols],
                      *[F.col(f"_last.{c}").alias(prefix[1] + c) for c in cols])


def min_max(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    return _grouped(df, by, F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max"))


def sums(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Sum and sum of distinct values."""
    return _grouped(df, by, F.sum(col).alias(f"{col}_sum"),
                    F.sum_distinct(col).alias(f"{col}_sum_distinct"))


def average(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    return _grouped(df, by, F.avg(col).alias(f"{col}_avg"))


def dispersion(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Population and sample variance and standard deviation (sample forms NULL for one value)."""
    return _grouped(
        df, by,
        F.var_pop(col).alias("var_pop"), F.var_samp(col).alias("var_samp"),
        F.stddev_pop(col).alias("stddev_pop"), F.stddev_samp(col).alias("stddev_samp"))


def shape_moments(df: DataFrame, col: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Population skewness ``m3 / m2^1.5`` and excess kurtosis ``m4 / m2^2 - 3``.

    NULL (never NaN) when there are no values or they do not vary.
    """
    agg = _grouped(df, by, F.skewness(col).alias("skewness"), F.kurtosis(col).alias("kurtosis"))
    return agg.select(*_by(by), *[F.when(~F.isnan(c), F.col(c)).alias(c)
                                  for c in ("skewness", "kurtosis")])


def covariance(df: DataFrame, x: str, y: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Population and sample covariance over rows where both values are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return _grouped(df, by, F.covar_pop(xs, ys).alias("covar_pop"),
                    F.covar_samp(xs, ys).alias("covar_samp"))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation that is NULL, never NaN or an error, for zero variance or < 2 pairs."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation(df: DataFrame, x: str, y: str, by: str | Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` (NULL for zero variance or fewer than two pairs)."""
    agg = _grouped(df, by, safe_corr(F.col(x), F.col(y)).alias("_c"),
                   F.regr_count(F.col(y), F.col(x)).alias("_n"))
    return agg.select(*_by(by), F.when(F.col("_n") >= 2, F.col("_c")).alias("corr"))


def collect_values(df: DataFrame, col: str, by: str | Sequence[str]) -> DataFrame:
    """Sorted list (repeats kept) and sorted set of a column's values per group.

    Collecting is bounded by the group's own size; use it for naturally small groups only.
    """
    return _grouped(df, by, F.sort_array(F.collect_list(col)).alias(f"{col}_list"),
                    F.sort_array(F.collect_set(col)).alias(f"{col}_set"))


def group_count(df: DataFrame, by: str | Sequence[str], col: str) -> DataFrame:
    """Non-NULL count of ``col`` per group."""
    return _grouped(df, by, F.count(col).alias(f"{col}_count"))


def group_aggregate(df: DataFrame, by: str | Sequence[str], pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Aggregates given as (column, function name) pairs; two functions may share a column.

    Output columns are named ``<column>_<function>`` in the order given.
    """
    aggs = [F.call_function(fn, F.col(c)).alias(f"{c}_{fn}") for c, fn in pairs]
    return _grouped(df, by, *aggs)


def summary_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, population deviation, min and max per column, one row per column.

    One pass computes every statistic of every column; the rows are then unpivoted.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_pop(v).alias(f"{c}__stddev_pop"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev_pop").alias("stddev_pop"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in cols])
    return wide.select(F.inline(rows))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], rel_error: float = 1e-4,
                     by: str | Sequence[str] = ()) -> DataFrame:
    """Quantiles whose rank is within ``rel_error * n`` of the exact rank; one row per probability."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    agg = _grouped(df, by, F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                         F.col("_q").alias("value"))
    return agg.select(*_by(by), F.inline(pairs))


def _grouping_sets(kind: str, df: DataFrame, dims: Sequence[str], measure: Column, out: str) -> DataFrame:
    grouped = df.rollup(*dims) if kind == "rollup" else df.cube(*dims)
    return grouped.agg(F.grouping_id().cast("int").alias("level"), measure.alias(out)).select(
        *dims, "level", out)


def rollup_totals(df: DataFrame, dims: Sequence[str], measure: Column, out: str = "total") -> DataFrame:
    """Totals per full key, per each key prefix and overall; ``level`` is the grouping id."""
    return _grouping_sets("rollup", df, dims, measure, out)


def cube_totals(df: DataFrame, dims: Sequence[str], measure: Column, out: str = "total") -> DataFrame:
    """Totals for every subset of the dimensions; ``level`` is the grouping id."""
    return _grouping_sets("cube", df, dims, measure, out)


def pivot_totals(df: DataFrame, by: str | Sequence[str], on: str, measure: str,
                 values: Sequence | None = None) -> DataFrame:
    """One summed column per value of ``on``; empty cells are NULL.

    Without ``values`` Spark first runs a job to find the distinct values, which are collected to
    the driver: pass them when their number is not known to be small.
    """
    grouped = df.groupBy(*_by(by))
    pivoted = grouped.pivot(on, list(values)) if values is not None else grouped.pivot(on)
    return pivoted.sum(measure)
