"""Projections, filters, null handling, distribution, sorting and set operations.

Thin, named compositions of DataFrame methods. They exist so jobs read as a sequence of intent
(``require_not_null``, ``flag_and_filter``, ``table_diff``) while Catalyst still sees plain
projections and filters it can push into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def select_columns(df: DataFrame, *cols: ColumnOrName) -> DataFrame:
    """Project by name, column object or SQL expression text."""
    return df.select(*[F.expr(c) if isinstance(c, str) and not c.isidentifier() else c
                       for c in cols])


def select_expressions(df: DataFrame, *exprs: str) -> DataFrame:
    """Project SQL expressions such as ``*`` or ``a * 2 AS b``."""
    return df.selectExpr(*exprs)


def add_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace computed columns."""
    return df.withColumns(exprs)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    return df.drop(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Change column types; values that do not convert become NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_rows(df: DataFrame, *conds: ColumnOrName) -> DataFrame:
    """Keep rows passing every condition, given as columns or SQL text."""
    out = df
    for c in conds:
        out = out.where(F.expr(c) if isinstance(c, str) else c)
    return out


def filter_membership(df: DataFrame, col: str, values: Iterable, any_of: Sequence[Column]) -> DataFrame:
    """Rows whose ``col`` is in ``values`` and that pass at least one of ``any_of``."""
    extra = F.lit(False)
    for c in any_of:
        extra = extra | F.coalesce(c, F.lit(False))
    return df.where(F.col(col).isin(list(values)) & extra)


def flag_and_filter(df: DataFrame, name: str, cond: Column) -> DataFrame:
    """Store a predicate as a boolean column (NULL read as false) and keep the rows where it holds."""
    return df.withColumn(name, F.coalesce(cond, F.lit(False))).where(F.col(name))


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def select_nested(df: DataFrame, *paths: str) -> DataFrame:
    """Project dotted paths out of structs (and arrays of structs)."""
    return df.select(*[F.col(p).alias(p.replace(".", "_")) for p in paths])


def drop_nulls(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any (or all) chosen columns are NULL or NaN."""
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column; each value must match its column's type."""
    return df.fillna(dict(values))


def repartition_rows(df: DataFrame, n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Full shuffle by count, key or both."""
    if n is None:
        return df.repartition(*by)
    return df.repartition(n, *by)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions without a shuffle."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition, for spotting skew."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for reuse inside the ``with`` block, then release it."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def sort_rows(df: DataFrame, *keys: Column) -> DataFrame:
    """Global sort (range-partitioned by Spark); keys carry their own direction and NULL order."""
    return df.orderBy(*keys)


def take_rows(df: DataFrame, n: int, order_by: Sequence[Column] = ()) -> DataFrame:
    """First ``n`` rows; with an order this is a top-k that Spark runs as a per-task heap."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column position, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def table_diff(expected: DataFrame, actual: DataFrame, buckets: int = 4096) -> DataFrame:
    """Rows whose multiplicities differ, tagged ``missing`` (only expected) or ``extra``.

    Rows are dealt into ``buckets`` by hash, and each bucket is reduced to order-free checksums that
    cancel out between equal sides. Only rows of buckets whose checksums differ are compared whole, so
    equal tables are read once and never shuffled. Columns are matched by position. The checksums are
    computed when this is called.
    """
    columns = expected.columns
    both = (expected.withColumn("_count", F.lit(1)).union(actual.withColumn("_count", F.lit(-1)))
            .withColumn("_hash", F.xxhash64(*columns)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets))))
    # Two other hashes in parts of 32 bits, whose sums cannot overflow.
    other = F.xxhash64(F.lit("other"), *columns)
    parts = [F.lit(1), F.shiftrightunsigned("_hash", 32), F.shiftrightunsigned(other, 32),
             other.bitwiseAND(F.lit((1 << 32) - 1))]
    sums = both.groupBy("_bucket").agg(*(F.sum(part * F.col("_count")).alias(f"_{i}") for i, part in enumerate(parts)))
    differing = [row[0] for row in sums.where(" OR ".join(f"_{i} <> 0" for i in range(len(parts)))).collect()]
    counts = (both.where(F.col("_bucket").isin(differing)).groupBy(*columns).agg(F.sum("_count").alias("_count"))
              .where("_count <> 0"))
    times = F.explode(F.array_repeat(F.when(F.col("_count") > 0, "missing").otherwise("extra"),
                                     F.abs("_count").cast("int")))
    return counts.select(*columns, times.alias("_side"))
