"""Type inference for text columns, computed by Spark in one aggregate pass.

Spark's CSV reader infers types only while reading files. Text that is already in a table (split
lines, landing tables) gets the same treatment here: one aggregation counts, per column and
candidate type, the non-NULL values that do not convert, and each column takes the narrowest type
every value fits. Only the per-column counts (a few integers per column) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.scalars import parse_event_time, parse_int

# Candidate types from narrowest to widest; text that fits none stays a string.
CANDIDATES = ("int", "bigint", "double", "boolean", "timestamp_ntz")


def _convert(c: Column, type_name: str) -> Column:
    if type_name in ("int", "bigint"):
        return parse_int(c, type_name)
    if type_name == "double":
        return F.when(c.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                      c.try_cast("double"))
    if type_name == "boolean":
        return F.when(F.lower(c).isin("true", "false"), F.lower(c) == "true")
    if type_name == "timestamp_ntz":
        return parse_event_time(c, allow_t_and_z=True)
    raise ValueError(type_name)


def infer_column_types(df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """The narrowest candidate type each text column's non-NULL values all convert to."""
    aggs = []
    for c in cols:
        for t in CANDIDATES:
            failed = F.col(c).isNotNull() & _convert(F.col(c), t).isNull()
            aggs.append(F.count_if(failed).alias(f"{c}|{t}"))
        aggs.append(F.count(c).alias(f"{c}|present"))
    row = df.agg(*aggs).collect()[0].asDict()
    types = {}
    for c in cols:
        fits = [t for t in CANDIDATES if row[f"{c}|{t}"] == 0] if row[f"{c}|present"] else []
        types[c] = fits[0] if fits else "string"
    return types


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert columns to the given types; values that do not convert become NULL."""
    return df.withColumns({c: _convert(F.col(c), t) for c, t in types.items() if t != "string"})


def with_inferred_types(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return apply_types(df, infer_column_types(df, cols))
