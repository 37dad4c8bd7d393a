"""Extension points for user code that built-in expressions cannot express.

Built-in expressions are always preferred (they run inside generated JVM code). When user code is
needed, these helpers run it in Arrow batches: a scalar UDF over one column, a row-to-row mapping
with ``mapInArrow`` and a row-to-rows mapping with a Python table function joined laterally.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.functions.scalars import year_month as _year_month_builtin


def _year_month_py(text):
    if text is None:
        return None
    return text[:8].replace("-", "")


_year_month_udf = F.udf(_year_month_py, T.StringType(), useArrow=True)


def year_month(c: Column | str, use_udf: bool = False) -> Column:
    """First eight characters with dashes removed, as a built-in expression or as a Python UDF.

    Both forms give the same result; the UDF form exists to compare with user functions written
    the same way.
    """
    col = F.col(c) if isinstance(c, str) else c
    return _year_month_udf(col) if use_udf else _year_month_builtin(col)


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and build one output row of ``schema`` from its result.

    Runs in Arrow batches per partition; no data passes through the driver. Values arrive as plain
    Python objects, so whole numbers stay exact and NULL is None.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([fn(row) for row in batch.to_pylist()], schema=arrow_schema)

    return df.mapInArrow(apply, out_schema)


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterator[tuple]], cols: Sequence[str],
                  schema: str) -> DataFrame:
    """Apply ``fn(*values)`` to each row's ``cols``; each tuple it yields becomes an output row.

    The function runs as a Python table function joined laterally, so the input row's columns
    are repeated next to every generated row; a row for which ``fn`` yields nothing disappears.
    """

    class _Rows:
        def eval(self, *values):
            yield from fn(*values)

    table_fn = F.udtf(_Rows, returnType=schema)
    return df.lateralJoin(table_fn(*[F.col(c).outer() for c in cols]))
