"""Reason profiles: coded values pulled from XML reason fragments, crossed and de-duplicated.

Input rows carry ``reasons.reason``, an array of ``<reason>`` fragments. Seven coded values are
found by regex inside the content of their elements (all in the JVM), each list is de-duplicated,
and the Cartesian product of the seven lists gives one row per combination. De-duplicating before
the product means every generated row is a distinct output row of that input row, so the product
never produces work beyond its own result.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.scalars import parse_int
from sluice.functions.udfs import map_rows
from sluice.functions.xml_columns import (FRAGMENT_SPECS, content_pattern, explode_product,
                                         extract_tag_values)
from sluice.session import fresh_path, fresh_table_name
from sluice.sinks.writers import write_table
from sluice.sources.tables import read_table

PROFILE_COLUMNS = tuple(out for _, _, out in FRAGMENT_SPECS)


def quote_reasons(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_reasons")


def reason_profiles(reasons: DataFrame) -> DataFrame:
    """Distinct (quote_id, seven coded values) combinations of the given reason rows."""
    rows = reasons.where(F.col("quote_id").isNotNull() & F.col("reasons").isNotNull())
    lists = rows.select(
        parse_int("quote_id", "bigint").alias("quote_id"),
        *[extract_tag_values("reasons.reason", tag, pattern).alias(out)
          for tag, pattern, out in FRAGMENT_SPECS])
    return explode_product(lists, PROFILE_COLUMNS, distinct=True)


def save_reason_profiles(spark: SparkSession, reasons: DataFrame, table: str,
                         path: str | None = None) -> DataFrame:
    """Overwrite catalog table ``table`` with the reason profiles and return the stored rows."""
    write_table(reason_profiles(reasons), table, mode="overwrite", path=path)
    return spark.table(table)


def etl_reason_profiles(spark: SparkSession, root: str) -> DataFrame:
    table = fresh_table_name("reason_profiles")
    return save_reason_profiles(spark, quote_reasons(spark, root), table,
                                path=fresh_path(spark, table))


def reject_profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per reject range: distinct quotes, distinct profile numbers and combinations."""
    profiles = reason_profiles(quote_reasons(spark, root))
    return profiles.groupBy("RejectFromEx").agg(
        F.count_distinct("quote_id").alias("quotes"),
        F.count_distinct("profileNumber").alias("profiles"),
        F.count(F.lit(1)).alias("combos"))


# Evidence that a fragment may say was used: element name and output column.
EVIDENCE = (("LISUsed", "lis_used"), ("MVRUsed", "mvr_used"), ("PriorInsUsed", "prior_ins_used"),
            ("CreditUsed", "credit_used"))
EVIDENCE_ROW = ("quote_id string, profiles array<string>, "
                + ", ".join(f"{out} boolean" for _, out in EVIDENCE))


def _contents(fragment: str, tag: str) -> str:
    return "\n".join(re.findall(content_pattern(tag), fragment, re.ASCII))


def evidence_of_fragment(row: dict) -> dict:
    """A fragment's profile numbers and which evidence it says was used (an uppercase Y)."""
    fragment = row["fragment"]
    return {"quote_id": row["quote_id"],
            "profiles": sorted(set(re.findall("[0-9]+", _contents(fragment, "ProfileNumber")))),
            **{out: "Y" in _contents(fragment, tag) for tag, out in EVIDENCE}}


def evidence_rows(reasons: DataFrame, read: Callable[[dict], dict] = evidence_of_fragment,
                  schema: str = EVIDENCE_ROW) -> DataFrame:
    """One row of ``schema`` for each reason fragment, as ``read`` makes it.

    ``read`` takes a dict of ``quote_id`` and ``fragment``. Repeated input rows count once, equal
    fragments of one row each time.
    """
    rows = reasons.where(F.col("quote_id").isNotNull() & F.col("reasons").isNotNull())
    fragments = (rows.select("quote_id", "reasons").distinct()
                 .select("quote_id", F.explode("reasons.reason").alias("fragment"))
                 .where(F.col("fragment").isNotNull()))
    return map_rows(fragments, read, schema)


def evidence_use_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per profile number: its reason fragments, their quotes, and how many used each kind of evidence."""
    rows = evidence_rows(quote_reasons(spark, root)).withColumn("profileNumber", F.explode("profiles"))
    return rows.groupBy("profileNumber").agg(
        F.count(F.lit(1)).alias("fragments"), F.count_distinct("quote_id").alias("quotes"),
        *[F.count_if(out).alias(out) for _, out in EVIDENCE])


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _values_sql(tag: str, pattern: str) -> str:
    content = content_pattern(tag)
    return (f"flatten(list_transform(frags, lambda f: flatten(list_transform("
            f"regexp_extract_all(f, '{content}', 1), lambda c: regexp_extract_all(c, '{pattern}')))))")


_PROFILE_VALUES_SQL = ",\n  ".join(
    f"list_distinct({_values_sql(tag, pattern)}) AS {out}" for tag, pattern, out in FRAGMENT_SPECS)

REASON_PROFILES_CTE_SQL = f"""
WITH r AS (
  SELECT CASE WHEN regexp_matches(quote_id, '^-?[0-9]+$') THEN TRY_CAST(quote_id AS BIGINT) END
           AS quote_id,
         list_filter(reasons.reason, lambda x: x IS NOT NULL) AS frags
  FROM quote_reasons WHERE quote_id IS NOT NULL AND reasons IS NOT NULL
), v AS (
  SELECT quote_id,
  {_PROFILE_VALUES_SQL}
  FROM r
), profiles AS (
  SELECT DISTINCT v.quote_id, a.x AS profileNumber, b.x AS lisUsedEx, c.x AS MvrusedEx,
         d.x AS PriorInsUsedEx, e.x AS CreditUsedEx, f.x AS cedeCodeEx, g.x AS RejectFromEx
  FROM v, unnest(v.profileNumber) AS a(x), unnest(v.lisUsedEx) AS b(x), unnest(v.MvrusedEx) AS c(x),
       unnest(v.PriorInsUsedEx) AS d(x), unnest(v.CreditUsedEx) AS e(x),
       unnest(v.cedeCodeEx) AS f(x), unnest(v.RejectFromEx) AS g(x)
)
"""

ETL_REASON_PROFILES_SQL = REASON_PROFILES_CTE_SQL + "SELECT * FROM profiles"

REJECT_PROFILE_COUNTS_SQL = REASON_PROFILES_CTE_SQL + """
SELECT RejectFromEx, count(DISTINCT quote_id) AS quotes, count(DISTINCT profileNumber) AS profiles,
       count(*) AS combos
FROM profiles GROUP BY RejectFromEx
"""

_CONTENT_SQL = "array_to_string(regexp_extract_all(f, '{}', 1), chr(10))"
EVIDENCE_USE_BY_PROFILE_SQL = f"""
WITH r AS (
  SELECT DISTINCT quote_id, reasons.reason AS frags FROM quote_reasons
  WHERE quote_id IS NOT NULL AND reasons IS NOT NULL
), s AS (SELECT quote_id, unnest(frags) AS f FROM r),
p AS (
  SELECT quote_id, f,
         unnest(list_distinct(regexp_extract_all({_CONTENT_SQL.format(content_pattern("ProfileNumber"))}, '[0-9]+')))
           AS profileNumber
  FROM s WHERE f IS NOT NULL
)
SELECT profileNumber, count(*) AS fragments, count(DISTINCT quote_id) AS quotes,
  {", ".join(f"count(*) FILTER (WHERE contains({_CONTENT_SQL.format(content_pattern(tag))}, 'Y')) AS {out}"
             for tag, out in EVIDENCE)}
FROM p GROUP BY profileNumber
"""
