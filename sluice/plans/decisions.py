"""Quote-decision jobs: XML messages to nested and flat tables, rejects, and per-state counts.

Messages arrive in ``quote_responses`` (one row per delivery; a redelivered message repeats its
``msg_id`` with identical content). Each document is prepared with JVM-side regex (bulky
elements removed, transport quoting undone) and parsed once by
:func:`sluice.functions.xml_columns.parse_decision`. Jobs that count messages once remove redeliveries
after parsing, so that only short parsed rows are shuffled, never documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.scalars import year_month
from sluice.functions.xml_columns import (DECISION_TYPE, parse_decision, prepare_decision,
                                          split_well_formed)
from sluice.session import fresh_path
from sluice.sources.files import scan_csv
from sluice.sources.tables import read_table

DECISION_COLUMNS = ("quoteId", "company", "line", "reasons")
REJECT_COLUMNS = ("msg_id", "quote_id", "state_cd", "response_xml")

# Stored outcomes: a document is either accepted, with its decision, or rejected, as received.
OUTCOME_SCHEMA = T.StructType(
    [DECISION_TYPE[c] for c in DECISION_COLUMNS]
    + [T.StructField("msg_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (*REJECT_COLUMNS[1:], "outcome")])


def quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_responses")


def unique_messages(responses: DataFrame) -> DataFrame:
    """One row per ``msg_id``.

    Redeliveries are identical copies of the whole row, so a plain ``distinct`` removes them
    exactly; it runs as a hash aggregate with map-side de-duplication, where de-duplicating on
    ``msg_id`` alone would need a sort-based aggregate to carry the text columns.
    """
    return responses.distinct()


def unique_decisions(responses: DataFrame) -> DataFrame:
    """``msg_id``, ``quote_id``, ``state_cd`` and ``decision`` of each accepted message, once each."""
    accepted, _ = decisions_and_rejects(responses)
    return unique_messages(accepted.select("msg_id", "quote_id", "state_cd", "decision"))


def clean_state(c: str = "state_cd"):
    """State code with surrounding white space removed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


# Positional layout of headerless quote-message CSV files.
MESSAGE_CSV_SCHEMA = ("msg_id long, quote_id string, state_cd string, msg_start_ts string, "
                      "response_xml string")


def read_quote_messages_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quote messages from headerless CSV files: id, quote id, state, start time, XML document.

    Documents may span lines inside their quotes, so records are read multi-line; each file is
    then read by one task, and parallelism comes from the number of files.
    """
    return scan_csv(spark, path, MESSAGE_CSV_SCHEMA, multi_line=True)


def decisions_and_rejects(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted documents with their parsed ``decision`` struct, and rejected messages as received."""
    return split_well_formed(responses, "response_xml", "decision")


def etl_xml_decisions_to(responses: DataFrame, out_path: str) -> None:
    """Write accepted decisions as nested Parquet, and rejected messages beside them.

    One pass parses every document once and writes both, partitioned by ``outcome``; earlier output is
    overwritten. Read them with :func:`read_decisions` and :func:`read_rejects`.
    """
    parsed = responses.where(F.col("response_xml").isNotNull()).withColumn(
        "decision", parse_decision(prepare_decision("response_xml")))
    ok = F.col("decision.ok")
    outcomes = parsed.select(
        *[F.when(ok, F.col(f"decision.{c}")).alias(c) for c in DECISION_COLUMNS],
        *[F.when(~ok, F.col(c)).alias(c) for c in REJECT_COLUMNS],
        F.when(ok, "accepted").otherwise("rejected").alias("outcome"))
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(out_path)


def read_decisions(spark: SparkSession, path: str) -> DataFrame:
    """Accepted decisions that :func:`etl_xml_decisions_to` wrote."""
    stored = spark.read.schema(OUTCOME_SCHEMA).parquet(path)
    return stored.where("outcome = 'accepted'").select(*DECISION_COLUMNS)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Rejected messages that :func:`etl_xml_decisions_to` wrote, as received."""
    stored = spark.read.schema(OUTCOME_SCHEMA).parquet(path)
    return stored.where("outcome = 'rejected'").select(*REJECT_COLUMNS)


def etl_xml_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Nested decision rows (redelivered copies included), written as Parquet and read back."""
    out = fresh_path(spark, "xml-decisions")
    etl_xml_decisions_to(quote_responses(spark, root), out)
    return read_decisions(spark, out)


def xml_reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose document is not well-formed after preparation, exactly as received."""
    _, rejected = decisions_and_rejects(quote_responses(spark, root))
    return rejected.select("msg_id", "quote_id", "state_cd", "response_xml")


def leading_date(c: str) -> Column:
    """The date that a text begins with (``yyyy-MM-dd`` or ``yyyyMMdd``); NULL if none or impossible."""
    parts = r"(?s)\A([0-9]{4})(-?)([0-9]{2})\2([0-9]{2}).*\z"
    return F.when(F.col(c).rlike(parts), F.regexp_replace(c, parts, "$1-$3-$4").try_cast("date"))


def reject_counts_by_state_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rejected messages per cleaned state and day, to see where repairs matter most."""
    responses = quote_responses(spark, root).select(
        "msg_id", "response_xml", clean_state().alias("state"), leading_date("msg_start_ts").alias("day"))
    _, rejected = decisions_and_rejects(responses)
    return rejected.groupBy("state", "day").agg(F.count_distinct("msg_id").alias("rejects"))


def decision_header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted message: its own quote id and state next to the ids read from its XML."""
    accepted = unique_decisions(quote_responses(spark, root))
    return accepted.select(
        "msg_id", "quote_id", "state_cd",
        F.col("decision.quoteId").alias("xml_quote_id"),
        F.col("decision.company").alias("company"), F.col("decision.line").alias("line"))


def flat_reasons(accepted: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per reason with its group and position, fields flattened to columns."""
    groups = accepted.select("msg_id", *keep,
                             F.posexplode("decision.reasons").alias("group_pos", "g"))
    reasons = groups.select("msg_id", *keep, "group_pos",
                            F.posexplode("g.reasons").alias("reason_pos", "r"))
    return reasons.select("msg_id", *keep, F.col("group_pos").cast("int"),
                          F.col("reason_pos").cast("int"), "r.*")


def flatten_decision_reasons(spark: SparkSession, root: str) -> DataFrame:
    return flat_reasons(unique_decisions(quote_responses(spark, root)))


def decisions_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Reasons and distinct quotes per cleaned state and cede code."""
    reasons = flat_reasons(unique_decisions(quote_responses(spark, root)),
                           keep=("quote_id", "state_cd"))
    return reasons.groupBy(clean_state().alias("state"), "Cede").agg(
        F.count(F.lit(1)).alias("reasons"), F.count_distinct("quote_id").alias("quotes"))


def quote_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Year-month stamp per message: first eight characters of the start time, dashes removed."""
    messages = quote_responses(spark, root).select("msg_id", "msg_start_ts")
    return unique_messages(messages).select(
        "msg_id", "msg_start_ts", year_month("msg_start_ts").alias("yearmonth"))


def quote_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages and quotes per year-month and cleaned state."""
    msgs = quote_responses(spark, root)
    return msgs.groupBy(year_month("msg_start_ts").alias("yearmonth"), clean_state().alias("state")) \
        .agg(F.count_distinct("msg_id").alias("messages"),
             F.count_distinct("quote_id").alias("quotes"))


# ------------------------------------------------------------------ reference SQL (DuckDB)

QUOTE_YEAR_MONTH_SQL = """
SELECT DISTINCT msg_id, msg_start_ts, replace(substr(msg_start_ts, 1, 8), '-', '') AS yearmonth
FROM quote_responses
"""

QUOTE_MONTH_COUNTS_SQL = r"""
SELECT replace(substr(msg_start_ts, 1, 8), '-', '') AS yearmonth,
       upper(regexp_replace(state_cd, '^\s+|\s+$', '', 'g')) AS state,
       count(DISTINCT msg_id) AS messages, count(DISTINCT quote_id) AS quotes
FROM quote_responses GROUP BY 1, 2
"""
