"""One view of each quote: its service messages, stored reasons and underwriter notes.

Each table is reduced to one row per quote before the three are joined, so a quote with very many
messages, reasons or notes is aggregated where its rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.patterns import ISO_DATE, find_all
from sluice.plans.decisions import clean_state, decisions_and_rejects, quote_responses, unique_messages
from sluice.plans.notes import quote_notes
from sluice.plans.reason_profiles import quote_reasons

_MESSAGE_TIME = (r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})"
                 r"(?:(\.[0-9]{1,6})[0-9]*)?Z?\z")


def message_time(c: str) -> Column:
    """Zone-free UTC time of ``yyyy-MM-dd HH:mm:ss`` text with space or T, fraction and Z optional."""
    text = F.regexp_replace(c, _MESSAGE_TIME, "$1 $2$3")
    return F.when(F.col(c).rlike(_MESSAGE_TIME), text.try_cast("timestamp_ntz"))


def overview(responses: DataFrame, reasons: DataFrame, notes: DataFrame) -> DataFrame:
    """One row for each quote id that any of the tables holds; counts are 0 where one lacks it."""
    message = F.struct("msg_id", clean_state().alias("state"), message_time("msg_start_ts").alias("started"))
    messages = (responses.where("quote_id IS NOT NULL").select("quote_id", message.alias("message"))
                .groupBy("quote_id").agg(
                    F.count_distinct("message.msg_id").alias("messages"),
                    F.max_by("message", F.struct("message.started", "message.msg_id")).alias("latest_message")))
    fragments = (reasons.where("quote_id IS NOT NULL")
                 .select("quote_id", F.explode_outer("reasons.reason").alias("fragment"))
                 .groupBy("quote_id").agg(F.count_distinct("fragment").alias("fragments")))
    dates = F.transform(find_all("note_text", ISO_DATE), lambda mention: mention.try_cast("date"))
    noted = (notes.where("quote_id IS NOT NULL").groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("notes"), F.max(F.array_max(dates)).alias("last_noted_date")))
    joined = messages.join(fragments, "quote_id", "full").join(noted, "quote_id", "full")
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return joined.select("quote_id", count("messages"), "latest_message", count("fragments"), count("notes"),
                         "last_noted_date", F.current_timestamp().alias("built_at"))


def quote_overview(spark: SparkSession, root: str) -> DataFrame:
    """Messages, latest message, reason fragments and notes of every quote."""
    return overview(quote_responses(spark, root), quote_reasons(spark, root), quote_notes(spark, root))


def profile_changes(responses: DataFrame) -> DataFrame:
    """Profiles that a quote's decision has and the one before had not, or the other way round.

    Decisions follow each other by start time, those without one first, then by message id. Redelivered
    messages count once; rejected documents are passed over.
    """
    accepted, _ = decisions_and_rejects(responses.where("quote_id IS NOT NULL"))
    profiles = F.array_sort(F.array_distinct(F.flatten(F.transform("decision.reasons", lambda g: g["reasons"]["Profile"]))))
    decisions = unique_messages(accepted.select(
        "quote_id", "msg_id", message_time("msg_start_ts").alias("started"), profiles.alias("profiles")))
    in_turn = Window.partitionBy("quote_id").orderBy(F.col("started").asc_nulls_first(), "msg_id")
    pairs = decisions.select("quote_id", "msg_id", "profiles", F.lag("msg_id").over(in_turn).alias("previous_msg_id"),
                             F.lag("profiles").over(in_turn).alias("before")).where("previous_msg_id IS NOT NULL")
    change = lambda one, other, name: F.transform(
        F.array_except(one, other), lambda p: F.struct(p.alias("profile"), F.lit(name).alias("change")))
    changes = F.concat(change("profiles", "before", "added"), change("before", "profiles", "dropped"))
    return pairs.select("quote_id", "msg_id", "previous_msg_id", F.inline(changes))


def decision_changes(spark: SparkSession, root: str) -> DataFrame:
    """What changed in each quote's decision from one message to the next."""
    return profile_changes(quote_responses(spark, root))


# ------------------------------------------------------------------ reference SQL (DuckDB)

# With the fields of latest_message as columns, and without built_at, which is the time of the run.
QUOTE_OVERVIEW_SQL = r"""
WITH m AS (
  SELECT quote_id, msg_id, upper(regexp_replace(state_cd, '^\s+|\s+$', '', 'g')) AS state,
         CASE WHEN regexp_matches(msg_start_ts,
                '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$')
              THEN TRY_CAST(replace(replace(msg_start_ts, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS started
  FROM quote_responses WHERE quote_id IS NOT NULL
), l AS (
  SELECT *, row_number() OVER (PARTITION BY quote_id ORDER BY started DESC NULLS LAST, msg_id DESC) AS i FROM m
), messages AS (
  SELECT quote_id, count(DISTINCT msg_id) AS messages,
         any_value({'msg_id': msg_id, 'state': state, 'started': started}) FILTER (WHERE i = 1) AS latest
  FROM l GROUP BY quote_id
), f AS (
  SELECT quote_id, unnest(reasons.reason) AS fragment FROM quote_reasons
), fragments AS (
  SELECT quote_id, count(DISTINCT fragment) AS fragments FROM f GROUP BY quote_id
), d AS (
  SELECT quote_id, note_id,
         list_max(list_transform(regexp_extract_all(note_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
                                 lambda x: TRY_CAST(x AS DATE))) AS noted
  FROM quote_notes
), notes AS (SELECT quote_id, count(*) AS notes, max(noted) AS noted FROM d GROUP BY quote_id),
q AS (
  SELECT quote_id FROM quote_responses UNION SELECT quote_id FROM quote_reasons
  UNION SELECT quote_id FROM quote_notes
)
SELECT q.quote_id, coalesce(messages, 0), latest.msg_id, latest.state, latest.started, coalesce(fragments, 0), coalesce(notes, 0), noted
FROM q LEFT JOIN messages USING (quote_id) LEFT JOIN fragments USING (quote_id) LEFT JOIN notes USING (quote_id)
WHERE q.quote_id IS NOT NULL
"""
