"""Underwriter notes: splitting legacy multi-entry notes and finding, masking or rewriting dates.

Date mentions are matches of ``yyyy-MM-dd`` shapes (ASCII digits, month and day unchecked),
found left to right without overlap. Queries are projections of built-in regex functions over
``quote_notes``; only the timeline runs a Python function, which callers can replace by their own.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.patterns import (ISO_DATE, find_all_groups, find_first, keep_group,
                                       match_groups, redact_matches, reformat_dates)
from sluice.functions.udfs import flat_map_rows
from sluice.sources.tables import read_table

# Legacy notes join entries with this two-character delimiter.
ENTRY_DELIMITER = "??"


def quote_notes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_notes")


def split_entries(df: DataFrame, col: str, delimiter: str = ENTRY_DELIMITER,
                  key: str = "note_id") -> DataFrame:
    """One row per entry of ``col`` cut at every ``delimiter`` (left to right, no overlap).

    Pieces are kept exactly, empty ones between two delimiters included; the empty piece after a
    trailing delimiter is not an entry. NULL and empty text give no rows.
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    pieces = F.split(F.col(col), pattern, -1)
    exploded = df.where(F.col(col) != "").select(
        key, F.size(pieces).alias("_n"), F.posexplode(pieces).alias("_pos", "entry"))
    trailing_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("_n") > 1) & (F.col("entry") == "")
    return exploded.where(~trailing_empty).select(
        key, (F.col("_pos") + 1).cast("int").alias("entry_no"), "entry")


def split_note_entries(spark: SparkSession, root: str) -> DataFrame:
    return split_entries(quote_notes(spark, root), "note_text")


def whole_date_notes(spark: SparkSession, root: str) -> DataFrame:
    notes = quote_notes(spark, root).select("note_id", "note_text")
    return match_groups(notes, "note_text", ISO_DATE, ["year", "month", "day"]).select(
        "note_id", "year", "month", "day")


def first_date_in_notes(spark: SparkSession, root: str) -> DataFrame:
    return quote_notes(spark, root).select(
        "note_id", find_first("note_text", ISO_DATE).alias("first_date"))


def note_years(spark: SparkSession, root: str) -> DataFrame:
    return quote_notes(spark, root).select(
        "note_id", find_all_groups("note_text", ISO_DATE, 1).alias("years"))


def redact_note_dates(spark: SparkSession, root: str) -> DataFrame:
    return quote_notes(spark, root).select(
        "note_id", redact_matches("note_text", ISO_DATE, "XXXX-XX-XX").alias("redacted"))


def note_years_only_text(spark: SparkSession, root: str) -> DataFrame:
    return quote_notes(spark, root).select(
        "note_id", keep_group("note_text", ISO_DATE, 1).alias("coarse"))


def reformat_note_dates(spark: SparkSession, root: str) -> DataFrame:
    return quote_notes(spark, root).select(
        "note_id", reformat_dates("note_text").alias("reformatted"))


TIMELINE_EVENT = "event_date date, entry_no int, entry string"


def dated_entries(note_text: str | None) -> Iterator[tuple[dt.date, int, str]]:
    """Every distinct calendar date that an entry of the note mentions, with the entry's number and text."""
    for number, entry in enumerate((note_text or "").split(ENTRY_DELIMITER), 1):
        for mention in dict.fromkeys(re.findall(ISO_DATE, entry)):
            try:
                yield dt.date(*map(int, mention)), number, entry
            except ValueError:
                continue


def timeline(notes: DataFrame, events: Callable[..., Iterator[tuple]] = dated_entries,
             schema: str = TIMELINE_EVENT) -> DataFrame:
    """``quote_id`` and ``note_id`` next to each row that ``events`` yields for the note's text.

    ``events`` maps one text (None for NULL) to any number of tuples of ``schema``.
    """
    found = flat_map_rows(notes.select("quote_id", "note_id", "note_text"), events, ["note_text"], schema)
    return found.drop("note_text")


def note_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per quote, every date mentioned in its notes with the entry that mentions it."""
    return timeline(quote_notes(spark, root)).select("quote_id", "event_date", "note_id", "entry_no", "entry")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_ISO = "([0-9]{4})-([0-9]{2})-([0-9]{2})"

SPLIT_NOTE_ENTRIES_SQL = """
WITH p AS (
  SELECT note_id, string_split(note_text, '??') AS pieces FROM quote_notes
  WHERE note_text IS NOT NULL AND note_text <> ''
), e AS (
  SELECT note_id, pieces, generate_subscripts(pieces, 1) AS i FROM p
)
SELECT note_id, CAST(i AS INTEGER) AS entry_no, pieces[i] AS entry FROM e
WHERE NOT (i = len(pieces) AND len(pieces) > 1 AND pieces[i] = '')
"""

WHOLE_DATE_NOTES_SQL = f"""
SELECT note_id,
  CASE WHEN regexp_full_match(note_text, '{_ISO}') THEN regexp_extract(note_text, '{_ISO}', 1) END AS year,
  CASE WHEN regexp_full_match(note_text, '{_ISO}') THEN regexp_extract(note_text, '{_ISO}', 2) END AS month,
  CASE WHEN regexp_full_match(note_text, '{_ISO}') THEN regexp_extract(note_text, '{_ISO}', 3) END AS day
FROM quote_notes
"""

FIRST_DATE_IN_NOTES_SQL = f"""
SELECT note_id, CASE WHEN regexp_matches(note_text, '{_ISO}') THEN regexp_extract(note_text, '{_ISO}', 0) END
  AS first_date
FROM quote_notes
"""

NOTE_YEARS_SQL = f"""
SELECT note_id, regexp_extract_all(note_text, '{_ISO}', 1) AS years FROM quote_notes
"""

REDACT_NOTE_DATES_SQL = f"""
SELECT note_id, regexp_replace(note_text, '{_ISO}', 'XXXX-XX-XX', 'g') AS redacted FROM quote_notes
"""

NOTE_YEARS_ONLY_TEXT_SQL = f"""
SELECT note_id, regexp_replace(note_text, '{_ISO}', '\\1', 'g') AS coarse FROM quote_notes
"""

REFORMAT_NOTE_DATES_SQL = f"""
WITH t AS (
  SELECT note_id, note_text, regexp_split_to_array(note_text, '{_ISO}') AS pieces,
         regexp_extract_all(note_text, '{_ISO}') AS m
  FROM quote_notes
)
SELECT note_id,
  CASE WHEN note_text IS NULL THEN NULL ELSE array_to_string(list_transform(
    generate_series(1, len(pieces)),
    lambda i: pieces[i] || coalesce(CASE WHEN i <= len(m) THEN
      CASE WHEN CAST(substr(m[i], 6, 2) AS INTEGER) BETWEEN 1 AND 12
           THEN ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][
                  CAST(substr(m[i], 6, 2) AS INTEGER)]
                || ' ' || substr(m[i], 9, 2) || ', ' || substr(m[i], 1, 4)
           ELSE m[i] END END, '')), '') END AS reformatted
FROM t
"""

NOTE_TIMELINE_SQL = f"""
WITH e AS ({SPLIT_NOTE_ENTRIES_SQL}),
m AS (SELECT note_id, entry_no, entry, unnest(regexp_extract_all(entry, '{_ISO}')) AS mention FROM e)
SELECT DISTINCT n.quote_id, TRY_CAST(mention AS DATE) AS event_date, note_id, entry_no, entry
FROM m JOIN quote_notes n USING (note_id) WHERE TRY_CAST(mention AS DATE) IS NOT NULL
"""
