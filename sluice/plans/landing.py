"""Reading the clickstream landing area: data files, their header files and their lines.

The landing area is described by three tables, whatever storage holds the files:

* a listing ``(object_key, bucket, size_bytes, last_modified)`` of every object,
* header texts ``(object_key, content)``: tab- or line-separated column names per header file,
* data lines ``(object_key, line_no, line)``: one row per line of each data file.

``sluice.sources.landing`` builds the same three tables from real folders of files.

Each data file is read under the header file carrying the same stamp. Rather than one scan per
header layout, the header of every file is reduced to the position of each known column, and every
line is split once and picked apart by those positions. The positions are derived from the header
texts alone, so Spark knows how small they are and, up to its broadcast threshold, joins them to the
lines without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.patterns import file_key
from sluice.functions.scalars import empty_to_null, parse_event_time

DATA_BUCKET = "hits"
HEADER_BUCKET = "headers"
DATA_PREFIX, DATA_SUFFIX = "hit_data_", ".tsv.gz"
HEADER_PREFIX, HEADER_SUFFIX = "column_headers_", ".tsv"

# Fields a clickstream data file may carry, in the order of the loaded table.
HIT_COLUMNS = (
    "date_time", "hit_id", "visitor_id", "page_url", "referrer", "accept_language", "browser",
    "carrier", "connection_type", "page_event", "time_spent_sec", "user_agent", "country_code",
)

# Names in a header or name file are separated by tabs or line breaks (LF, CR or CRLF).
NAME_SEPARATOR = r"\r\n|[\t\r\n]"


def header_names(content: Column | str) -> Column:
    """Column names of a header text: split at tabs and line breaks, trimmed, empties dropped."""
    c = F.col(content) if isinstance(content, str) else content
    return F.filter(
        F.transform(F.split(c, NAME_SEPARATOR, -1), lambda x: F.trim(x)),
        lambda x: x != F.lit(""),
    )


def data_files(listing: DataFrame, bucket: str = DATA_BUCKET) -> DataFrame:
    """Data objects of the listing with their ledger path and stamp.

    ``file_key`` is NULL for objects whose name is not exactly ``hit_data_<stamp>.tsv.gz``.
    """
    return (
        listing.where(F.col("bucket") == bucket)
        .select(
            "object_key",
            F.concat(F.lit(bucket + "/"), F.col("object_key")).alias("path"),
            file_key("object_key", DATA_PREFIX, DATA_SUFFIX).alias("file_key"),
        )
    )


def header_layouts(headers: DataFrame) -> DataFrame:
    """One row per usable header file: its stamp, its column names and their count."""
    return (
        headers.select(
            file_key("object_key", HEADER_PREFIX, HEADER_SUFFIX).alias("file_key"),
            header_names("content").alias("names"),
        )
        .where(F.col("file_key").isNotNull() & (F.size("names") > 0))
        .withColumn("n_columns", F.size("names"))
    )


def match_headers(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Attach each data file's header; ``names`` stays NULL when the file has no usable header."""
    return files.join(layouts, "file_key", "left")


def column_positions(layouts: DataFrame, files: DataFrame, columns: Sequence[str] = HIT_COLUMNS) -> DataFrame:
    """For each of ``files`` that has a header, the 1-based position of each known column (0 if absent)."""
    # A semi join keeps Spark's size estimate at that of the header texts.
    return layouts.join(files.select("file_key"), "file_key", "left_semi").select(
        F.concat(F.lit(DATA_PREFIX), "file_key", F.lit(DATA_SUFFIX)).alias("object_key"), "file_key",
        *[F.array_position("names", c).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def is_blank(line: Column | str) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"\A\s*\z")


def split_fields(
    lines: DataFrame,
    positions: DataFrame,
    columns: Sequence[str] = HIT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Name the tab-separated values of every non-blank line by its file's header.

    Quotes are plain text. Empty values, missing trailing values and columns absent from a file's
    header are NULL; surplus values are dropped. Output: ``keep`` columns, ``file_key``, then
    ``columns``.
    """
    # Split once into an array column; later expressions index it instead of re-splitting.
    split = lines.where(~is_blank("line")).select(
        *keep, "object_key", F.split(F.col("line"), "\t", -1).alias("_parts"))
    joined = split.join(positions, "object_key")
    values = [
        F.when(F.col(f"_pos_{c}") > 0,
               empty_to_null(F.get(F.col("_parts"), F.col(f"_pos_{c}") - 1))).alias(c)
        for c in columns
    ]
    return joined.select(*keep, "file_key", *values)


def parse_hits(
    listing: DataFrame,
    headers: DataFrame,
    lines: DataFrame,
    columns: Sequence[str] = HIT_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every non-blank line of every data file with a usable header, as typed-time rows.

    Output: ``keep`` columns, ``times`` (zone-free; NULL unless ``date_time`` is a valid
    ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` and an optional ``Z``), the text columns,
    ``dateof`` and ``file_key``.
    """
    positions = column_positions(header_layouts(headers), data_files(listing), columns)
    rows = split_fields(lines, positions, columns, keep)
    return with_times(rows, columns, keep)


def with_times(rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    times = parse_event_time("date_time", allow_t_and_z=True)
    return rows.select(
        *keep, times.alias("times"), *columns,
        F.to_date(times).alias("dateof"), "file_key",
    )
