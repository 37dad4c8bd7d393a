"""Column functions for numbers, text, dates and structs.

All functions return ``Column`` expressions built from Spark's own functions, so they stay inside
whole-stage code generation and never round-trip through Python. Parsing functions are total:
text that does not fit yields NULL instead of raising under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- numbers

def power_offset(c: ColumnOrName, exponent: float = 2.0, offset: float = 5.0) -> Column:
    """``c ** exponent + offset`` as a double; NULL in, NULL out."""
    return F.pow(_col(c), F.lit(exponent)) + F.lit(offset)


def parse_int(c: ColumnOrName, type_name: str = "int") -> Column:
    """Read text as an integer only when it is an optional minus sign and ASCII digits.

    Anything else (``n/a``, ``1.7``, empty, padded text) and values outside the target type's range
    give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"\A-?[0-9]+\z"), c.try_cast(type_name))


def empty_to_null(c: ColumnOrName) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


# ---------------------------------------------------------------- text

def change_case(c: ColumnOrName, style: str) -> Column:
    """``lower``, ``upper`` or ``initcap`` (first letter of each space-separated word upper)."""
    c = _col(c)
    if style == "lower":
        return F.lower(c)
    if style == "upper":
        return F.upper(c)
    if style == "initcap":
        return F.initcap(c)
    raise ValueError(f"unknown case style {style!r}")


def trim_text(c: ColumnOrName, side: str = "both") -> Column:
    """Strip space characters (not tabs) from both ends, the start or the end."""
    c = _col(c)
    if side == "both":
        return F.trim(c)
    if side == "left":
        return F.ltrim(c)
    if side == "right":
        return F.rtrim(c)
    raise ValueError(f"unknown side {side!r}")


def pad_text(c: ColumnOrName, width: int, fill: str = " ", side: str = "left") -> Column:
    """Pad to ``width`` characters; longer input is cut to its first ``width`` characters."""
    c = _col(c)
    if side == "left":
        return F.lpad(c, width, fill)
    if side == "right":
        return F.rpad(c, width, fill)
    raise ValueError(f"unknown side {side!r}")


def _escape_java_regex(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)


def replace_terms(c: ColumnOrName, terms: Iterable[str], token: str) -> Column:
    """Replace every occurrence of any term, left to right without overlap, by ``token``.

    Case-sensitive and blind to word boundaries. Earlier terms win when two start at one place.
    """
    pattern = "|".join(_escape_java_regex(t) for t in terms)
    replacement = token.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, replacement)


def translate_chars(c: ColumnOrName, src: str, dst: str) -> Column:
    """Character-for-character substitution."""
    return F.translate(_col(c), src, dst)


def contains_any(c: ColumnOrName, terms: Iterable[str]) -> Column:
    """True when any term is a substring (case-sensitive); NULL text never matches."""
    c = _col(c)
    cond = F.lit(False)
    for t in terms:
        cond = cond | c.contains(t)
    return F.coalesce(cond, F.lit(False))


def split_words(c: ColumnOrName, pattern: str = " ") -> Column:
    """Text to tokens at every match of ``pattern``; empty tokens are kept."""
    return F.split(_col(c), pattern, -1)


def has_word(c: ColumnOrName, word: str, pattern: str = " ") -> Column:
    """True when a token equals ``word`` exactly; NULL text gives false."""
    return F.coalesce(F.array_contains(split_words(c, pattern), word), F.lit(False))


def explode_words(df: DataFrame, col: str, out: str = "word", pattern: str = " ") -> DataFrame:
    """One row per token of ``col`` with the other columns repeated; NULL text gives no row."""
    return df.withColumn(out, F.explode(split_words(col, pattern)))


def pack_struct(df: DataFrame, name: str, cols: Iterable[str]) -> DataFrame:
    """Bundle columns into one struct column ``name``."""
    cols = list(cols)
    return df.withColumn(name, F.struct(*cols))


# ---------------------------------------------------------------- dates and times

def stamp_now(df: DataFrame) -> DataFrame:
    """Add the query's current date and timestamp (one value per query)."""
    return df.withColumns({"current_date": F.current_date(), "current_ts": F.current_timestamp()})


def shift_days(c: ColumnOrName, n: int) -> Column:
    """Date plus (or, for negative ``n``, minus) ``n`` days."""
    return F.date_add(_col(c), n) if n >= 0 else F.date_sub(_col(c), -n)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed day difference ``end - start``."""
    return F.datediff(_col(end), _col(start))


def months_apart(end: ColumnOrName, start: ColumnOrName, round_off: bool = True) -> Column:
    """Signed months from ``start`` to ``end`` on a 31-day month basis.

    Whole when both days of month match or both are month ends; otherwise the year and month
    difference plus the day difference over 31, rounded to 8 decimals.
    """
    return F.months_between(_col(end), _col(start), round_off)


_DATE_FORMATS = {
    "yyyy-MM-dd": (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", (1, 2, 3)),
    "yyyy-dd-MM": (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z", (1, 3, 2)),
}


def parse_date(c: ColumnOrName, fmt: str | None = None) -> Column:
    """Text to date, ISO by default or in the pattern ``fmt``; unparseable text gives NULL."""
    c = _col(c)
    if fmt is None or fmt == "yyyy-MM-dd":
        return F.when(c.rlike(_DATE_FORMATS["yyyy-MM-dd"][0]), c.try_cast("date"))
    if fmt in _DATE_FORMATS:
        pattern, (y, m, d) = _DATE_FORMATS[fmt]
        return F.try_make_timestamp_ntz(
            F.regexp_extract(c, pattern, y).try_cast("int"),
            F.regexp_extract(c, pattern, m).try_cast("int"),
            F.regexp_extract(c, pattern, d).try_cast("int"),
            F.lit(0), F.lit(0), F.lit(0),
        ).cast("date")
    return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))


# M/d/yyyy H:mm with one- or two-digit month, day and hour, two-digit minutes.
_US_MINUTE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def parse_us_minute(c: ColumnOrName) -> Column:
    """Read ``M/d/yyyy H:mm`` text as a zone-free timestamp; misfits and impossible values NULL."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _US_MINUTE_PATTERN, i).try_cast("int")

    return F.when(
        c.rlike(_US_MINUTE_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )


_ISO_SECOND = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO_SECOND_T_Z = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def parse_event_time(c: ColumnOrName, allow_t_and_z: bool = True) -> Column:
    """Zone-free timestamp from ``yyyy-MM-dd HH:mm:ss`` text (24-hour, UTC wall clock).

    With ``allow_t_and_z`` a ``T`` separator and a trailing ``Z`` are accepted too. Any other form,
    and impossible dates or times, give NULL.
    """
    c = _col(c)
    pattern = _ISO_SECOND_T_Z if allow_t_and_z else _ISO_SECOND
    normalized = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def with_event_time(
    df: DataFrame,
    col: str = "date_time",
    allow_t_and_z: bool = True,
    time_col: str = "times",
    date_col: str = "dateof",
) -> DataFrame:
    """Prepend the parsed event time ``times`` and append its calendar date ``dateof``."""
    times = parse_event_time(col, allow_t_and_z)
    rest = [c for c in df.columns if c not in (time_col, date_col)]
    return df.select(times.alias(time_col), *rest).withColumn(date_col, F.to_date(time_col))


def epoch_seconds(c: ColumnOrName) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of strict ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    The text is read as a zone-free wall clock, so the session time zone plays no part.
    """
    return F.unix_timestamp(parse_event_time(c, allow_t_and_z=False))


def epoch_to_text(c: ColumnOrName) -> Column:
    """Epoch seconds written as ``yyyy-MM-dd HH:mm:ss`` in UTC, independent of the session zone."""
    ts = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(18,6)")
    )
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


# ---------------------------------------------------------------- the year-month rule

def year_month(c: ColumnOrName) -> Column:
    """First eight characters with every ``-`` removed; short text passes whole, NULL stays NULL."""
    return F.replace(F.substring(_col(c), 1, 8), F.lit("-"), F.lit(""))
