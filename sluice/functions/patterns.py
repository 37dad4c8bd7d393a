"""Regular-expression column functions.

Spark evaluates these with ``java.util.regex`` inside generated code. Patterns are plain
parameters, so the same functions serve dates in notes, digit runs in URLs and stamps in file
names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Year-month-day mention: four ASCII digits, dash, two digits, dash, two digits. Month and day
# are not range-checked.
ISO_DATE = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"

# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_groups(df: DataFrame, col: str, pattern: str, names: Iterable[str]) -> DataFrame:
    """Match the whole value against ``pattern``; one column per group, all NULL on no match."""
    whole = rf"\A(?:{pattern})\z"
    c = F.col(col)
    return df.withColumns({
        name: F.when(c.rlike(whole), F.regexp_extract(c, whole, i + 1))
        for i, name in enumerate(names)
    })


def find_first(c: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Text of the leftmost match (or one of its groups); NULL when nothing matches."""
    c = _col(c)
    if group == 0:
        return F.regexp_substr(c, F.lit(pattern))
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def find_all_groups(c: ColumnOrName, pattern: str, group: int) -> Column:
    """One capture group of every non-overlapping match, left to right; ``[]`` when none."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), F.lit(group))


def find_all(c: ColumnOrName, pattern: str) -> Column:
    """Every non-overlapping match, left to right; ``[]`` when none."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), F.lit(0))


def redact_matches(c: ColumnOrName, pattern: str, mask: str) -> Column:
    """Replace every match by the literal ``mask``."""
    literal = mask.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, literal)


def keep_group(c: ColumnOrName, pattern: str, group: int) -> Column:
    """Replace every match by one of its capture groups."""
    return F.regexp_replace(_col(c), pattern, f"${group}")


def reformat_dates(c: ColumnOrName) -> Column:
    """Rewrite each ISO date mention with month 01-12 as ``Mon dd, yyyy``; others stay unchanged.

    The text is cut at the mentions (``split`` keeps the pieces between them) and glued back with
    the rewritten mentions, all with built-in array functions.
    """
    c = _col(c)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    mentions = F.regexp_extract_all(c, F.lit(ISO_DATE), F.lit(0))

    def rewrite(m: Column) -> Column:
        month = F.substring(m, 6, 2).cast("int")
        return F.when(
            month.between(1, 12),
            F.concat(F.element_at(months, month), F.lit(" "), F.substring(m, 9, 2), F.lit(", "),
                     F.substring(m, 1, 4)),
        ).otherwise(m)

    pieces = F.split(c, ISO_DATE, -1)
    rewritten = F.concat(F.transform(mentions, rewrite), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, rewritten, lambda p, r: F.concat(p, r)), "")


def file_key(c: ColumnOrName, prefix: str, suffix: str) -> Column:
    """The digits-and-dashes stamp of a name that is exactly ``prefix + stamp + suffix``.

    Prefix and suffix are literal text; any other name gives NULL.
    """
    pattern = r"\A" + _quote(prefix) + r"([0-9-]+)" + _quote(suffix) + r"\z"
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in text)
