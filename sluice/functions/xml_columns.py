"""XML documents held in table cells: clean-up, well-formedness and decision parsing.

Bulky elements are cut out and quoting artefacts removed with built-in regex and replace
expressions before any parsing, so the Python side receives short documents. Parsing itself is a
standard-library ElementTree call per document inside an Arrow-batched UDF: it gives exact XML
semantics (entities, repeated children, elements at any depth, rejection of anything that is not
well-formed) that ``from_xml`` does not. Each document is parsed exactly once per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Elements removed from decision documents before parsing: long free text nobody reads.
BULKY_ELEMENTS = ("ProfileDesc", "AdviceList")

# Fields of one reason: output name and the child element it is read from.
REASON_FIELDS = (
    ("Profile", "Profile"),
    ("CreditUsed", "Credit"),
    ("LIS", "LIS"),
    ("MVR", "MVR"),
    ("PriorIns", "PriorIns"),
    ("RejectFrom", "RejectFrom"),
    ("Cede", "Cede"),
)

REASON_TYPE = T.StructType([T.StructField(name, T.StringType()) for name, _ in REASON_FIELDS])
GROUP_TYPE = T.StructType([T.StructField("reasons", T.ArrayType(REASON_TYPE))])
DECISION_TYPE = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("quoteId", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reasons", T.ArrayType(GROUP_TYPE)),
])


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element_pattern(tag: str) -> str:
    """Regex for a whole element named exactly ``tag``: attributes, any content, or self-closing.

    Content may span lines; a longer tag name sharing the prefix does not match. Same-name
    nesting is not supported.
    """
    return rf"(?s)<{tag}(?:\s[^>]*?)?(?:/>|>.*?</{tag}\s*>)"


def strip_elements(c: ColumnOrName, tags: Iterable[str] = BULKY_ELEMENTS) -> Column:
    """Delete every element of each tag, in the order given, with its content."""
    out = _col(c)
    for tag in tags:
        out = F.regexp_replace(out, element_pattern(tag), "")
    return out


def unquote_xml(c: ColumnOrName) -> Column:
    """Undo transport quoting: ``"<`` to ``<``, then ``>"`` to ``>``, then drop every backslash."""
    out = F.replace(_col(c), F.lit('"<'), F.lit("<"))
    out = F.replace(out, F.lit('>"'), F.lit(">"))
    return F.replace(out, F.lit("\\"), F.lit(""))


def prepare_decision(c: ColumnOrName) -> Column:
    """Strip bulky elements, then unquote: the text handed to the XML parser."""
    return unquote_xml(strip_elements(c, BULKY_ELEMENTS))


def make_decision_reader(fields: Sequence[tuple[str, str]] = REASON_FIELDS):
    """A function that reads a parsed root element into ``DECISION_TYPE``."""
    # Self-contained so executors need nothing but the standard library to run it.
    def read(root):
        def text_of(parent, tag):
            return "".join("".join(child.itertext()) for child in parent if child.tag == tag)

        groups = []
        for group in root:
            if group.tag != "reasons":
                continue
            reasons = [
                {name: text_of(reason, source) for name, source in fields}
                for reason in group.iter("reason") if reason is not group
            ]
            groups.append({"reasons": reasons})
        return {"ok": True, "quoteId": text_of(root, "quote_id"),
                "company": text_of(root, "company"), "line": text_of(root, "line"),
                "reasons": groups}

    return read


def _make_decision_parser():
    read = make_decision_reader()

    def parse(doc):
        import xml.etree.ElementTree as ET

        if doc is None:
            return None
        try:
            return read(ET.fromstring(doc))
        except ET.ParseError:
            return {"ok": False, "quoteId": None, "company": None, "line": None, "reasons": None}

    return parse


_parse_decision_udf = F.udf(_make_decision_parser(), DECISION_TYPE,
                            useArrow=True).asNondeterministic()


def parse_decision(c: ColumnOrName) -> Column:
    """Parse a prepared decision document into ``DECISION_TYPE``.

    ``ok`` is false for text that is not well-formed XML (trailing text after the root included).
    Field values are the concatenated text, entities decoded, of all same-named children; ``''``
    when absent. Each direct ``reasons`` child of the root is one group holding every ``reason``
    element at any depth below it, in document order. NULL input gives NULL.
    """
    return _parse_decision_udf(_col(c))


def split_well_formed(df: DataFrame, col: str, out: str = "decision",
                      prepared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse ``col`` once and split rows into (accepted with ``out`` struct, rejected).

    ``prepared`` says ``col`` already went through :func:`prepare_decision`.
    """
    doc = F.col(col) if prepared else prepare_decision(col)
    parsed = df.where(F.col(col).isNotNull()).withColumn(out, parse_decision(doc))
    return parsed.where(F.col(f"{out}.ok")), parsed.where(~F.col(f"{out}.ok")).drop(out)


def child_text(decision: ColumnOrName, field: str) -> Column:
    """A top-level text field of a parsed decision (``quoteId``, ``company`` or ``line``)."""
    return _col(decision)[field]


# ------------------------------------------------------------------ reason fragments

# Coded values in reason fragments: tag, pattern of one value, output column.
FRAGMENT_SPECS = (
    ("ProfileNumber", "[0-9]+", "profileNumber"),
    ("LISUsed", "[NY]", "lisUsedEx"),
    ("MVRUsed", "[NY]", "MvrusedEx"),
    ("PriorInsUsed", "[NY]", "PriorInsUsedEx"),
    ("CreditUsed", "[NY]", "CreditUsedEx"),
    ("CedeCode", "[0-9]", "cedeCodeEx"),
    ("RejectFrom", "[0-9]{3}/[0-9]{3}", "RejectFromEx"),
)


def content_pattern(tag: str) -> str:
    """Regex whose group 1 is the content of an element named exactly ``tag`` (attributes skipped).

    The attribute part may not end in ``/``, so a self-closing element (which has no content)
    never swallows the text up to a later closing tag.
    """
    return rf"(?s)<{tag}(?:\s(?:[^>]*[^/>])?)?>(.*?)</{tag}\s*>"


def extract_tag_values(fragments: ColumnOrName, tag: str, value_pattern: str) -> Column:
    """All values matching ``value_pattern`` inside every ``tag`` element of every fragment.

    ``fragments`` is an array of XML fragment strings; NULL fragments are skipped. Only element
    content is searched, never tag names or attributes.
    """
    present = F.filter(_col(fragments), lambda f: f.isNotNull())
    return F.flatten(F.transform(present, lambda f: F.flatten(F.transform(
        F.regexp_extract_all(f, F.lit(content_pattern(tag)), F.lit(1)),
        lambda content: F.regexp_extract_all(content, F.lit(value_pattern), F.lit(0))))))


def explode_product(df: DataFrame, cols: Sequence[str], distinct: bool = True) -> DataFrame:
    """Cartesian product of a row's arrays: one row per combination; an empty array removes it.

    Arrays are de-duplicated first, so no combination is generated twice within a row; with
    ``distinct`` the combinations are also de-duplicated across rows.
    """
    out = df
    for c in cols:
        out = out.withColumn(c, F.explode(F.array_distinct(c)))
    return out.distinct() if distinct else out
