"""Archive of accepted decision documents as XML files, in one folder for each message day.

Each file is a well-formed document whose root ``decisions`` holds a bounded number of decisions, so
one task writes or reads a file whole, however many documents a day has.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.functions.xml_columns import (DECISION_TYPE, make_decision_reader, parse_decision,
                                          prepare_decision)
from sluice.operators.relational import table_diff
from sluice.plans.decisions import DECISION_COLUMNS, leading_date, quote_responses
from sluice.session import fresh_path, work_root
from sluice.sources.files import scan_xml

DECISION_ROOT = "LinePlacementDecision"
DOCUMENTS_PER_FILE = 5000
DECISIONS_PER_BATCH = 500

RESTORED_TYPE = T.StructType([T.StructField("day", T.DateType()), *(DECISION_TYPE[c] for c in DECISION_COLUMNS)])

# What may stand before the root element; it is left out, since a file holds many documents.
_PROLOG = r"(?s)\A(?:\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"


def archivable(responses: DataFrame) -> DataFrame:
    """``msg_id``, ``day``, ``document`` and ``decision`` of each accepted decision message, once each."""
    document = prepare_decision("response_xml")
    return (responses.where(F.col("response_xml").isNotNull())
            .select("msg_id", leading_date("msg_start_ts").alias("day"), document.alias("document"))
            .where(F.col("document").rlike(_PROLOG + rf"<{DECISION_ROOT}[\s/>]"))
            .withColumn("decision", parse_decision("document")).where("decision.ok").dropDuplicates(["msg_id"]))


def archive_decisions(responses: DataFrame, out_path: str, documents_per_file: int = DOCUMENTS_PER_FILE) -> None:
    """Write every accepted decision document below ``out_path``, replacing an earlier archive.

    Redelivered messages are stored once. Folders are named ``day=<date>``; messages without a usable
    start date share one folder.
    """
    work_root(responses.sparkSession)
    accepted = archivable(responses).select(
        "msg_id", "day", F.regexp_replace("document", _PROLOG, "").alias("document")).checkpoint()
    days = accepted.groupBy(F.col("day").alias("_day")).agg(
        F.ceil(F.count(F.lit(1)) / documents_per_file).alias("files"))
    dealt = accepted.join(days, F.col("day").eqNullSafe(F.col("_day"))).withColumn(
        "part", F.pmod(F.xxhash64("msg_id"), "files").cast("int"))
    # The first and the last document of a file carry the root's tags.
    in_file = Window.partitionBy("day", "part").orderBy("msg_id")
    opening = F.when(F.lag("msg_id").over(in_file).isNull(), "<decisions>\n").otherwise("")
    closing = F.when(F.lead("msg_id").over(in_file).isNull(), "\n</decisions>").otherwise("")
    (dealt.select("day", "part", F.concat(opening, "document", closing).alias("value"))
     .write.mode("overwrite").partitionBy("day", "part").text(out_path))


def _documents(content: pa.BinaryScalar) -> Iterator[ET.Element]:
    """The elements directly below a file's root, one by one; each is freed before the next is parsed."""
    root, depth = None, 0
    for event, element in ET.iterparse(pa.BufferReader(content.as_buffer()), ("start", "end")):
        root = element if root is None else root
        depth += 1 if event == "start" else -1
        if event == "end" and depth == 1:
            yield element
            root.clear()


def _count_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each file, and the reason elements below their direct ``reasons`` children."""
    for batch in batches:
        documents, reasons = [], []
        for content in batch["content"]:
            counts = [sum(1 for group in document if group.tag == "reasons" for _ in group.iter("reason"))
                      for document in _documents(content)]
            documents.append(len(counts))
            reasons.append(sum(counts))
        yield pa.RecordBatch.from_arrays([batch["day"], batch["length"], pa.array(documents, pa.int64()),
                                          pa.array(reasons, pa.int64())], ["day", "length", "documents", "reasons"])


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Per day, what the archive's files hold when they are parsed again."""
    files = (spark.read.format("binaryFile").load(path)
             .select(F.col("day").cast("date").alias("day"), "length", "content")
             .mapInArrow(_count_files, "day date, length long, documents long, reasons long"))
    return files.groupBy("day").agg(
        F.sum("documents").alias("documents"), F.sum("reasons").alias("reasons"),
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def archive_decisions_xml(spark: SparkSession, root: str) -> DataFrame:
    """Archive all accepted decisions and report what each day's folder holds."""
    out = fresh_path(spark, "decision-archive")
    archive_decisions(quote_responses(spark, root), out)
    return archive_report(spark, out)


def _decisions_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The decisions in files of ``day`` and ``content``, handed on a bounded number at a time."""
    read, schema = make_decision_reader(), to_arrow_schema(RESTORED_TYPE)
    for batch in batches:
        decisions = ({"day": day.as_py(), **read(document)} for day, content in zip(batch["day"], batch["content"])
                     for document in _documents(content) if document.tag == DECISION_ROOT)
        while some := list(islice(decisions, DECISIONS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``quoteId``, ``company``, ``line`` and ``reasons`` of each decision in the archive's files.

    Reasons may stand at any depth below their group and keep their order, which Spark's own XML reader
    cannot express, so files are parsed element by element. A task holds few decisions at a time, however
    many files it reads.
    """
    return (spark.read.format("binaryFile").load(path).select(F.col("day").cast("date").alias("day"), "content")
            .mapInArrow(_decisions_of_files, RESTORED_TYPE))


def restore_decisions(responses: DataFrame, archive_path: str, out_path: str) -> DataFrame:
    """Rebuild the decisions table from the archive at ``archive_path`` and prove that nothing was lost.

    The restored table is written to ``out_path``, replacing what is there, and returned. Raises if it
    differs from the accepted decisions in ``responses``, so that these are not deleted too early.
    """
    spark = responses.sparkSession
    read_archive(spark, archive_path).write.mode("overwrite").parquet(out_path)
    restored = spark.read.parquet(out_path)
    expected = archivable(responses).select("day", *(f"decision.{c}" for c in DECISION_COLUMNS))
    differing = table_diff(expected, restored).take(1)
    if differing:
        raise ValueError(f"the archive does not agree with the messages, for example: {differing[0]}")
    return restored


def restore_archived_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The decisions table, rebuilt from a fresh archive of all messages and compared with them."""
    archive, out = fresh_path(spark, "decision-archive"), fresh_path(spark, "restored-decisions")
    responses = quote_responses(spark, root)
    archive_decisions(responses, archive)
    return restore_decisions(responses, archive, out)


def archived_decisions_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Archived decisions per company and line of business, read from the files by their row elements."""
    archive = fresh_path(spark, "decision-archive")
    archive_decisions(quote_responses(spark, root), archive)
    texts = T.ArrayType(T.StringType())
    header = T.StructType([T.StructField(c, texts) for c in ("company", "line")])
    text = lambda c: F.coalesce(F.array_join(c, ""), F.lit("")).alias(c)
    return (scan_xml(spark, archive, DECISION_ROOT, header).groupBy(text("company"), text("line"))
            .agg(F.count(F.lit(1)).alias("decisions")))
