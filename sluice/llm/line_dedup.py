"""Line de-duplication: drops lines that occur in many documents, such as menus and footers.

Documents are exploded into lines, the documents that hold a line are counted by a hash of its
normalised form, lines over the threshold are dropped, and the rest is put together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import WHITE_SPACE, lower_ascii


def _line_hash(line: Column, least_chars: int) -> Column:
    """128 bits of the normalised line; NULL if it is too short to be dropped."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.length(key) >= least_chars, F.unhex(F.md5(lower_ascii(key).cast("binary"))))


def drop_common_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text`` without its common lines, ``n_lines`` before and ``n_dropped``.

    Lines end at ``\\n``. They are equal when they are so after stripping ASCII white space at both
    ends and lower-casing A-Z. A line with at least ``least_chars`` code points left that occurs in at
    least ``least_documents`` rows is dropped wherever it stands. NULL and empty texts are one empty
    line. Repeated rows count as documents of their own and are returned as such.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"),
                        F.split(F.coalesce(docs[text], F.lit("")), "\n", -1).alias("lines"))
    hashes = F.array_distinct(F.transform("lines", lambda line: _line_hash(line, least_chars)))
    common = (texts.select(F.explode(hashes).alias("hash")).where("hash IS NOT NULL")
              .groupBy("hash").count().where(F.col("count") >= least_documents)
              .select(F.struct("hash").alias("key"), F.lit(True).alias("common")))
    lines = (texts.withColumn("row", F.monotonically_increasing_id())
             .select("row", "doc_id", F.posexplode("lines").alias("place", "line"))
             .withColumn("hash", _line_hash(F.col("line"), least_chars)))
    kept = F.when(F.col("common").isNull(), F.struct("place", "line"))
    # Wrapped keys make Spark shuffle both sides, and only then can it split a line that is everywhere.
    return (lines.join(common, F.struct("hash") == F.col("key"), "left").groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(kept)).alias("kept"),
                 F.count("*").alias("n_lines"), F.count("common").alias("n_dropped"))
            .select("doc_id", F.array_join(F.col("kept.line"), "\n").alias("text"),
                    "n_lines", "n_dropped"))
