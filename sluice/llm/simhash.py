"""SimHash near-duplicates: documents whose word shingles give nearly the same 64-bit fingerprint.

Fingerprints within ``max_bits`` of each other are found without comparing all pairs: the 64 bits are
cut into so few segments that two such fingerprints differ by at most one bit in one of them. Each
fingerprint is indexed under every segment with one bit masked out, equal index keys are joined, and
the whole distance is verified. Equal fingerprints meet once, and fingerprints that are already
known to belong together are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sluice.llm.components import connected_components
from sluice.session import work_root

BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 without words.

    A-Z are lower-cased, words are runs of other bytes than ASCII white space, and every shingle
    counts as often as it occurs. A text of fewer words is one shingle. A bit is 1 if more than half
    of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    digests = [xxhash.xxh64_digest(joined[start:end], 42)
               for start, end in zip(starts, ends[shingle_words - 1:] or [len(joined)])]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(digests), 65536):
        bits = np.unpackbits(np.frombuffer(b"".join(digests[at:at + 65536]), np.uint8))
        bits = bits.reshape(-1, BITS)
        # Sums of up to 255 rows fit a byte, which is the fastest way to add many.
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(digests)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row; NULL texts count as empty."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(value.as_py(), shingle_words) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"),
                       F.coalesce(docs[text], F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments, so many that one holds at most one of ``max_bits`` bits."""
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _index(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint and masked-out bit: ``key`` is that bit and the rest of its segment."""
    keys = []
    for low, width in _segments(max_bits):
        segment = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        keys += [F.struct(segment.bitwiseAND(F.lit(~(1 << i))).alias("rest"), F.lit(low + i).alias("bit"))
                 for i in range(width)]
    # Few bytes become many rows here, so they are spread first; by number, or they would be merged again.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return prints.repartition(tasks, "fingerprint").select("*", F.explode(F.array(*keys)).alias("key"))


def _distance(a: str, b: str):
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``fingerprint`` once, its ``first_id`` and its ``part``, the smallest fingerprint of its component."""
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()

    # Groups of near copies are joined up by comparing neighbours in sorted index buckets, ...
    neighbour = F.lag("fingerprint").over(Window.partitionBy("key").orderBy("fingerprint"))
    chains = (_index(distinct.select("fingerprint"), max_bits)
              .select("fingerprint", neighbour.alias("neighbour"))
              .where(_distance("fingerprint", "neighbour") <= max_bits))
    grouped = connected_components(chains)
    known = (distinct.join(grouped, distinct.fingerprint == grouped.node, "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
             .checkpoint())

    # ... so that the join of all equal index keys only has to report links between groups. Keys that
    # one group has to itself are left out, or every pair of its members would meet there.
    of_key = Window.partitionBy("key")
    one = (_index(known.select("fingerprint", "part"), max_bits)
           .withColumns({"least": F.min("part").over(of_key), "most": F.max("part").over(of_key)})
           .where("least < most").drop("least", "most"))
    other = one.toDF("other_fingerprint", "other_part", "key")
    links = (one.join(other, "key")
             .where((F.col("part") < F.col("other_part"))
                    & (_distance("fingerprint", "other_fingerprint") <= max_bits))
             .select("part", "other_part"))
    merged = connected_components(links)
    return (known.join(merged, known.part == merged.node, "left")
            .select("fingerprint", "first_id", F.coalesce("component", "part").alias("part")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits (0 to 62);
    ``component_id`` is the smallest id that can be reached over such links, the document's own
    included. No link is missed. Documents without words have fingerprint 0 and are linked like any
    other. Repeated rows give repeated rows; a NULL id is returned, and names a component only if no
    row of it has an id. An empty table gives an empty result.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, doc_id, text).checkpoint()
    whole = _linked(prints, max_bits)
    named = whole.groupBy("part").agg(F.min("first_id").alias("component_id"))
    of_print = whole.join(named, "part").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_fingerprint(docs: DataFrame, shingle_words: int, text: str) -> DataFrame:
    """``docs`` with the column ``_fingerprint`` added."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
            found = [fingerprint(value.as_py() or b"", shingle_words) for value in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             names=[*batch.schema.names, "_fingerprint"])

    return docs.mapInArrow(scan, StructType([*docs.schema.fields, StructField("_fingerprint", LongType())]))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                            doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component of ``near_duplicates``, with all its columns.

    That with the smallest id stays, one without an id only if its whole component has none. Ids need
    not be unique: different texts that share an id, or have none, are judged each by its own text.
    """
    work_root(docs.sparkSession)
    whole = _linked(fingerprints(docs, shingle_words, doc_id, text), max_bits)
    first = F.min(F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "fingerprint"))
    # NULL fields of structs equal each other, so rows without an id find their match.
    key = lambda row_id, print_: F.struct(row_id.alias("id"), print_.alias("fingerprint"))
    stay = (whole.groupBy("part").agg(first.alias("first"))
            .select(key(F.col("first.first_id"), F.col("first.fingerprint")).alias("_stays")))
    keyed = _with_fingerprint(docs, shingle_words, text).withColumn(
        "_key", key(F.col(doc_id).cast("long"), F.col("_fingerprint")))
    # The merge join leaves rows sorted by key, so repeated rows go without another shuffle.
    return (keyed.join(stay.hint("merge"), keyed["_key"] == stay["_stays"], "left_semi")
            .dropDuplicates(["_key"]).select(*docs.columns))
