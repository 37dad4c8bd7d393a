"""Exact de-duplication of texts against an index that outlives the run.

New documents pass through a stream that adds them to an index on disk, keyed by a digest of the
normalised text. It never expires and retains, for each digest, the document that stays, the file that
holds its text and the number of copies. Where a digest is hit again, whole texts are compared, those of
earlier runs read from the files that the index names, so that a clash of digests cannot drop a
document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text import WHITE_SPACE_CLASS
from sluice.session import fresh_path
from sluice.sources.files import scan_if_exists

_FIRST = "struct<run: long, no_id: boolean, doc_id: {}, file: string>"


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space replaced by one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_CLASS + "+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _add_batch(index: str) -> Callable[[DataFrame, int], None]:
    def add(batch: DataFrame, number: int) -> None:
        # A batch that is replayed after a failure replaces its own folder.
        (batch.groupBy("digest").agg(F.min(F.struct("run", "no_id", "doc_id", "file")).alias("first"),
                                     F.count("*").alias("n"))
         .write.mode("overwrite").parquet(f"{index}/entries/batch={number}"))
    return add


def _entries(spark: SparkSession, index: str, id_type: str) -> DataFrame:
    """The index: per digest the document that stays (``first``) and the number of copies."""
    stored = scan_if_exists(spark, f"{index}/entries", f"digest binary, first {_FIRST.format(id_type)}, n long")
    return stored.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))


def absorb(spark: SparkSession, index: str) -> None:
    """Add all arrivals to the index that it has not seen. After a failure the stream resumes."""
    arrivals = f"{index}/arrivals"
    schema = spark.read.option("recursiveFileLookup", True).parquet(arrivals).schema
    (spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(arrivals)
     .writeStream.foreachBatch(_add_batch(index)).option("checkpointLocation", f"{index}/progress")
     .trigger(availableNow=True).start().awaitTermination())


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256, index: str | None = None) -> DataFrame:
    """``doc_id``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` of each document.

    Texts are equal when they are so after ``normalised``. Of equal ones the smallest id is kept; a
    NULL id only if no other exists. Rows that repeat the kept id and text all count as kept.
    ``digest`` maps a normalised text to its key; results are right even if it clashes.

    With ``index``, a folder, documents are also judged against those of earlier calls with that
    folder, of which the kept ones stay kept. Those must still be in the Parquet files they came from,
    under the same column names; documents that came from no file are compared by digest alone.
    """
    spark, id_type = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    index = index or fresh_path(spark, "digest-index")
    run = (_entries(spark, index, id_type).agg(F.max("first.run")).first()[0] or 0) + 1
    texts = docs.select(docs[doc_id].alias("doc_id"), normalised(docs[text]).alias("text"))
    (texts.select(digest(F.col("text")).alias("digest"), F.lit(run).cast("long").alias("run"),
                  F.col("doc_id").isNull().alias("no_id"), "doc_id", F.input_file_name().alias("file"))
     .write.mode("overwrite").parquet(f"{index}/arrivals/run-{run}"))
    absorb(spark, index)
    keyed = spark.read.parquet(f"{index}/arrivals/run-{run}").select("digest", "doc_id")

    # Wrapped keys make Spark shuffle both sides, and only then can it split a text with very many copies.
    repeated = _entries(spark, index, id_type).where("group_size > 1").select(
        F.struct("digest").alias("key"), "first", "group_size")
    found = keyed.join(repeated, F.struct("digest") == F.col("key"), "left").select(
        "digest", "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("first.run") == run, F.lit(True)).alias("is_new"))

    # Whole texts of everything that was hit twice: equal if the least and the greatest are.
    rows = (texts.withColumn("digest", digest(F.col("text"))).withColumn("run", F.lit(run))
            .unionByName(_earlier_texts(spark, keyed, repeated, run, doc_id, text)))
    hits = rows.join(repeated.select("key"), F.struct("digest") == F.col("key"), "left_semi")
    clashes = (hits.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
               .where("least <> greatest").select("digest").checkpoint())
    if not clashes.isEmpty():
        found = found.join(clashes, "digest", "left_anti").unionByName(_by_text(rows, clashes, run))
    return found.withColumn("kept", F.col("is_new") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).drop("is_new")


def _earlier_texts(spark: SparkSession, keyed: DataFrame, repeated: DataFrame, run: int,
                   doc_id: str, text: str) -> DataFrame:
    """Texts that stayed in earlier runs and are hit again, from the files where they stand."""
    hit = (repeated.where(F.col("first.run") < run)
           .join(keyed.select(F.struct("digest").alias("key")), "key", "left_semi")
           .select("key.digest", "first.run", "first.doc_id", "first.file"))
    # One name for each input file, no more than Spark's own listing of them.
    files = [row[0] for row in hit.where("file <> ''").select("file").distinct().collect()] if run > 1 else []
    if not files:
        return hit.select("doc_id", F.lit("").alias("text"), "digest", "run").limit(0)
    stored = spark.read.parquet(*files).select(
        F.col(doc_id).alias("_id"), F.input_file_name().alias("_file"), normalised(F.col(text)).alias("text"))
    return (stored.join(hit, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_file") == F.col("file")))
            .select("doc_id", "text", "digest", "run"))


def _by_text(rows: DataFrame, clashes: DataFrame, run: int) -> DataFrame:
    """The same decisions for the few digests that different texts share, keyed by whole text."""
    rows = rows.join(clashes, "digest", "left_semi")
    groups = rows.groupBy("digest", "text").agg(
        F.min(F.struct("run", F.col("doc_id").isNull().alias("no_id"), "doc_id")).alias("first"),
        F.count("*").alias("group_size"))
    return rows.where(F.col("run") == run).join(groups, ["digest", "text"]).select(
        "digest", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("first.run") == run).alias("is_new"))


def without_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       index: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns."""
    kept = (exact_duplicates(docs, doc_id, text, index=index).where("kept")
            .select(F.col("digest").alias("_kept_digest"), F.col("doc_id").alias("_kept_id")).distinct())
    keyed = docs.withColumn("_digest", sha256(normalised(docs[text])))
    # The merge join leaves rows sorted by digest, so repeated rows go without another shuffle.
    return (keyed.join(kept.hint("merge"), (keyed["_digest"] == kept["_kept_digest"])
                       & keyed[doc_id].eqNullSafe(kept["_kept_id"]), "left_semi")
            .dropDuplicates(["_digest", doc_id]).drop("_digest"))
