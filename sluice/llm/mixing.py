"""Mixing sources to target weights: how often each document is repeated in a training mix.

Word counts are summed per source, a target is derived for each source from its weight, and every
document is emitted ``floor(rate)`` times plus one more time with the rate's fraction as
probability. That draw is a hash of the document's id and a seed, so reruns give the same mix. Of a
few seeds, each source uses the one that comes closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.text import count_words
from sluice.session import fresh_path

# Seeds that are tried for each source's draws.
SEEDS = 16


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``rate`` for each source of ``sizes``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, NULL last, take ``weights`` in
    turn and share ``share`` times the sum of all sizes. No target exceeds ``most_repeats`` times
    its source's size; what is cut off goes to the others by weight. A source without words has
    target and rate 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on, so these windows are small.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place % len(weights) + 1)
    most = F.col("source_size") * float(most_repeats)
    weighed = totals.select("source", "source_size", weight.alias("weight"), most.alias("most"))
    # Sources reach their limit in the order of limit per weight. The level is what one unit of
    # weight gets once all that reach theirs are taken out, which is where it is highest.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    taken = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (float(share) * F.sum("source_size").over(everything) - taken) / left
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return (weighed.withColumn("level", level)
            .select("source", "source_size", target.alias("target"))
            .withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    drawn = F.shiftrightunsigned(F.xxhash64(seed, doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).cast("long")


def _with_seeds(rates: DataFrame, sizes: DataFrame, seed: int) -> DataFrame:
    """``rates`` with the seed for each source's draws that brings its words closest to the target.

    With few documents, single draws can miss it by far. All seeds are tried in one pass.
    """
    seeds = range(seed, seed + SEEDS)
    taken = (sizes.join(rates, sizes["source"].eqNullSafe(rates["_source"])).groupBy("_source").agg(
        F.first("_size").alias("_size"), F.first("_target").alias("_target"), F.first("_rate").alias("_rate"),
        *(F.sum(F.col("size") * _copies(F.col("_rate"), sizes["doc_id"], F.lit(i))).alias(f"_{i}") for i in seeds)))
    misses = F.array(*(F.struct(F.abs(F.col(f"_{i}") - F.col("_target")), F.lit(i).alias("seed")) for i in seeds))
    return taken.select("_source", "_size", "_target", "_rate", F.array_min(misses)["seed"].alias("_seed"))


def repetitions(docs: DataFrame, sizes: DataFrame, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, most_repeats: float = 2, seed: int = 1,
                doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with the columns ``source_size``, ``target`` and ``copies`` (long, often 0) added.

    ``sizes`` (``doc_id``, ``source``, ``size``) gives the size of each document that counts. Columns of
    ``docs`` that have the names of the added ones are replaced. Equal ids, NULL among them, share one
    draw; repeated rows are documents of their own. Empty tables give empty results.
    """
    spark = docs.sparkSession
    rates = source_targets(sizes, weights, share, most_repeats).toDF("_source", "_size", "_target", "_rate").checkpoint()
    # Once written, Spark knows how small the table is, and can spare the documents a shuffle.
    path = fresh_path(spark, "source-rates")
    _with_seeds(rates, sizes, seed).write.parquet(path)
    rates = spark.read.parquet(path)
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies")]
    return (docs.join(rates, docs[source].eqNullSafe(rates["_source"]))
            .select(*(docs[c] for c in kept), F.col("_size").alias("source_size"),
                    F.col("_target").alias("target"),
                    _copies(F.col("_rate"), docs[doc_id], F.col("_seed")).alias("copies")))


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                   text: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (words of the whole text, 0 for NULL) of each document."""
    return docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"),
                       count_words(docs[text]).alias("size"))


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as ``repetitions`` says."""
    sizes = document_sizes(docs, doc_id, source, text).checkpoint()
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), F.struct(*docs.columns).alias("row"))
    return (repetitions(rows, sizes, **options).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
