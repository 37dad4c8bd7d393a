"""Samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Classifiers are fitted on about this many labelled documents at most, picked by a hash of their id.
MOST_LABELLED = 12_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``most`` labelled documents, or all if there are fewer.

    The sampled labels are few enough by that bound to be sent to every task. NULL labels are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, most / max(usable.count(), 1))
    picked = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    picked = picked.select(F.col("doc_id").alias("_labelled"), F.col(label).cast("int").alias("label"))
    return (docs.join(F.broadcast(picked), docs[doc_id] == F.col("_labelled"))
            .select(F.coalesce(docs[text], F.lit("")).alias("text"), "label"))
