"""Turns a table of documents into token ids for training, in five steps that can each be rerun.

Toxic documents go, then exact and near copies; the rest is mixed to the sources' target weights and
encoded. Each step is a function ``(spark, docs, tables_dir) -> DataFrame``. All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, exact_dedup, mixing, simhash, toxicity
from sluice.llm.labelled import labelled_sample
from sluice.session import fresh_path
from sluice.sources.tables import read_table

# Documents from this probability of being toxic on are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are probably not toxic, as learnt from the table ``labels``.

    A document is judged by its text alone, so repeated rows and rows without an id are judged alike.
    """
    model = toxicity.fit_toxicity(labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic"))
    return toxicity.without_toxic(docs, model, TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, that with the smallest id."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_rank_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps on the table ``documents``, each written below the session's shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        path = fresh_path(spark, name)
        step(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
