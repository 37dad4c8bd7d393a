"""The operators applied to whole tables: functions of ``(spark, tables_dir)``.

Each returns one row per document, query vector or conversation. Long outputs are reduced to
lengths and SHA-256 digests, so that runs can be compared without moving texts about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (byte_bpe, chat, exact_dedup, licenses, line_dedup, mixing, neighbours, prefix_trie,
                        quality, repair, simhash, toxicity, warc)
from sluice.llm.labelled import labelled_sample
from sluice.session import fresh_path
from sluice.sources.tables import read_table


def _digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _predicted(score: Column) -> Column:
    return (score >= 0.7).cast("int")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return coded_digests(docs, byte_bpe.default_rank_path())


def coded_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """``token_digests`` of the given documents, encoded and decoded by the given rank file."""
    coded = byte_bpe.encode_texts(docs, rank_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"), "token_ids")
    decoded = byte_bpe.decode_ids(coded, rank_path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", _digest(F.col("decoded")).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, and where its base phrases stand."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    starts = F.col("base.start")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "detections")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit_toxicity(labelled_sample(docs, labels.where(_fold(3) != 1), "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", _predicted(F.col("score")).alias("predicted"),
        "passages")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many are dropped as common, and a digest of what remains."""
    left = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, all read back from the formatted output."""
    messages = chat.in_turn_order(conversations)
    formatted = chat.format_paths(chat.best_paths(messages), messages)
    turns = F.transform(chat.parse_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat.trained_text(F.col("segments"))
    return formatted.select(
        F.col("tree.conv_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        _digest(F.array_join(turns, "")).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        _digest(loss).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    sizes = mixing.document_sizes(read_table(spark, tables_dir, "documents")).checkpoint()
    mixed = mixing.repetitions(sizes, sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = quality.fit_quality(docs, labelled_sample(docs, labels.where(_fold(4) != 2), "quality"))
    return quality.score_quality(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", _predicted(F.col("score")).alias("predicted"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations (``conv_id``, ``turns``) have, and what sharing it saves."""
    trie = prefix_trie.prefix_trie(conversations)
    # Wrapped keys make Spark shuffle both sides, and only then can it split the children of one very common node.
    parents = trie.nodes.select(F.struct("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = trie.nodes.join(prefix_trie.end_digests(trie.ends), "node", "left")
    return (nodes.join(parents, F.struct(F.col("parent").alias("node")) == F.col("above"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", _digest(F.lit(""))).alias("ends_sha256")))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is read back from compressed web archives."""
    path = fresh_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    # Length and digest come from the payload where a record holds it.
    return warc.read_archives(spark, path).select(
        "page_id", F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def conversation_repairs(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``ids``, with a digest of the repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair.repair_conversations(rows, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        _digest(F.array_join(lines, "\n")).alias("repaired_sha256"))
