"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every distinct sequence of first turns is a node, named by a digest of all its turns. Sums over
subtrees are found by a rollup in bands of a fixed number of levels: each node counts towards its
ancestors inside its own band only. The tops of all bands form a smaller trie of the same kind, which
is summed in the same way, and their completed sums are then handed to the band above. So a node is
copied at most once per level of its band, and the number of steps grows with the logarithm of the
longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.text import count_words
from sluice.session import work_root

# Levels of a band.
BAND = 16
ROOT = bytes(16)
# Rows that are handed to Spark at once, so that long conversations take no more memory than short ones.
_ROWS_AT_ONCE = 20_000

_MEMBERS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()),
    ("above", pa.list_(pa.list_(pa.binary()))), ("conv_id", pa.int64()), ("is_end", pa.bool_())])


class Trie(NamedTuple):
    nodes: DataFrame  # node, parent, depth, conv_id, n_convs, words, n_children, n_leaves, saved_tokens
    ends: DataFrame   # node, conv_id: where each conversation ends


def _turn_digest(turn: Column) -> Column:
    """128 bits of role and text; the role's length keeps the two apart."""
    content = F.concat(F.length(turn["role"]).cast("string"), F.lit(" "), turn["role"], turn["text"])
    return F.unhex(F.substring(F.sha2(content.cast("binary"), 256), 1, 32))


def _prefixes(band: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows of ``conv_id``, turn digests and word counts into one row for each node on the way.

    ``above`` lists ancestors, nearest last: first those of the node's band (the whole band above it
    if the node is the top of one), then, for tops of bands, the same among such tops, and so on.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for conv_id, digests, words in zip(*(column.to_pylist() for column in batch.columns)):
                node, recent = ROOT, [[ROOT]]
                rows.append((ROOT, None, 0, 0, [], conv_id, not digests))
                for depth, digest in enumerate(digests, 1):
                    parent, node = node, hashlib.sha256(node + digest).digest()[:16]
                    above, place, inside = [], depth, 0
                    while not inside:
                        level = len(above)
                        if level == len(recent):
                            recent.append([ROOT])
                        above.append(list(recent[level]))
                        place, inside = divmod(place, band)
                        recent[level] = recent[level] + [node] if inside else [node]
                    rows.append((node, parent, depth, words[depth - 1], above, conv_id, depth == len(digests)))
                    if len(rows) >= _ROWS_AT_ONCE:
                        yield _batch(rows)
                        rows = []
            if rows:
                yield _batch(rows)
                rows = []
    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), _MEMBERS)], schema=_MEMBERS)


def _summed(rows: DataFrame, to: Column, sums: list[str]) -> DataFrame:
    """Adds each row's ``sums`` to all nodes that ``to`` lists."""
    return (rows.select(F.explode(to).alias("node"), *sums)
            .groupBy("node").agg(*(F.sum(c).alias(c) for c in sums)))


def roll_up(nodes: DataFrame, sums: list[str], band: int = BAND) -> DataFrame:
    """``node`` and the ``sums`` over its subtree, itself included.

    ``nodes`` has ``node``, ``depth``, ``above`` (see ``_prefixes``) and the columns to add up.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    paths, values, inside = nodes.select("node", "depth", "above"), nodes, []
    while True:
        level = len(inside)
        is_top = F.col("depth") % band ** (level + 1) == 0
        to = F.when(is_top, F.array("node")).otherwise(F.concat(F.array("node"), F.get("above", F.lit(level))))
        inside.append(_summed(values, to, sums).checkpoint())
        if deepest < band ** (level + 1):
            break
        values = paths.where(is_top).join(inside[level], "node")
    complete = inside.pop()
    while inside:
        level = len(inside) - 1
        tops = paths.where((F.col("depth") % band ** (level + 1) == 0) & (F.col("depth") > 0))
        handed = _summed(tops.join(complete, "node"), F.get("above", F.lit(level)), sums)
        complete = (inside.pop().unionByName(handed)
                    .groupBy("node").agg(*(F.sum(c).alias(c) for c in sums)))
    return complete


def prefix_trie(conversations: DataFrame, band: int = BAND) -> Trie:
    """The trie of ``conversations``, which has ``conv_id`` and ``turns`` (see ``gather_turns``).

    Of each node: ``conv_id``, the smallest that starts with it; ``n_convs`` that do; ``words`` of its last
    turn; ``n_children``; and over its subtree ``n_leaves`` and ``saved_tokens``, the words that need not be
    stored or computed again if equal beginnings are shared. All conversations start at the root,
    which has no turn; those without turns also end there. A NULL ``conv_id`` is a conversation, but
    never the smallest if there is another. An empty table has no nodes.
    """
    work_root(conversations.sparkSession)
    turns = conversations.select("conv_id", F.transform("turns", _turn_digest).alias("digests"),
                                 F.transform("turns", lambda t: count_words(t["text"])).alias("words"))
    members = turns.mapInArrow(_prefixes(band), "node binary, parent binary, depth long, words long, "
                               "above array<array<binary>>, conv_id long, is_end boolean").checkpoint()
    # The path to a node belongs to the node, so any member's is right.
    found = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("parent", "depth", "words", "above")))
    children = (found.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children")))
    nodes = (found.join(children, "node", "left").fillna(0, ["n_children"])
             .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
             .checkpoint())
    sums = ["n_leaves", "saved_tokens"]
    complete = nodes.drop("above", *sums).join(roll_up(nodes, sums, band), "node")
    return Trie(complete, members.where("is_end").select("node", "conv_id"))


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, over their texts with commas between."""
    node, digest = None, None
    for batch in batches:
        names, digests = [], []
        for following, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if following == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                names.append(node)
                digests.append(digest.hexdigest())
            node, digest = following, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())],
                                         names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])],
                                         names=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and SHA-256 of the ids that end there, in ascending order with commas between.

    Ids are first put together in blocks of close ones, and the blocks pass through a running digest
    in order, so a node at which very many conversations end is never held as a whole.
    """
    texts = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = (ends.where("conv_id IS NOT NULL").withColumn("block", F.floor(F.col("conv_id") / 4096))
              .groupBy("node", "block").agg(F.array_join(texts, ",").alias("ids")))
    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInArrow(_digest_runs, "node binary, ends_sha256 string"))
