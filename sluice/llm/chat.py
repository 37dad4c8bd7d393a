"""Chat formatting: reply trees become training conversations.

Messages that answer each other form trees. Self-joins that double their reach each time find the
root, depth and score of every message, the best-scored branches of each tree are chosen, and each
chosen path from root to leaf is written as one conversation in which turns are marked, texts are
escaped, and the parts that a model is trained on are flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import work_root

_OPEN, _OPENED, _CLOSE = "<turn ", ">", "</turn>\n"
# Characters that could be taken for markup, and what stands for them; the first is undone last.
_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]


def escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Members of each tree's best branches: ``tree``, ``leaf``, ``node`` and ``depth`` (from 1).

    ``replies`` has ``tree``, ``node``, ``parent`` and ``score``; (``tree``, ``node``) is unique and never
    NULL, a NULL score is 0. A message whose parent is not in its tree is a root. Branches rank by the
    mean score of their messages, ties by the smaller leaf. Messages that answer each other in a circle
    belong to no branch.
    """
    work_root(replies.sparkSession)
    replies = replies.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    present = replies.select("tree", F.col("node").alias("parent"), F.lit(True).alias("present"))
    reach = (replies.join(present, ["tree", "parent"], "left")
             .select("tree", "node", F.when(F.col("present"), F.col("parent")).alias("up"),
                     F.lit(1).alias("depth"), F.col("score").alias("total")).checkpoint())
    # Level k leads 2^k messages up. Depth and total sum up everything below that point.
    levels, open_before = [], None
    while (still_open := reach.where("up IS NOT NULL").count()) and still_open != open_before:
        levels.append(reach.where("up IS NOT NULL").select("tree", "node", "up"))
        above = reach.toDF("tree", "up", "next", "more", "extra")
        # Messages whose root is found take no further part in the joins.
        found = reach.where("up IS NULL")
        reach = (reach.where("up IS NOT NULL").join(above, ["tree", "up"])
                 .select("tree", "node", F.col("next").alias("up"),
                         (F.col("depth") + F.col("more")).alias("depth"),
                         (F.col("total") + F.col("extra")).alias("total"))
                 .unionByName(found).checkpoint())
        open_before = still_open
    parents = replies.select("tree", F.col("parent").alias("node")).where("node IS NOT NULL").distinct()
    ranked = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "node"))
    members = (reach.where("up IS NULL").join(parents, ["tree", "node"], "left_anti")
               .withColumn("mean", F.col("total") / F.col("depth"))
               .withColumn("rank", ranked).where(F.col("rank") <= branches)
               .select("tree", F.col("node").alias("leaf"), "node"))
    for level in levels:
        members = members.checkpoint()
        members = members.union(members.join(level, ["tree", "node"]).select("tree", "leaf", "up"))
    return members.join(reach.select("tree", "node", "depth"), ["tree", "node"])


def format_paths(paths: DataFrame, messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``tree``, ``leaf``, ``formatted`` and ``segments`` of each path.

    ``messages`` has ``tree``, ``node``, ``role`` and ``text``; NULL roles and texts are empty.
    ``formatted`` is the whole conversation. ``segments`` are its consecutive parts (``text``, ``loss``);
    those with ``loss`` set, the texts of ``trained_role``, are what a model is trained to produce.
    """
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(_OPEN), escape(t["role"]), F.lit(_OPENED)), F.lit(False)),
        part(escape(t["text"]), t["role"] == trained_role),
        part(F.lit(_CLOSE), F.lit(False)))))
    return (paths.join(messages, ["tree", "node"]).groupBy("tree", "leaf")
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .select("tree", "leaf", segments.alias("segments"))
            .select("tree", "leaf", F.array_join("segments.text", "").alias("formatted"), "segments"))


def parse_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation was made of."""
    turns = F.filter(F.split(formatted, _CLOSE, -1), lambda turn: turn != "")
    halves = F.transform(turns, lambda turn: F.split(turn, _OPENED, -1))
    return F.transform(halves, lambda half: F.struct(
        unescape(F.substring(half[0], len(_OPEN) + 1, 1 << 30)).alias("role"),
        unescape(half[1]).alias("text")))


def trained_text(segments: Column) -> Column:
    """All text that a model is trained to produce, unescaped, nothing between."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def in_turn_order(conversations: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as replies and messages in one table.

    Every row answers the one before it. A NULL turn comes last; rows of one turn, repeated ones
    included, follow each other by role and text. ``tree`` is a struct that holds ``conv_id``: unlike a
    plain NULL it can be joined on, so rows without a ``conv_id`` form one conversation of their own.
    """
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())
    return (conversations.withColumn("node", F.row_number().over(order))
            .select(F.struct("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))
