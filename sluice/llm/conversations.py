"""Conversations as one row each, from tables with one row per turn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gather_turns(rows: DataFrame, ids: DataFrame | None = None, **more: Column) -> DataFrame:
    """``conv_id`` and its ``turns``: an array of ``turn``, ``role``, ``text`` and the columns ``more``.

    Turns are in order of ``turn``, NULL first; rows of one turn by role and text. NULL roles and
    texts are empty. Conversations that only ``ids`` (``conv_id``) has get an empty array. Rows without
    a ``conv_id`` form one conversation of their own. A conversation is one value, so it has to fit
    into a task's memory, like a document.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"),
                    *(column.alias(name) for name, column in more.items()))
    turns = rows.select("conv_id", turn.alias("turn"))
    if ids is not None:
        # collect_list passes over NULL, so these rows add a conversation but no turn.
        turns = turns.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
