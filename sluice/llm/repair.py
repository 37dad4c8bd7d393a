"""Repair of conversations: the cheapest edits that give every one a well-formed sequence of roles.

A well-formed conversation is empty, or an optional system turn and then pairs of user and assistant
turns. Turns can be kept, given another role, deleted or inserted. The cheapest edits are found for
each conversation by depth-first branch and bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.conversations import gather_turns
from sluice.llm.text import WHITE_SPACE

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
# Which role may follow: from the start, after a system turn, after a user and after an assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
_MAY_END = (_START, _ASSISTANT)
_ROLES = {"u": "user", "a": "assistant"}
_NEVER = float("inf")

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "."


def _edits(initial: str, fault: str, state: int) -> Iterator[tuple[str, int, int, str | None]]:
    """Edits of one turn after ``state``: letter, cost, next state, and the new role if there is one."""
    yield "D", DELETE_COST, state, None
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial in _NEXT[state]:
        yield "K", extra, _NEXT[state][initial], None
    for role, after in _NEXT[state].items():
        if role in _ROLES:
            yield "R", REROLE_COST + extra, after, _ROLES[role]


def _inserts(state: int) -> Iterator[tuple[str, int, int, str | None]]:
    for role, after in _NEXT[state].items():
        if role in _ROLES:
            yield "I", INSERT_COST, after, _ROLES[role]


def _suffix_bounds(initials: str, faults: str) -> list[list[float]]:
    """For each turn and state, what all turns from there on cost at least."""
    bounds = [[0 if state in _MAY_END else _NEVER for state in range(4)]]
    for row in range(len(initials), -1, -1):
        if row < len(initials):
            bounds.append([min(cost + bounds[-1][after] for _, cost, after, _ in
                               _edits(initials[row], faults[row], state)) for state in range(4)])
        # Two inserted turns lead from any state to any that can be reached at all.
        for _ in range(2):
            bounds[-1] = [min([bounds[-1][state], *(cost + bounds[-1][after] for _, cost, after, _ in
                                                    _inserts(state))]) for state in range(4)]
    return bounds[::-1]


def cheapest_repair(initials: str, faults: str) -> tuple[int, str, list[int], list[str | None]]:
    """Cost and letters of the cheapest edits, then the source row (-1: inserted) and new role of each turn.

    ``initials`` and ``faults`` have one character per turn. Of equally cheap edits the letters that come
    first in ASCII order win. The stack holds open prefixes, the most promising on top. A prefix is
    given up if, with the bound of what follows, it costs as much as the best complete repair, or if
    another prefix reached the same turn and state at no higher cost; both have come earlier in ASCII
    order if they cost the same.
    """
    bounds = _suffix_bounds(initials, faults)
    best, repair = _NEVER, None
    cheapest: dict[tuple[int, int], int] = {}
    stack = [(bounds[0][_START], 0, _START, 0, None)]
    while stack:
        bound, row, state, cost, edits = stack.pop()
        if bound >= best or cheapest.get((row, state), _NEVER) <= cost:
            continue
        cheapest[row, state] = cost
        if row == len(initials) and state in _MAY_END:
            best, repair = cost, edits
            continue
        open_edits = [(letter, extra, after, role, row) for letter, extra, after, role in _inserts(state)]
        if row < len(initials):
            open_edits += [(letter, extra, after, role, row + 1) for letter, extra, after, role in
                           _edits(initials[row], faults[row], state)]
        branches = [(cost + extra + bounds[following][after], letter, following, after, cost + extra,
                     (edits, letter, row, role)) for letter, extra, after, role, following in open_edits]
        branches.sort(key=lambda branch: branch[:2], reverse=True)
        stack += [(least, following, after, paid, path) for least, _, following, after, paid, path in branches]
    letters, rows, roles = [], [], []
    while repair:
        repair, letter, row, role = repair
        letters.append(letter)
        if letter != "D":
            rows.append(-1 if letter == "I" else row)
            roles.append(role)
    return int(best), "".join(reversed(letters)), rows[::-1], roles[::-1]


_REPAIR = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("rows", T.ArrayType(T.IntegerType())), T.StructField("roles", T.ArrayType(T.StringType()))])


@F.pandas_udf(_REPAIR)
def _repairs(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(*row) for row in zip(initials, faults)],
                        columns=["cost", "audit", "rows", "roles"])


def _fault(seen: Column) -> Column:
    """The first fault of a turn. ``seen`` numbers equal turns of a conversation."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    return (F.when(last == "", BLANK).when(seen > 1, DUPLICATE)
            .when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def repair_conversations(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; order, NULLs and ``ids`` are as in ``gather_turns``.
    The first fault of a turn counts: it is ``blank``, a ``duplicate`` of an earlier turn's role and text, or
    ``truncated``, which is without a full stop, exclamation or question mark at its end. ``gaps`` are numbers
    missing between the first and last turn, ``illegal`` neighbours that no well-formed conversation
    has. Blank turns and duplicates have to be deleted. ``audit`` has one letter for each edit (keep,
    rerole, delete, insert), ``repaired`` the resulting turns (``role``, ``text``); inserted ones are empty.
    """
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("seen", F.row_number().over(same))
    found = gather_turns(rows, ids, seen=F.col("seen"), fault=_fault(F.col("seen")))
    initials = F.transform("turns", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, " "))
    found = found.withColumns({"initials": F.array_join(initials, ""),
                               "faults": F.array_join("turns.fault", "")})
    found = found.withColumn("repair", _repairs("initials", "faults"))
    turn_of = lambda row, role: F.struct(
        F.coalesce(role, F.get("turns.role", row)).alias("role"),
        F.when(row < 0, "").otherwise(F.get("turns.text", row)).alias("text"))
    numbers = F.array_compact("turns.turn")
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("initials") - 1, F.lit(1))),
                        lambda i: F.substring("initials", i, F.lit(2)))
    count = lambda fault: F.length(F.regexp_replace("faults", f"[^{fault}]", "")).cast("long")
    return found.select(
        "conv_id",
        F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)),
                   F.lit(0)).cast("long").alias("gaps"),
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"),
        F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "repair.cost", "repair.audit", F.zip_with("repair.rows", "repair.roles", turn_of).alias("repaired"))
