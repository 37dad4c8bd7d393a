"""Nearest neighbours through forests of hash prefixes.

Vectors are dealt into blocks of bounded size. In each block, several trees keep the block's long
hash strings as a sorted array, in which all strings that share a prefix are neighbours. A query
descends to its longest prefix matches and then ascends all trees in step, one bit at a time, until it
has met enough candidates; these are measured exactly. The best of all blocks are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES, HASH_BITS = 64, 24
# Share of a block that a query measures; with 64 trees this finds well over 0.9 of the true
# neighbours even among vectors that are nearly as far from each other as random ones.
SHARE = 0.45
BLOCK_ROWS, QUERY_ROWS = 4096, 4096


class PrefixForest:
    """Sorted arrays of hash strings, one for each tree, over the rows of ``points``."""

    def __init__(self, points: np.ndarray, seed: int = 11):
        self.points, self.centre = points, points.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((points.shape[1], TREES * HASH_BITS))
        hashes = self._hashes(points)
        self.order = hashes.argsort(axis=0, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=0)

    def _hashes(self, points: np.ndarray) -> np.ndarray:
        bits = ((points - self.centre) @ self.planes > 0).reshape(len(points), TREES, HASH_BITS)
        return bits @ (1 << np.arange(HASH_BITS - 1, -1, -1))

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, at least ``least`` rows (or all) whose hashes share the longest prefixes."""
        hashes = self._hashes(queries)
        # Where each prefix begins and ends in each sorted array, for every length at once.
        cut = np.arange(HASH_BITS + 1)
        first = (hashes[:, :, None] >> cut) << cut
        bounds = np.stack([np.stack([np.searchsorted(self.sorted[:, t], first[:, t] + extra)
                                     for extra in (0, 1 << cut)], axis=-1) for t in range(TREES)], axis=1)
        for ranges in bounds:
            met = np.zeros(len(self.points), bool)
            for level in range(HASH_BITS + 1):
                for tree, (low, high) in enumerate(ranges[:, level]):
                    met[self.order[low:high, tree]] = True
                # Ranges that together are too short cannot hold enough.
                if (ranges[:, level, 1] - ranges[:, level, 0]).sum() >= least and met.sum() >= least:
                    break
            yield np.flatnonzero(met)


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    values = F.col(embedding).cast("array<double>")
    return (vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                   & ~F.exists("embedding", wrong) & F.exists("embedding", lambda x: x != 0)))


def _matrix(table: pa.Table) -> np.ndarray:
    lists = table.column("embedding").combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = SHARE,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows found.

    Nearness is the Euclidean distance in double precision, ties go to the smaller id, and a query's own
    id is no neighbour of its own. Vectors that are NULL or zero, or hold NULL or non-finite components,
    take no part; nor do rows without an id. Only vectors of equal length are compared. Rows that share an
    id count as one, at the smallest distance of any of them. Empty tables give no rows. ``share`` is the
    part of all vectors that a query is measured against at least.
    """
    vectors, queries = _usable(vectors, vec_id, embedding), _usable(queries, vec_id, embedding)
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    place = F.size("embedding").alias("width")
    rows = vectors.select("*", place, dealt(blocks).alias("block"), every(parts).alias("part"))
    asked = queries.select("*", place, dealt(parts).alias("part"), every(blocks).alias("block"))

    def search(points: pa.Table, asked: pa.Table) -> pa.Table:
        # All rows of an id are in one block, and so are all queries of an id with it.
        found: dict[tuple[int, int], float] = {}
        if points.num_rows and asked.num_rows:
            ids, near, wanted = points.column("vec_id").to_numpy(), _matrix(points), _matrix(asked)
            least = math.ceil(share * len(ids)) + k + 1
            for own, query, some in zip(asked.column("vec_id").to_pylist(), wanted,
                                        PrefixForest(near).candidates(wanted, least)):
                some = some[ids[some] != own]
                far = np.sqrt(((near[some] - query) ** 2).sum(axis=1))
                order = np.lexsort((ids[some], far))
                firsts = np.unique(ids[some][order], return_index=True)[1]
                best = order[np.sort(firsts)[:k]]
                for i, d in zip(ids[some][best].tolist(), far[best].tolist()):
                    found[own, i] = min(d, found.get((own, i), d))
        return pa.Table.from_pydict({
            "query_id": pa.array([query for query, _ in found], pa.int64()),
            "vec_id": pa.array([row for _, row in found], pa.int64()),
            "score": pa.array(found.values(), pa.float64())})

    keys = ["width", "block", "part"]
    found = (rows.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
