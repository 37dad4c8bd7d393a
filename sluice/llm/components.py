"""Connected components of a graph that is a table of links.

Alternates two local steps until nothing changes: every node hands its larger neighbours, then its
smaller ones, to the smallest node it knows. The links end as stars around each component's smallest
node. Steps are joins and aggregates, so neither links nor components are ever gathered in one
place, and each round is written to the shared checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import work_root


def _smallest_known(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either points to one smaller node or is only pointed to."""
    roles = (edges.select(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("target"))
             .union(edges.select("b", F.lit(0), F.lit(1))))
    return (roles.groupBy("node").agg((F.sum("points") + F.max("target")).alias("roles"))
            .where("roles > 1").isEmpty())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    The first two columns of ``links`` are the linked nodes. Links in either direction, repeated
    links, loops and NULLs are fine: a loop or a NULL links nothing, and its nodes are not returned
    unless another link has them.
    """
    work_root(links.sparkSession)
    first, second = (links[c] for c in links.columns[:2])
    edges = (links.where(first != second)
             .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .distinct().checkpoint())
    while not _all_stars(edges):
        # Larger neighbours go to the smallest node that their neighbour knows, itself included.
        both = edges.union(edges.select("b", "a"))
        large = (both.where("b > a").join(_smallest_known(both), "a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        # Then smaller neighbours and the node itself go to its smallest neighbour.
        pulled = large.join(_smallest_known(large), "a")
        edges = (pulled.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(pulled.select("a", F.col("least").alias("b")))
                 .where("a <> b").distinct().checkpoint())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
