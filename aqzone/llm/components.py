"""Connected components of a link table, by alternating star contractions.

Each step joins every link with the smallest neighbour of one of its ends and
rewires the link to it, until all nodes of a component link straight to its
smallest node. Nothing is collected; each step's links are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqzone.session import materialize


def _rewired(links: DataFrame, smallest: DataFrame) -> DataFrame:
    return links.join(smallest, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("root"))
    return _rewired(both.where("to > node"), smallest).select(F.col("to").alias("node"), F.col("root").alias("to"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("to").alias("root"))
    moved = _rewired(links, smallest).where("to > root").select(F.col("to").alias("node"), F.col("root").alias("to"))
    return moved.unionByName(smallest.select("node", F.col("root").alias("to"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest reachable node) of each node that isn't its own root.

    ``links`` has the columns ``node`` and ``to``, with ``node > to`` in every row.
    """
    links = materialize(links.select("node", "to").distinct())
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("node", "to")))
    state = links.select(mark).first()
    while True:
        links = materialize(_small_star(_large_star(links)))
        before, state = state, links.select(mark).first()
        if state == before:
            return links.select("node", F.col("to").alias("root"))
