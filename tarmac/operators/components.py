"""Connected components of a graph whose edges may exceed any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge in ``edges`` (a, b: values that sort), the root being the smallest node reachable.

    Every pass links each node's neighbours to the smallest of them, first the larger and then the smaller ones, until
    each component is a star around its root. The number of passes grows with the logarithm of the longest path.
    A node's links are reduced to their minimum before the shuffle, and joins may split a node with very many links.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = checkpointed(edges.where("a != b").select(high.alias("node"), low.alias("root")).distinct())
    before, now = None, _state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "node")
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = smaller.where("node != root").unionByName(least.withColumnRenamed("least", "root")).distinct()
        stars = checkpointed(stars)
        before, now = now, _state(stars)
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
