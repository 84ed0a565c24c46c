"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) to rows (node, root): root is the smallest node that node can reach, node > root.

    Nodes that are their own root, linked or not, have no row.  Each round
    hangs every node's larger neighbours, then its smaller ones, under its
    smallest neighbour; the rounds end when nothing changes, after about the
    logarithm of the longest path.  Minima are taken by a partial aggregation
    and joined back, so a node with very many links stays spread over tasks.
    Every round's links are a table in the shared work folder.
    """
    # Written once, as each round reads its links several times.
    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct(), "components")
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p"))
        pairs = materialize(small.select("p.*").where("a != b").distinct(), "components")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
