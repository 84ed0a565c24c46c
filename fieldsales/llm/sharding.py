"""Packing documents into shards of one fixed capacity by best-fit-decreasing.

Documents with equal texts form a group that is never split.  Groups are packed
from the largest to the smallest, each into the bin with the least room that
still takes it; a balanced tree ordered by room finds that bin.  Groups too
small to matter one by one are first bundled by the hash of their text, so that
the number of pieces packed depends on the number of shards, not of documents.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.session import materialize


class RoomTree:
    """Bins as (room, bin), in a treap: a search tree kept balanced by random priorities."""

    def __init__(self, seed: int = 7):
        self._root, self._random = None, random.Random(seed)

    def _split(self, node, key):
        """Nodes below ``key``, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (node[0], node[1], node[2], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._merge(low[3], high)
        return high[0], high[1], self._merge(low, high[2]), high[3]

    def add(self, room: int, number: int) -> None:
        key = (room, number)
        low, high = self._split(self._root, key)
        self._root = self._merge(self._merge(low, (key, self._random.random(), None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._merge(low, rest)
        return first[0]


def best_fit_decreasing(sizes: Iterable[tuple[int, object]], capacity: int) -> dict[object, int]:
    """The bin of each (size, piece).  A new bin opens only where no open one has room."""
    tree, bins, placed = RoomTree(), 0, {}
    for size, piece in sorted(sizes, key=lambda x: (-x[0], str(x[1]))):
        room, number = tree.take_tightest(size) or (max(capacity, size), bins)
        bins = max(bins, number + 1)
        placed[piece] = number
        tree.add(room - size, number)
    return placed


def pack_into(sizes: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Pack into ``shards`` bins of the least capacity, to a thousandth, with which that many suffice."""
    total = sum(size for size, _ in sizes)
    low = max([-(-total // shards), *(size for size, _ in sizes)])
    high = low + max([0, *(size for size, _ in sizes)])
    while max(best_fit_decreasing(sizes, high).values(), default=0) >= shards:
        high *= 2
    while high - low > max(1, low // 1000):
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle).values(), default=0) < shards:
            high = middle
        else:
            low = middle
    fits = best_fit_decreasing(sizes, low)
    return fits if max(fits.values(), default=0) < shards else best_fit_decreasing(sizes, high)


def text_size(text: Column) -> Column:
    """UTF-8 bytes, and one for the end of the text; a null text has only that one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def assign_shards(docs: DataFrame, text: str = "text", into: str = "shard", shards: int | None = 8,
                  capacity: int | None = None, bundles: int = 4096) -> DataFrame:
    """Add the int column ``into``: the shard of each row, from 0.

    With ``shards`` given, the capacity is the least with which that many
    suffice, so sizes come out near equal.  With ``capacity`` given instead, as
    many shards are used as best-fit-decreasing needs.  Rows with equal texts
    share a shard; null texts form one group.  A group above the capacity has a
    shard of its own size.

    Groups larger than the average bundle are packed one by one; there are at
    most ``bundles`` of them.  All smaller ones are packed as ``bundles`` bundles.
    With ``capacity`` given, there are at least eight bundles for each shard that the
    corpus fills, and the groups of a bundle above the capacity are packed one by one.
    A column already named ``into`` is replaced.
    """
    spark = docs.sparkSession
    group = F.coalesce(F.xxhash64(text), F.lit(0))
    groups = materialize(docs.select(group.alias("piece"), text_size(F.col(text)).alias("size"))
                         .groupBy("piece").agg(F.sum("size").alias("size")), "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    if capacity is not None:
        bundles = max(bundles, -(-8 * total // capacity))
    bundle, small = F.pmod("piece", F.lit(bundles)), F.col("size") <= total / bundles
    bundled = groups.where(small).groupBy(bundle.alias("piece")).agg(F.sum("size").alias("size")).collect()
    over = {r["piece"] for r in bundled if capacity is not None and r["size"] > capacity}
    alone = groups.where(~small | bundle.isin(*over) if over else ~small).collect()
    pieces = [(r["size"], ("group", r["piece"])) for r in alone]
    pieces += [(r["size"], ("bundle", r["piece"])) for r in bundled if r["piece"] not in over]
    placed = pack_into(pieces, shards) if capacity is None else best_fit_decreasing(pieces, capacity)

    # About twice ``bundles`` rows at most, so these two tables are small however many documents there are.
    tables = {kind: spark.createDataFrame([(p, n) for (k, p), n in placed.items() if k == kind], "piece long, shard int")
              for kind in ("group", "bundle")}
    key, own, shared = (free_name(n, docs) for n in ("text_key", "own_shard", "bundle_shard"))
    out = docs.withColumn(key, group)
    for name, kind, on in ((own, "group", F.col(key)), (shared, "bundle", F.pmod(key, F.lit(bundles)))):
        piece = free_name("piece", out)
        table = tables[kind].select(F.col("piece").alias(piece), F.col("shard").alias(name))
        out = out.join(F.broadcast(table), on == F.col(piece), "left").drop(piece)
    return out.withColumn(into, F.coalesce(own, shared)).drop(key, own, shared)


def number_slots(rows: DataFrame, shard: str = "shard", doc_id: str = "doc_id", into: str = "slot",
                 rows_per_block: int = 20_000) -> DataFrame:
    """Add the long column ``into``: 0, 1, 2, ... without gaps within each shard.

    Rows are numbered within blocks by the hash of their id, and each block
    starts where the blocks before it end; no task sorts a whole shard.
    """
    block, before, slot = (free_name(n, rows) for n in ("block", "before", "in_block"))
    blocks = max(1, rows.count() // rows_per_block)
    numbered = rows.withColumn(block, F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)))
    starts = (numbered.groupBy(shard, block).agg(F.count("*").alias("n"))
              .select(shard, block, (F.sum("n").over(Window.partitionBy(shard).orderBy(block)) - F.col("n")).alias(before)))
    within = Window.partitionBy(shard, block).orderBy(doc_id)
    return (numbered.withColumn(slot, F.row_number().over(within)).join(starts, [shard, block])
            .withColumn(into, (F.col(before) + F.col(slot) - 1).cast("long")).drop(block, before, slot))
