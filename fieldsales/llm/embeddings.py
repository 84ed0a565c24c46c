"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Centroids are fitted to a bounded sample, and each vector has its home in the cell of
the nearest centroid.  Two vectors on either side of a border between cells are both at
most their angle away from it.  So a vector need only meet the cells whose border is
within the largest angle of a link, and no link is missed.

Neighbouring cells are laid end to end and cut into blocks of equal size.  A block's
residents are kept in memory, and the vectors that may link with them stream past.  Of
two blocks, only one sends its vectors to the other.  Blocks grow with the table up to
a bound, so that a vector is sent to few of them; a crowded cell becomes many blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.components import connected_components
from fieldsales.llm.storage import store


# A table is cut into this many blocks at least, for as many tasks, unless they would be tiny.
_LEAST_BLOCKS = 12
_TINY_BLOCK = 1000
# Most numbers in a block, most vectors that stream past it in one task, and most cosines held at once.
_BLOCK_NUMBERS = 1 << 24
_STREAM_ROWS = 250_000
_COSINES = 1 << 21


def _numbers(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return _numbers(column).astype(float)


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centroids; a cell that loses all its vectors keeps its centroid."""
    x = _unit(vectors)
    centroids = x[np.random.default_rng(seed).choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        home = (x @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, x)
        centroids = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _unit(sums), centroids)
    return centroids


def distances(centroids: np.ndarray) -> np.ndarray:
    squares = (centroids ** 2).sum(axis=1)
    return np.sqrt(np.maximum(squares[:, None] + squares - 2 * centroids @ centroids.T, 0))


def cells_to_visit(x: np.ndarray, centroids: np.ndarray, apart: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The home of each unit vector, and for each cell whether the vector may link with one in it; ``apart`` has the centroids' distances.

    How much nearer a vector is to its home than to another cell, divided by the distance
    of the two centroids, is the sine of its angle to the border between them.
    """
    nearness = x @ centroids.T
    home = nearness.argmax(axis=1)
    angle = np.sqrt(max(0.0, 1 - similarity ** 2)) if similarity > 0 else 1.0  # its sine
    lead = nearness[np.arange(len(x)), home][:, None] - nearness
    return home, lead <= angle * apart[home] + 1e-6  # more than any rounding error


class Layout:
    """Cells laid end to end, neighbours together, and cut into blocks of ``block_rows`` vectors."""

    def __init__(self, centroids: np.ndarray, sizes: np.ndarray, block_rows: int):
        self.blocks = max(1, -(-int(sizes.sum()) // block_rows))
        self._rows, self._sizes = block_rows, np.maximum(sizes, 1)
        order = np.argsort((centroids @ spherical_kmeans(centroids, self.blocks).T).argmax(axis=1), kind="stable")
        self._start = np.zeros(len(sizes), np.int64)
        self._start[order] = np.cumsum(sizes[order]) - sizes[order]
        self._start = np.minimum(self._start, max(int(sizes.sum()) - 1, 0))  # of an empty cell at the end
        first, last = self._start // block_rows, (self._start + self._sizes - 1) // block_rows
        block = np.arange(self.blocks)
        self._spans = ((first[:, None] <= block) & (block <= last[:, None])).astype(np.float32)

    def block(self, node: np.ndarray, home: np.ndarray) -> np.ndarray:
        """The block that each vector lives in."""
        mixed = (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        return (self._start[home] + (mixed % self._sizes[home].astype(np.uint64)).astype(np.int64)) // self._rows

    def sent_to(self, block: np.ndarray, visited: np.ndarray) -> np.ndarray:
        """For each vector and block whether it is sent there: half way round from its own, if it visits a cell in it."""
        ahead = (block[:, None] - np.arange(self.blocks)) % self.blocks
        one_way = (2 * ahead < self.blocks) | (2 * ahead == self.blocks) & (block[:, None] < np.arange(self.blocks))
        return (ahead > 0) & one_way & (visited.astype(np.float32) @ self._spans > 0)


def _distinct_vectors(rows: DataFrame, number: str) -> DataFrame:
    """A row per distinct comparable vector ``v`` of ``rows``: node (smallest id), copies, v.  Shorter vectors are filled up with zeros."""
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = rows.where(sound)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 1
    filled = F.concat("v", F.array_repeat(F.lit(0).cast(number), F.lit(longest) - F.size("v")))
    return store(rows.groupBy(filled.alias("v")).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")


class Block:
    """The residents of a block, how many vectors each is linked with, and the smallest node known to be reachable."""

    def __init__(self, rows: pa.Table, similarity: float):
        self.node, self.copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        self._x, self._similarity = _numbers(rows["v"]), similarity
        self._unit = _unit(self._x.astype(float)).astype(np.float32)
        self._links, self._low = np.zeros(len(self.node), np.int64), self.node.copy()
        self.step = max(1, _COSINES // max(len(self.node), 1))

    def _near(self, x: np.ndarray, unit: np.ndarray, residents: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of linked vectors and residents.  Single precision finds them, double precision decides close cases."""
        error = 1e-7 * (x.shape[1] + 10)
        cosine = unit @ self._unit[:residents].T
        a, b = np.nonzero(cosine >= self._similarity - error)
        close = np.flatnonzero(cosine[a, b] < self._similarity + error)
        keep = np.ones(len(a), bool)
        for some in (close[at:at + 10_000] for at in range(0, len(close), 10_000)):
            p, q = x[a[some]].astype(float), self._x[b[some]].astype(float)
            keep[some] = (p * q).sum(axis=1) / np.linalg.norm(p, axis=1) / np.linalg.norm(q, axis=1) >= self._similarity
        return a[keep], b[keep]

    def _join(self, node: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, pa.Table]:
        """The smallest node reachable from each linked vector, and links between what residents reached before and reach now."""
        first = np.flatnonzero(np.diff(a, prepend=-1))
        before, low = self._low.copy(), node[a[first]]
        pairs = np.diff(np.append(first, len(a)))
        while len(a):
            low = np.minimum(low, np.minimum.reduceat(self._low[b], first))
            reached = np.repeat(low, pairs)
            lower = reached < self._low[b]
            if not lower.any():
                break
            np.minimum.at(self._low, b[lower], reached[lower])
        moved = before != self._low
        known = np.unique(np.stack([before[moved], self._low[moved]]), axis=1)
        return low, _found(known[0], known[1], np.zeros(known.shape[1], np.int64))

    def meet(self, rows: pa.Table) -> Iterator[pa.Table]:
        """Link vectors of other blocks with the residents."""
        node, copies, x = rows["node"].to_numpy(), rows["copies"].to_numpy(), _numbers(rows["v"])
        unit = _unit(x.astype(float)).astype(np.float32)
        for at in range(0, len(node), self.step):
            part = slice(at, at + self.step)
            a, b = self._near(x[part], unit[part], len(self.node))
            if len(a):
                np.add.at(self._links, b, copies[part][a])
                low, joined = self._join(node[part], a, b)
                links = np.bincount(a, self.copies[b]).astype(np.int64)
                yield joined
                yield _found(node[part][np.unique(a)], low, links[links > 0])

    def meet_each_other(self) -> Iterator[pa.Table]:
        for at in range(0, len(self.node), self.step):
            part = slice(at, at + self.step)
            a, b = self._near(self._x[part], self._unit[part], min(at + self.step, len(self.node)))
            once = b < a + at
            a, b = a[once], b[once]
            if len(a):
                np.add.at(self._links, b, self.copies[a + at])
                np.add.at(self._links, a + at, self.copies[b])
                # Each vector is a resident itself, and meets itself here.
                mine = np.unique(a)
                a, b = np.concatenate([a, mine]), np.concatenate([b, mine + at])
                order = np.argsort(a, kind="stable")
                yield self._join(self.node[part], a[order], b[order])[1]

    def found(self) -> pa.Table:
        linked = self._links > 0
        return _found(self.node[linked], self._low[linked], self._links[linked])


def _found(node: np.ndarray, low: np.ndarray, links: np.ndarray) -> pa.Table:
    return pa.table({"node": node, "low": low, "links": links})


def _compare(similarity: float):
    """Compare blocks with the vectors sent to them: link counts, and links that keep what is linked together.

    Rows come task by task, each with the residents first.  The first task of a block also compares its residents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, residents, block = None, [], None

        def settle() -> Iterator[pa.Table]:
            nonlocal block
            if block is None and residents:
                rows = pa.Table.from_batches(residents)
                block = Block(rows, similarity)
                residents.clear()
                if rows["part"][0].as_py() == 0:
                    yield from block.meet_each_other()

        def results() -> Iterator[pa.Table]:
            nonlocal task, block
            for batch in batches:
                kind = 2 * batch["task"].to_numpy() + ~batch["resident"].to_numpy(zero_copy_only=False)
                stops = [0, *(np.flatnonzero(np.diff(kind)) + 1).tolist(), len(kind)]
                for rows in (batch.slice(a, b - a) for a, b in zip(stops, stops[1:]) if b > a):
                    if rows["task"][0].as_py() != task:
                        yield from settle()
                        if block is not None:
                            yield block.found()
                        task, block = rows["task"][0].as_py(), None
                    if rows["resident"][0].as_py():
                        residents.append(rows)
                    else:
                        yield from settle()
                        if block is not None:
                            yield from block.meet(pa.Table.from_batches([rows]))
            yield from settle()
            if block is not None:
                yield block.found()

        for table in results():
            yield from table.to_batches()

    return run


def link_near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.9,
                      cell_rows: int = 1000, sample_rows: int = 20_000, block_rows: int = 50_000) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors with at least ``similarity``,
    ``component_id`` is the smallest id reachable over links, and one vector of each
    component is kept, the one with that id.  Vectors that are null, empty, zero or hold nulls or
    non-finite numbers link with nothing.  Equal vectors are compared once and
    counted as often as they occur.  Repeated ids are vectors of their own.

    About ``sample_rows`` vectors fit one centroid per ``cell_rows`` vectors, but at most one per 10 sampled.
    A task holds up to ``block_rows`` vectors, fewer if they are long.
    """
    single = vectors.schema[vector].dataType.simpleString() == "array<float>"
    number = "float" if single else "double"  # what holds the numbers as they are
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast(f"array<{number}>").alias("v"))
    nodes = _distinct_vectors(rows, number)
    n = nodes.count()
    draw = F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < F.lit(1_000_003 * min(1.0, sample_rows / max(n, 1)))
    sample = nodes.where(draw).select("v").toArrow()
    if not sample.num_rows:
        sample = nodes.limit(1).select("v").toArrow()
    centroids = spherical_kmeans(_matrix(sample["v"]), max(1, min(n // cell_rows, sample.num_rows // 10))) if n else np.zeros((1, 1))
    shared = nodes.sparkSession.sparkContext.broadcast(centroids)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            yield pa.record_batch([pa.array((_unit(_matrix(part["v"])) @ shared.value.T).argmax(axis=1))], ["home"])

    sizes = np.zeros(len(centroids), np.int64)
    for home, size in nodes.select("v").mapInArrow(homes, "home long").groupBy("home").count().collect():  # a row a cell
        sizes[home] = size
    width = centroids.shape[1]
    held = max(1, min(block_rows, _BLOCK_NUMBERS // width, max(_TINY_BLOCK, -(-n // _LEAST_BLOCKS))))
    layout = Layout(centroids, sizes, held)
    parts = n // 2 // _STREAM_ROWS + 1  # tasks a block, as up to half of all vectors are sent to it

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = distances(shared.value)
        for some in (batch.slice(start, 1000) for batch in batches for start in range(0, batch.num_rows, 1000)):
            home, visited = cells_to_visit(_unit(_matrix(some["v"])), shared.value, apart, similarity)
            node = some["node"].to_numpy()
            block = layout.block(node, home)
            row, to = np.nonzero(layout.sent_to(block, visited))
            mine = np.repeat(np.arange(len(node)), parts)
            part = np.concatenate([np.tile(np.arange(parts), len(node)), node[row] % parts])
            sent = some.take(pa.array(np.concatenate([mine, row])))
            task = np.concatenate([block[mine], to]) * parts + part
            yield pa.record_batch([pa.array(task), pa.array(part), pa.array(np.arange(len(task)) < len(mine)), *sent.columns],
                                  ["task", "part", "resident", *sent.schema.names])

    dealt = nodes.select("node", "copies", "v").mapInArrow(
        deal, f"task long, part long, resident boolean, node long, copies long, v array<{number}>")
    found = store(dealt.repartitionById(layout.blocks * parts, F.col("task").cast("int"))
                  .sortWithinPartitions("task", F.desc("resident"))
                  .mapInArrow(_compare(similarity), "node long, low long, links long"), "vector-links")

    roots = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (nodes.join(links, "node", "left").join(roots.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
             .select(F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("component_id")))
    filled = F.concat("v", F.array_repeat(F.lit(0).cast(number), F.greatest(F.lit(width) - F.size("v"), F.lit(0))))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(known, filled == F.col("same"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (F.col("vec_id") == component).alias("kept")))
