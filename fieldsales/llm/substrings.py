"""Removing long passages that repeat across documents, by merging the windows of words they share.

Every window of k consecutive words is an edge from one place in a text to the
next.  Only edges found in several documents matter:

1. Edges that overlap share a minimizer, the 4 words with the smallest hash in the
   window.  Equal windows have equal minimizers, so an edge whose minimizer occurs
   in one document only is unique; that settles most edges with few small rows.
2. The other edges are joined on their hash, and each gets its first source: the
   smallest document id and the position there.
3. Edges that follow each other in a document and in their source merge into one
   span.
4. The span's words are compared with the words at its source coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.llm.storage import Replaced, store

_SEED_WORDS = 4


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` word hashes."""
    factors = np.random.default_rng(length).integers(1 << 63, size=length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    n = len(words) - length + 1
    return _mix(sum(words[i:i + n] * factors[i] for i in range(length)))


def hash_windows(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per window: the hash of its words, and its minimizer."""
    words = text.split() if text else []
    if len(words) < window:
        return np.array([], np.int64), np.array([], np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    seeds = _hash_runs(hashes, min(_SEED_WORDS, window))
    per_window = window - min(_SEED_WORDS, window) + 1
    least = np.lib.stride_tricks.sliding_window_view(seeds, per_window).min(axis=1)
    return _hash_runs(hashes, window).view(np.int64), least.view(np.int64)


def _digest(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words), 1) - (1 << 63)


def _minimizers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                found = [np.unique(hash_windows(t.as_py(), window)[1]) for t in part["text"]]
                ids = np.repeat(part["doc_id"].to_numpy(), [len(f) for f in found])
                yield pa.record_batch([pa.array(np.concatenate(found)), pa.array(ids)], ["seed", "doc_id"])

    return run


def _edges(window: int):
    """Windows of a document whose minimizer is among its repeated ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                edges, places = [], []
                for text, seeds in zip(part["text"], part["seeds"]):
                    edge, least = hash_windows(text.as_py(), window)
                    at = np.nonzero(np.isin(least, seeds.values.to_numpy()))[0]
                    edges.append(edge[at])
                    places.append(at.astype(np.int32))
                ids = np.repeat(part["doc_id"].to_numpy(), [len(p) for p in places])
                yield pa.record_batch([pa.array(np.concatenate(edges)), pa.array(ids), pa.array(np.concatenate(places))],
                                      ["edge", "doc_id", "at"])

    return run


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Spans (doc_id, start, words, source_id, source_start) whose windows also start in a document with a smaller id.

    ``source_id`` is the smallest id holding the span.  Spans of a document may overlap.
    """
    bodies = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"),
                                                         F.col(text).cast("binary").alias("text"))
    table = Replaced("minimizers")
    seeds = table.store(bodies.mapInArrow(_minimizers(window), "seed long, doc_id long"))
    repeated = store(seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"), "repeated-seeds")
    # At most a row's own minimizers come together here.
    by_doc = store(seeds.join(repeated, "seed").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds")), "seeds-by-document")
    table.drop(docs.sparkSession)
    edges = store(bodies.join(by_doc, "doc_id").mapInArrow(_edges(window), "edge long, doc_id long, at int"), "edges")
    sources = store(edges.groupBy("edge").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"),
                                              F.min_by("at", F.struct("doc_id", "at")).alias("source_at"))
                    .where("source_id < last_id").drop("last_id"), "edge-sources")
    later = edges.join(sources, "edge").where("source_id < doc_id").select(
        "doc_id", "at", "source_id", (F.col("at") - F.col("source_at")).alias("shift"))
    # Neighbouring edges with neighbouring sources have equal shifts; without gaps, place less rank is equal, too.
    rank = F.row_number().over(Window.partitionBy("doc_id", "source_id", "shift").orderBy("at"))
    spans = (later.withColumn("path", F.col("at") - rank).groupBy("doc_id", "source_id", "shift", "path")
             .agg(F.min("at").alias("start"), (F.count("*") + window - 1).cast("int").alias("words")))
    return store(spans.select("doc_id", "start", "words", "source_id", (F.col("start") - F.col("shift")).alias("source_start")), "repeats")


def _source_digests(docs: DataFrame, doc_id: str, text: str, spans: DataFrame) -> DataFrame:
    """Add to each span the digest of the words at its source coordinates."""
    kind = pa.list_(pa.struct([("source_start", pa.int32()), ("words", pa.int32()), ("digest", pa.int64())]))

    @F.arrow_udf("array<struct<source_start: int, words: int, digest: bigint>>")
    def digests(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for body, places in zip(texts, wanted):
            words = (body.as_py() or b"").split()
            rows.append([{**p, "digest": _digest(words[p["source_start"]:p["source_start"] + p["words"]])} for p in places.as_py()])
        return pa.array(rows, kind)

    wanted = (spans.select("source_id", "source_start", "words").distinct()
              .groupBy("source_id").agg(F.collect_list(F.struct("source_start", "words")).alias("places")))
    found = (docs.select(F.col(doc_id).alias("source_id"), F.col(text).cast("binary").alias("body")).join(wanted, "source_id")
             .select("source_id", F.inline(digests.asNondeterministic()("body", "places"))))
    return spans.join(store(found, "source-digests"), ["source_id", "source_start", "words"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "unrepeated",
                   window: int = 13) -> DataFrame:
    """Add a struct column ``into``: n_words, n_removed, and ``text``, the words left joined by single spaces.

    A word goes if a window of ``window`` consecutive words covers it that also starts
    in a document with a smaller id, so the first document keeps the passage.
    Windows are judged on the whole input.  Null texts have no words and give an
    empty text.  Rows without an id lose nothing and cost others nothing.  Rows that
    share an id do not count as repeats of each other.  An existing column ``into`` is replaced.
    """
    checked = _source_digests(docs, doc_id, text, find_repeats(docs, doc_id, text, window))
    mine, spans, body = (free_name(n, docs) for n in ("span_doc", "spans", "body"))
    by_doc = store(checked.groupBy(F.col("doc_id").alias(mine)).agg(
        F.collect_set(F.struct("start", "words", "digest")).alias(spans)), "spans-by-document")

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for value, places in zip(texts, found):
            words = (value.as_py() or b"").split()
            keep = np.ones(len(words), bool)
            for p in places.as_py() or ():
                start, stop = p["start"], p["start"] + p["words"]
                if _digest(words[start:stop]) == p["digest"]:
                    keep[start:stop] = False
            left = b" ".join(w for w, k in zip(words, keep) if k) if not keep.all() else b" ".join(words)
            rows.append((len(words), len(words) - int(keep.sum()), left.decode("utf-8", "replace")))
        n_words, removed, left = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                                          ["n_words", "n_removed", "text"])

    return (docs.join(by_doc, F.col(doc_id) == F.col(mine), "left").withColumn(body, F.col(text).cast("binary"))
            .withColumn(into, cut.asNondeterministic()(body, spans)).drop(mine, spans, body))
