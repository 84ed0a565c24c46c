"""Aligning the tokens of two tokenizers over the same text.

Places where a token of both ends cut the two token sequences into groups.  A
fragment is what a range of bytes knows about the groups of its text: its tokens, and
where both tokenizers stop together.  Tokens before the first stop are its open prefix,
groups between stops are closed, and tokens after the last stop are its open suffix.
Two neighbouring fragments compose by joining the suffix of the one and the prefix of the
other, in any grouping.  So the ranges of a very long text are tokenized in different
tasks, and their fragments are composed as a tree.

The first tokenizer is a byte-level one of the ``tokenizers`` library, the second a
SentencePiece model of merge type.  Both treat spaced words independently, so each distinct
word of a batch is tokenized once.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldsales.llm.columns import free_name
from fieldsales.llm.sentencepieces import PieceEncoder
from fieldsales.llm.spaces import safe_cuts, slices, spaced_words
from fieldsales.llm.storage import small_batches, store
from fieldsales.llm.tokencount import byte_symbols

ALIGNMENT = "struct<a: array<int>, b: array<int>, a_sizes: array<int>, b_sizes: array<int>>"
_FAN_IN = 8
_SLICE = 1 << 20  # bytes of text taken at once


class Fragment(NamedTuple):
    """Token ids of both sides, and the numbers of tokens before each common stop; ``exact`` if both spell the text."""

    exact: bool
    a: np.ndarray
    b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray

    def __add__(self, later: Fragment) -> Fragment:
        return Fragment(self.exact and later.exact, np.concatenate([self.a, later.a]), np.concatenate([self.b, later.b]),
                        np.concatenate([self.a_stops, later.a_stops + len(self.a)]),
                        np.concatenate([self.b_stops, later.b_stops + len(self.b)]))


class TokenPairs:
    """Both token sequences of texts, from a tokenizer definition (JSON) and a serialized SentencePiece model."""

    def __init__(self, definition: str, model: bytes, most_words: int = 100_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self._a, self._b = Tokenizer.from_str(definition), PieceEncoder(model)
        self._a.encode_special_tokens = True
        byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
        special = {t["id"] for t in json.loads(definition)["added_tokens"]}
        a_bytes = {n: b"" if n in special else bytes(map(byte_of.get, token)) for token, n in self._a.get_vocab().items()}
        library = self._b.library
        self._a_bytes = [a_bytes.get(n, b"") for n in range(max(a_bytes) + 1)]
        self._b_bytes = [bytes([int(p[1:-1], 16)]) if library.is_byte(n) else p.replace("▁", " ").encode()
                         for n, p in enumerate(map(library.id_to_piece, range(library.vocab_size())))]
        self._a_length, self._b_length = (np.array(list(map(len, side))) for side in (self._a_bytes, self._b_bytes))
        self._words: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._most = most_words

    def _learn(self, words: list[bytes]) -> None:
        """The ids of both sides for each word, or None if they do not spell it."""
        encoded = self._a.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        for word, a, b in zip(words, [e.ids for e in encoded], self._b.by_library(words)):
            exact = b"".join([self._a_bytes[n] for n in a]) == word == b"".join([self._b_bytes[n] for n in b])
            self._words[word] = (struct.pack(f"<{len(a)}I", *a), struct.pack(f"<{len(b)}I", *b)) if exact else None

    def tokens(self, texts: pa.Array, front: bytes = b" "):
        """Per text whether both sides spell it, and per side all ids, the byte each token ends at, and the texts' first tokens."""
        words, first = spaced_words(texts, front)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self._words) > self._most:
            self._words.clear()
        self._learn([w for w in distinct if w not in self._words])
        known = [self._words[w] for w in distinct]
        wrong = np.array([k is None for k in known], bool)[coded.indices.to_numpy()]
        exact = np.diff(np.concatenate([[0], np.cumsum(wrong)])[first]) == 0
        if not exact.all():
            return exact, self.tokens(pc.if_else(pa.array(exact), texts, pa.scalar(b"", texts.type)), front)[1]
        sides = []
        for side, lengths in enumerate((self._a_length, self._b_length)):
            ids = pa.array([k[side] for k in known], pa.large_binary()).take(coded.indices)
            offsets = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4 if len(ids) else np.zeros(1, np.int64)
            flat = np.frombuffer(ids.buffers()[2] or b"", "<u4", int(offsets[-1])).astype(np.int32)
            sides.append((flat, np.cumsum(lengths[flat]), offsets[first]))
        return exact, sides


def common_stops(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of tokens of either side up to each byte where both end."""
    if not len(b_ends):
        return np.array([], np.int64), np.array([], np.int64)
    place = np.minimum(np.searchsorted(b_ends, a_ends), len(b_ends) - 1)
    both = b_ends[place] == a_ends
    return np.flatnonzero(both) + 1, place[both] + 1


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def _alignments(pairs: TokenPairs, texts: pa.Array) -> pa.Array:
    _, ((a, a_ends, a_first), (b, b_ends, b_first)) = pairs.tokens(texts)
    a_stops, b_stops = common_stops(a_ends, b_ends)
    groups = np.searchsorted(a_stops, a_first, "right")  # every text ends with a stop
    return pa.StructArray.from_arrays([_lists(a_first, a), _lists(b_first, b), _lists(groups, np.diff(a_stops, prepend=0)),
                                       _lists(groups, np.diff(b_stops, prepend=0))], ["a", "b", "a_sizes", "b_sizes"])


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Consecutive ranges of about ``size`` bytes, each with the spaced words that it touches.

    Yields where the range starts and stops within these words.  A range holds at least one cut between words, so
    a word is in two ranges at most.
    """
    cuts = np.concatenate([[0], safe_cuts(np.frombuffer(data, np.uint8)), [len(data)]])
    start = 0
    for stop in [*range(size, len(data), size), len(data)]:
        first, last = np.searchsorted(cuts, start, "right") - 1, np.searchsorted(cuts, stop)
        if stop < len(data) and cuts[np.searchsorted(cuts, stop, "right") - 1] <= start:
            continue
        yield start - int(cuts[first]), stop - int(cuts[first]), data[cuts[first]:cuts[last]]
        start = stop


def _fragment(pairs: TokenPairs, start: int, stop: int, words: bytes) -> Fragment:
    """The tokens of the words that end after ``start`` and not after ``stop``."""
    (exact,), sides = pairs.tokens(pa.array([words], pa.binary()), b"")
    (a, a_ends), (b, b_ends) = [(ids[inside], ends[inside]) for ids, ends, _ in sides for inside in [(ends > start) & (ends <= stop)]]
    return Fragment(bool(exact), a, b, *common_stops(a_ends, b_ends))


_FRAGMENT = "text_key string, number long, exact boolean, a array<int>, b array<int>, a_stops array<int>, b_stops array<int>"


def _fragment_row(key: str, number: int, f: Fragment) -> pa.RecordBatch:
    one = [_lists(np.array([0, len(v)]), v) for v in f[1:]]
    return pa.record_batch([pa.array([key]), pa.array([number]), pa.array([f.exact]), *one],
                           ["text_key", "number", "exact", "a", "b", "a_stops", "b_stops"])


def _compose(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    parts = [Fragment(r["exact"], *[np.array(r[c], np.int64) for c in Fragment._fields[1:]])
             for r in rows.sort_by("part").select(Fragment._fields).to_pylist()]
    whole = parts[0]
    for part in parts[1:]:
        whole += part
    return pa.Table.from_batches([_fragment_row(key[0].as_py(), key[1].as_py(), whole)])


def _align_long(texts: DataFrame, make_pairs, range_bytes: int) -> DataFrame:
    """Text key and alignment of very long texts (text_key, text), whose ranges are spread over tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"]):
                for number, (start, stop, words) in enumerate(byte_ranges(b" " + text.as_py(), range_bytes)):
                    yield pa.record_batch([pa.array([key.as_py()]), *[pa.array([n], pa.int64()) for n in (number, start, stop)],
                                           pa.array([words], pa.binary())], ["text_key", "number", "start", "stop", "words"])

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = make_pairs()
        for batch in batches:
            for r in range(len(batch)):
                key, number, start, stop, words = (column[r].as_py() for column in batch.columns)
                yield _fragment_row(key, number, _fragment(pairs, start, stop, words))

    longest = texts.agg(F.max(F.octet_length("text"))).first()[0] or 0
    found = (texts.mapInArrow(cut, "text_key string, number long, start long, stop long, words binary")
             .dropDuplicates(["text_key", "number"])  # spreads the ranges, and equal texts count once
             .mapInArrow(fragments, _FRAGMENT))
    ranges = longest // range_bytes + 1
    while ranges > 1:
        parts = found.withColumn("part", F.col("number")).withColumn("number", F.floor(F.col("number") / _FAN_IN))
        found = parts.groupBy("text_key", "number").applyInArrow(_compose, _FRAGMENT)
        ranges = -(-ranges // _FAN_IN)
    # Stops to sizes: each less the one before.
    sizes = [F.zip_with(s, F.concat(F.array(F.lit(0)), F.slice(s, 1, F.greatest(F.size(s) - 1, F.lit(0)))), lambda x, y: x - y)
             for s in ("a_stops", "b_stops")]
    whole = F.struct("a", "b", sizes[0].alias("a_sizes"), sizes[1].alias("b_sizes"))
    none = F.from_json(F.lit('{"a": [], "b": [], "a_sizes": [], "b_sizes": []}'), ALIGNMENT)
    return found.select("text_key", F.when(F.col("exact"), whole).otherwise(none).alias("alignment"))


def _maker(spark: SparkSession, tokenizer_file: str, model_file: str):
    """A function that gives a Python worker its one ``TokenPairs``."""
    with open(tokenizer_file, encoding="utf-8") as a, open(model_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))  # two files of fixed size
    made: list[TokenPairs] = []

    def make_pairs() -> TokenPairs:
        if not made:
            made.append(TokenPairs(*files.value))
        return made[0]

    return make_pairs


def _with_long(long: DataFrame, make_pairs, text: str, into: str, range_bytes: int) -> DataFrame:
    """Add the alignment of very long texts, put together from ranges."""
    key, body = free_name("text_key", long), F.col(text).cast("binary")
    long = long.withColumn(key, F.sha2(body, 256))
    found = _align_long(long.select(F.col(key).alias("text_key"), body.alias("text")), make_pairs, range_bytes)
    return long.drop(into).join(found.select(F.col("text_key").alias(key), F.col("alignment").alias(into)), key).drop(key)


def _is_long(text: str, range_bytes: int) -> Column:
    return F.coalesce(F.octet_length(F.col(text).cast("binary")), F.lit(0)) > range_bytes


def align(docs: DataFrame, tokenizer_file: str, model_file: str, text: str = "text", into: str = "alignment",
          range_bytes: int = 1 << 16) -> DataFrame:
    """Add a struct column ``into``: token ids ``a`` and ``b`` of each whole text, and the tokens of either side per group.

    The text is read with a space before it.  Null and empty texts have no tokens, nor have texts that the tokens of
    either side do not spell byte by byte.  Texts above ``range_bytes`` are aligned in ranges of that size.
    Repeated rows are kept.  An existing column ``into`` is replaced.
    """
    make_pairs = _maker(docs.sparkSession, tokenizer_file, model_file)

    @F.arrow_udf(ALIGNMENT)
    def aligned(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_alignments(make_pairs(), part) for part in slices(texts, _SLICE)] or
                                [pa.array([], pa.struct([(n, pa.list_(pa.int32())) for n in ("a", "b", "a_sizes", "b_sizes")]))])

    others, is_long = docs.drop(into).columns, _is_long(text, range_bytes)
    short = docs.where(~is_long).select(*others, aligned.asNondeterministic()(F.col(text).cast("binary")).alias(into))
    return short.unionByName(_with_long(docs.where(is_long), make_pairs, text, into, range_bytes).select(*others, into))


class GroupWriter:
    """SHA-256 of a text's groups written as ``a1,a2|b1;a3|b2,b3``, in lower-case hex; '' without tokens."""

    def __init__(self) -> None:
        # Every id with each mark that may follow it.
        self._written = pa.array((f"{n}{mark}".encode() for n in range(1 << 17) for mark in ",|;"), pa.large_binary())

    def digests(self, alignments: pa.Array) -> list[str]:
        (a, b, a_sizes, b_sizes), _, _, groups = _flat(alignments)
        # Three times the id, and 0, 1 or 2 for the mark: the last token of a side's group has a stronger one.
        a, b = a * 3, b * 3
        a[np.cumsum(a_sizes) - 1] += 1
        b[np.cumsum(b_sizes) - 1] += 2
        of_group = np.arange(len(a_sizes))
        order = np.argsort(np.concatenate([np.repeat(2 * of_group, a_sizes), np.repeat(2 * of_group + 1, b_sizes)]), kind="stable")
        texts = self._written.take(pa.array(np.concatenate([a, b])[order]))
        stops = np.concatenate([[0], np.cumsum(a_sizes + b_sizes)])[groups]
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[stops] if len(texts) else stops
        data = memoryview(texts.buffers()[2] or b"")
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(offsets, offsets[1:])]


def _flat(alignments: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The joined lists of alignments (a, b, a_sizes, b_sizes), and where each row's part of a, b and the groups starts."""
    lists = [alignments.field(name) for name in ("a", "b", "a_sizes", "b_sizes")]
    starts = [np.concatenate([[0], np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)]) for column in lists[:3]]
    return [column.flatten().to_numpy().astype(np.int64) for column in lists], *starts


class Links(NamedTuple):
    """Distinct id pairs of some texts, how many texts link each, and each text's links as places among the pairs."""

    pairs: np.ndarray
    texts: np.ndarray
    place: np.ndarray
    times: np.ndarray
    stops: np.ndarray


def _distinct(group: np.ndarray, ids: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids per group, how often each occurs, and the number of them per group."""
    codes, times = np.unique(group << 20 | ids, return_counts=True)
    return codes & (1 << 20) - 1, times, np.bincount(codes >> 20, minlength=groups)


def link_pairs(alignments: pa.Array) -> Links:
    """Every token of a group is linked with every token of the other side in it."""
    (a, b, a_sizes, b_sizes), _, _, groups = _flat(alignments)
    n, of_group = len(a_sizes), np.arange(len(a_sizes))
    a, a_times, a_count = _distinct(np.repeat(of_group, a_sizes), a, n)
    b, b_times, b_count = _distinct(np.repeat(of_group, b_sizes), b, n)
    partners = np.repeat(b_count, a_count)  # of each distinct id of a
    left = np.repeat(np.arange(len(a)), partners)
    first = np.repeat(np.cumsum(b_count) - b_count, a_count)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - first, partners)
    text = np.repeat(np.repeat(np.arange(len(alignments)), np.diff(groups)), a_count * b_count)
    pairs, place = np.unique(a[left] << 32 | b[right], return_inverse=True)
    codes, link = np.unique(text * len(pairs) + place, return_inverse=True)
    times = np.bincount(link, a_times[left] * b_times[right], len(codes)).astype(np.int64)
    place = codes % max(len(pairs), 1)
    return Links(pairs, np.bincount(place, minlength=len(pairs)), place, times, np.searchsorted(codes, np.arange(len(alignments) + 1) * len(pairs)))


_RATED = ("n_a", "n_b", "n_groups", "groups_sha256")
_SLAB = "rated array<struct<n_a: bigint, n_b: bigint, n_groups: bigint, groups_sha256: string>>, " \
        "pairs array<bigint>, texts array<bigint>, place array<int>, times array<int>, stops array<int>"


def _slab(held: pa.RecordBatch, alignments: pa.Array, writer: GroupWriter) -> pa.RecordBatch:
    """One row for some texts: their other columns, figures and links, with each id pair named once."""
    links = link_pairs(alignments)
    sizes = [pc.list_value_length(alignments.field(c)).cast(pa.int64()) for c in ("a", "b", "a_sizes")]
    columns = [pa.StructArray.from_arrays(held.columns, held.schema.names),
               pa.StructArray.from_arrays([*sizes, pa.array(writer.digests(alignments), pa.string())], _RATED),
               *[pa.array(v, t) for v, t in zip(links, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))]]
    return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["held", "rated", *Links._fields])


def rate_alignment(docs: DataFrame, tokenizer_file: str, model_file: str, text: str = "text", into: str = "alignment",
                   range_bytes: int = 1 << 16) -> DataFrame:
    """Align texts as ``align`` does, and replace the column ``text`` by a struct ``into`` of figures.

    It has n_a, n_b, n_groups, groups_sha256, n_links, n_best and count_sum.  Every token is linked with every token
    of the other side in its group.  An id pair counts as many texts as hold it linked, repeated rows each.
    ``count_sum`` adds the counts of a text's links, and ``n_best`` counts the links whose pair is the commonest, ties
    included, of all with its id on side a.

    Texts are stored in slabs that name each of their id pairs once, so only a slab's distinct pairs are counted
    and joined with the totals.
    """
    make_pairs, others = _maker(docs.sparkSession, tokenizer_file, model_file), docs.drop(text, into).columns
    body, aligned = free_name("body", docs), free_name("aligned", docs)
    writers: list[GroupWriter] = []

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not writers:
            writers.append(GroupWriter())
        for batch in batches:
            if aligned in batch.schema.names:
                for n in range(len(batch)):
                    yield _slab(batch.slice(n, 1).select(others), batch[aligned].slice(n, 1), writers[0])
                continue
            done = 0
            for part in slices(batch[body], _SLICE):
                yield _slab(batch.slice(done, len(part)).select(others), _alignments(make_pairs(), part), writers[0])
                done += len(part)

    @F.arrow_udf("array<struct<n_links: bigint, n_best: bigint, count_sum: bigint>>")
    def rate(place: pa.Array, times: pa.Array, stops: pa.Array, totals: pa.Array) -> pa.Array:
        kind = pa.struct([(c, pa.int64()) for c in ("n_links", "n_best", "count_sum")])
        found = [pa.array([], kind)]
        for at, n, stop, total in zip(place, times, stops, totals):
            at, n, stop = (x.values.to_numpy().astype(np.int64) for x in (at, n, stop))
            known = total.values if total.is_valid else pa.array([], total.type.value_type)
            count, best = (known.field(c).to_numpy(zero_copy_only=False)[at].astype(np.int64) for c in ("count", "best"))
            sums = [np.diff(np.concatenate([[0], np.cumsum(v)])[stop]) for v in (n, n * best, n * count)]
            found.append(pa.StructArray.from_arrays([pa.array(s, pa.int64()) for s in sums], fields=list(kind)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([len(f) for f in found]), pa.int32()), pa.concat_arrays(found))

    is_long = _is_long(text, range_bytes)
    schema = f"held array<{docs.select(*others).schema.simpleString()}>, {_SLAB}"
    short = docs.where(~is_long).select(*others, F.col(text).cast("binary").alias(body)).mapInArrow(slabs, schema)
    # Stored first, so that a task has one Python worker at a time.
    with small_batches(docs.sparkSession):
        long = store(_with_long(docs.where(is_long), make_pairs, text, aligned, range_bytes).select(*others, aligned), "long-alignments")
        stored = store(short.unionByName(long.mapInArrow(slabs, schema)).withColumn("slab", F.monotonically_increasing_id()), "token-links")
    known = stored.select("slab", F.posexplode(F.arrays_zip("pairs", "texts")).alias("at", "p")).select("slab", "at", "p.pairs", "p.texts")
    counts = known.groupBy("pairs").agg(F.sum("texts").alias("count"))
    a = F.shiftright("pairs", 32).alias("a")
    most = counts.groupBy(a).agg(F.max("count").alias("most"))
    totals = store(counts.select(a, "pairs", "count").join(most, "a").select("pairs", "count", (F.col("count") == F.col("most")).alias("best")), "pair-counts")
    by_slab = (known.join(totals, "pairs").groupBy("slab")
               .agg(F.sort_array(F.collect_list(F.struct("at", "count", "best"))).alias("totals")))  # bounded by the size of a slab
    links = (stored.drop("pairs", "texts").join(by_slab, "slab", "left")
             .select("held", "rated", rate.asNondeterministic()("place", "times", "stops", "totals").alias("links")))
    row = links.select(F.explode(F.arrays_zip("held", "rated", "links")).alias("row"))
    with small_batches(docs.sparkSession):  # a row is a whole slab
        return store(row.select("row.held.*", F.struct("row.rated.*", "row.links.*").alias(into)), "rated-alignments")
