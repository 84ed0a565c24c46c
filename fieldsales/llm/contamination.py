"""Finding benchmark text inside documents with the Wu-Manber multi-pattern search, over words.

A benchmark item is cut into windows of consecutive words.  For each window
length there is a shift table and a table of buckets:

- the shift table tells, for the last two words under the search position, how
  far the position may move without skipping a window; pairs of words that
  occur in no window allow the longest move;
- where no move is allowed, the pair selects a bucket of windows that end in
  it, the pair under the window's start narrows the bucket down, and the words
  themselves are compared.

The benchmark is read in blocks of bounded size, and every document is searched
for every block, so neither the driver nor a broadcast holds more than a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.session import materialize

# Words are runs of ASCII letters, digits and all non-ASCII characters; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("items", pa.list_(pa.string()))])


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


def _ends(words, stop: int, size: int):
    return tuple(words[stop - size:stop])


def build_tables(items: Iterable[tuple[str | None, bytes | None]], window: int) -> list[tuple]:
    """Per window length: (length, words per block, shift table, buckets)."""
    owners: dict[int, dict[tuple, set]] = {}
    for item_id, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            owners.setdefault(length, {}).setdefault(tuple(words[start:start + length]), set()).add(item_id)
    tables = []
    for length, windows in sorted(owners.items()):
        block = min(2, length)
        shift: dict[tuple, int] = {}
        buckets: dict[tuple, dict[tuple, list]] = {}
        for words, ids in windows.items():
            for stop in range(block, length + 1):
                key = _ends(words, stop, block)
                shift[key] = min(shift.get(key, length), length - stop)
            bucket = buckets.setdefault(_ends(words, length, block), {})
            bucket.setdefault(words[:block], []).append((list(words), sorted(i for i in ids if i is not None)))
        tables.append((length, block, shift, buckets))
    return tables


def search(words: list[bytes], tables: list[tuple]) -> tuple[list[list[int]], set[str]]:
    """Spans of words covered by windows, not yet merged over lengths, and the ids of the windows' items."""
    spans: list[list[int]] = []
    found: set[str] = set()
    for length, block, shift, buckets in tables:
        longest, stop, n = length - block + 1, length, len(words)
        while stop <= n:
            key = (words[stop - 2], words[stop - 1]) if block == 2 else (words[stop - 1],)
            move = shift.get(key, longest)
            if move:
                stop += move
                continue
            start = stop - length
            for window, ids in buckets[key].get(tuple(words[start:start + block]), ()):
                if words[start:stop] == window:
                    found.update(ids)
                    if spans and spans[-1][0] <= start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], stop)
                    else:
                        spans.append([start, stop])
            stop += 1
    return spans, found


def merge_spans(spans: Iterable[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _searcher(tables: Broadcast):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for text, earlier in zip(texts, before):
            words, earlier = split_words(text.as_py()), earlier.as_py()
            spans, found = search(words, tables.value)
            if earlier:
                spans += [[s["start"], s["stop"]] for s in earlier["spans"]]
                found.update(earlier["items"])
            spans = merge_spans(spans)
            rows.append((len(words), sum(b - a for a, b in spans),
                         [{"start": a, "stop": b} for a, b in spans], sorted(found)))
        return pa.array([dict(zip(("n_words", "n_hit", "spans", "items"), r)) for r in rows], _FOUND_ARROW)

    # Filters on the result must not run the search a second time.
    return find.asNondeterministic()


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list]:
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        if block and size + len(row[1] or b"") > block_bytes:
            yield block
            block, size = [], 0
        block.append((row[0], bytes(row[1]) if row[1] else None))
        size += len(row[1] or b"")
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", into: str = "leak", window: int = 10,
                        block_bytes: int = 8 << 20) -> DataFrame:
    """Add a struct column ``into`` telling which words of each document lie in benchmark text.

    Its fields: ``n_words``; ``n_hit``, words inside any occurrence of a window;
    ``spans``, their merged [start, stop) positions; ``items``, ids of the items
    found, as sorted strings.  A window is ``window`` consecutive words of an
    item; an item with fewer words is one window.  Null and empty texts have no
    words: as documents nothing is found in them, as items they are never found.
    An item without an id marks words but is not listed.  Rows are judged one by
    one, so repeated rows get equal results.  A column already named ``into`` is
    replaced.
    """
    spark = docs.sparkSession
    result = free_name("found", docs)
    out = docs.withColumn(result, F.lit(None).cast(FOUND))
    for n, block in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        if n:  # keeps one block's tables in a Python worker, not all
            out = materialize(out, "leaks")
        find = _searcher(spark.sparkContext.broadcast(build_tables(block, window)))
        out = out.withColumn(result, find(F.col(text).cast("binary"), F.col(result)))
    return out.withColumn(into, F.col(result)).drop(result)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents in which no benchmark text occurs."""
    leak = free_name("leak", docs)
    return (find_benchmark_text(docs, benchmark, text, into=leak, **options)
            .where(F.col(leak)["n_hit"] == 0).drop(leak))
