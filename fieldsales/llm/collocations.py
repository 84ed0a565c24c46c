"""Mining phrases whose words keep company, by dynamic itemset counting.

Texts lie in a few shards that are scanned in turn, again and again.  Single words are
counted from the first scan on.  Before each scan, a phrase whose two subphrases (all but its last
word, and all but its first) have both reached the threshold joins the count, and it leaves once it has been counted
in every shard.  Phrases of all lengths are so counted in the same scans, and scanning ends when none is left.

Which phrases have reached the threshold goes to the tasks as a bitmap of fixed size over hashes.
Two phrases may share a bit.  Then a phrase is counted in vain, over a whole cycle as any other, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.llm.spaces import slices
from fieldsales.llm.storage import Replaced, store
from fieldsales.session import new_work_dir

_BLANKS, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_COUNTS = "lang string, phrase string, since int, n long"
# A phrase's hash is put together from its words', so a task hashes each word once; as in ``_extended``.
_HASH = "aggregate(split(phrase, ' '), 0L, (h, word) -> (shiftleft(h, 5) | shiftrightunsigned(h, 59)) ^ xxhash64(lang, word))"
_LENGTH = "(length(phrase) - length(replace(phrase, ' ')) + 1)"  # words hold no space


class Marks:
    """A set of hashes as a bitmap; may hold more than was put in, never less."""

    def __init__(self, bits: int):
        self.words = np.zeros(1 << bits - 6, np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & np.uint64(len(self.words) * 64 - 1)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def words_in_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of texts in lower case (A to Z only), each with the number of its piece and of its text.

    Pieces end at punctuation, line breaks and the end of a text.
    """
    data = np.frombuffer(b"\n".join([t or b"" for t in texts.to_pylist()]) + b"\n", np.uint8)
    kind = np.zeros(256, np.int8)
    kind[list(_BLANKS)], kind[list(_BREAKS)] = 1, 2
    upper = (data >= 0x41) & (data <= 0x5A)
    kinds, data = kind[data], data + upper * np.uint8(0x20)
    inside = kinds == 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    return words, np.searchsorted(np.flatnonzero(kinds == 2), starts), np.searchsorted(ends, starts, "right")


def _numbered(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, the first place of each, the number of the code at every place, and how often each occurs."""
    coded = pa.array(codes).dictionary_encode()
    number = coded.indices.to_numpy()
    first = np.empty(len(coded.dictionary), np.int64)
    first[number[::-1]] = np.arange(len(codes))[::-1]
    return coded.dictionary.to_numpy(), first, number, np.bincount(number, minlength=len(first))


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return (hashes << np.uint64(5) | hashes >> np.uint64(59)) ^ words


def _word_hashes(langs: pa.Array, of_lang: np.ndarray, phrases: pa.Array) -> np.ndarray:
    seeds = [xxhash.xxh64_intdigest(lang, 42) for lang in langs.to_pylist()]
    return np.fromiter((xxhash.xxh64_intdigest(p, seeds[g]) for p, g in zip(phrases.to_pylist(), of_lang.tolist())), np.uint64, len(phrases))


def count_phrases(langs: pa.Array, texts: pa.Array, longest: int, reached: dict[int, Marks], cycle: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that take part in the latest scan, each with the scan it is counted since.

    ``reached`` has, by the number of the scan, what had reached the threshold before the last ``cycle`` scans and the one before them.
    """
    scan = max(reached)
    words, piece, text = words_in_pieces(texts)
    coded, spoken = words.dictionary_encode(), langs.dictionary_encode()
    if not len(words):
        return
    # A place holds the number of the phrase that starts there; the same words in two languages are two phrases.
    word, lang = coded.indices.to_numpy().astype(np.int64), spoken.indices.to_numpy().astype(np.int64)[text]
    codes, first, phrase, n = _numbered(lang * len(coded.dictionary) + word)
    of_lang, of_word = np.divmod(codes, len(coded.dictionary))
    places, single = np.arange(len(word)), phrase
    hashed = word_hashes = _word_hashes(spoken.dictionary, of_lang, coded.dictionary.take(pa.array(of_word))) if scan else None
    # A phrase joins one scan after its subphrases at the earliest.
    for length in range(1, min(longest, scan + 1) + 1):
        if length > 1:
            # The first scan before which each had reached the threshold.
            since = np.full(len(hashed), scan + 1)
            for number in sorted(reached, reverse=True):
                since[reached[number].has(hashed)] = number
            since = np.maximum(since, joined)[phrase]  # a shared bit may mark a phrase before it is counted itself
            # Both subphrases start at known places of the same piece, one word apart.
            pair = np.flatnonzero((np.diff(places) == 1) & (np.maximum(since[:-1], since[1:]) <= scan))
            pair = pair[piece[places[pair]] == piece[places[pair] + length - 1]]
            _, first, phrase_next, n = _numbered(phrase[pair].astype(np.int64) * len(hashed) + phrase[pair + 1])
            found = pair[first]
            left, first = phrase[found], places[found]
            hashed = _extended(hashed[left], word_hashes[single[first + length - 1]])
            of_lang, joined = of_lang[left], np.maximum(np.maximum(since[found], since[found + 1]), length - 1)
            places, phrase = places[pair], phrase_next
        else:
            joined = np.zeros(len(codes), np.int64)
        if not len(places):
            return
        kept = np.flatnonzero(joined > scan - cycle)  # only these are spelled out
        spelled = [coded.dictionary.take(pa.array(word[first[kept] + i])) for i in range(length)]
        yield pa.record_batch([spoken.dictionary.take(pa.array(of_lang[kept])),
                               pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string()),
                               pa.array(joined[kept], pa.int32()), pa.array(n[kept], pa.int64())], ["lang", "phrase", "since", "n"])


def _add_marks(marks: Marks, frequent: DataFrame, bits: int) -> Marks:
    """``marks`` and the phrases of ``frequent``; brings a bitmap of at most 2 to the power of ``bits`` - 6 rows."""
    rows = (frequent.select(F.expr(_HASH).bitwiseAND((1 << bits) - 1).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word"))).toArrow()
    added = Marks(bits)
    added.words[:] = marks.words
    added.words[rows["at"].to_numpy()] |= rows["word"].to_numpy().view(np.uint64)
    return added


def frequent_phrases(docs: DataFrame, threshold: int = 10, longest: int = 3, text: str = "text", lang: str = "lang",
                     shards: int = 2, bits: int = 27) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words found at least ``threshold`` times in their language, and the words per language.

    The first result has lang, phrase (words joined by a space) and n, the second lang and n.  Phrases lie within
    pieces, which end at punctuation and line breaks.  A null language is ``und``; null and empty texts have no words.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "text-shards")
    (docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"),
                 (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("lang string, text binary, shard int").parquet(path)

    table = Replaced("phrase-counts")
    reached = {-1: Marks(bits), 0: Marks(bits)}  # before each scan
    running, finished, totals, scan = None, [], None, 0
    while scan < shards + longest - 1 or (reached[scan].words != reached[scan - shards].words).any():
        known = {n: reached[n] for n in range(max(scan - shards, -1), scan + 1)}
        filters = spark.sparkContext.broadcast(known)  # of fixed size

        def count(batches: Iterator[pa.RecordBatch], filters=filters) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                done = 0
                for part in slices(batch["text"], 8 << 20):
                    yield from count_phrases(batch["lang"].slice(done, len(part)), part, longest, filters.value, shards)
                    done += len(part)

        found = texts.where(F.col("shard") == scan % shards).select("lang", "text").mapInArrow(count, _COUNTS)
        counts = table.store((running.unionByName(found) if running else found).groupBy("lang", "phrase", "since").agg(F.sum("n").alias("n")),
                             **{"parquet.enable.dictionary#phrase": "false"})  # each phrase occurs once
        filters.destroy()
        reached[scan + 1] = _add_marks(reached[scan], counts.where(F.col("n") >= threshold).where(f"{_LENGTH} < {longest}"), bits)
        # What has been counted in every shard leaves.
        complete = F.col("since") <= scan + 1 - shards
        if scan == shards - 1:  # only single words are counted since the first scan
            totals = store(counts.where("since = 0").groupBy("lang").agg(F.sum("n").alias("n")), "words-by-language")
        finished.append(store(counts.where(complete & (F.col("n") >= threshold)).drop("since"), "frequent-phrases"))
        running = counts.where(~complete)
        scan += 1
    return reduce(DataFrame.unionByName, finished), totals


def _score(a: str, left: str, right: str) -> Column:
    whole = "cast({} as decimal(16, 0))".format
    return F.expr(f"(1000000BD * {whole(a)} * {whole(a)}) div ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, most: int = 2000, text: str = "text", lang: str = "lang",
                 absorbed_percent: int = 50) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together: lang, rank, phrase, a, l, r, n, score.

    A phrase found ``a`` times is cut after any of its words into parts found ``l`` and ``r`` times, and scores a million times
    a * a / (l * r), rounded down; its weakest cut counts, the first of equals.  A phrase goes if a longer one that holds it
    is found ``absorbed_percent`` as often or more.  Ties go to the commoner phrase, then to the first in byte order.
    ``n`` is the number of words in the language.  An empty table gives no rows.
    """
    frequent, totals = frequent_phrases(docs, threshold, longest, text, lang)
    frequent = store(frequent.withColumn("length", F.expr(_LENGTH)), "frequent-phrases")
    phrases = frequent.where("length > 1").withColumnRenamed("n", "a")
    part = frequent.select("lang", "phrase", "n")
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "length", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"),
        F.expr("substring_index(phrase, ' ', k - length)").alias("tail"))
    scored = (cuts.join(part.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(part.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .withColumn("score", _score("a", "l", "r")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), m -> transform(sequence(1, length - m + 1),
                      i -> array_join(slice(split(phrase, ' '), i, m), ' '))))""")
    longer = (phrases.where("length > 2").select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < absorbed_percent * F.col("a"), F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
