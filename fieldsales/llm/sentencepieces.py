"""SentencePiece encoding and decoding for merge-type vocabularies.

A word starts as single characters.  An agenda holds every pair of neighbouring
symbols that together are a piece, ordered by the piece's score, then from left to
right.  The best pair merges, and its new neighbours join the agenda, until no pair is
left.  Characters that are no piece become bytes.

No piece of such a vocabulary has a space mark after another character, so spaced
words merge independently, and each distinct word of a batch is encoded once.  The
``sentencepiece`` library encodes the words that a batch adds as well; a difference fails the job.
"""

from __future__ import annotations

import struct
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldsales.llm.spaces import slices, spaced_words

_MARK = "▁"


class PieceEncoder:
    """Ids of words under the given serialized model, which must leave texts as they are but for the space marks."""

    def __init__(self, model: bytes, most_words: int = 300_000):
        self.library = SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.vocab_size())
        plain = [n for n in numbers if not (self.library.is_control(n) or self.library.is_unknown(n) or self.library.is_byte(n))]
        self._ids = {self.library.id_to_piece(n): n for n in plain}
        self._score = {piece: -self.library.get_score(n) for piece, n in self._ids.items()}
        self._bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(_MARK in piece.lstrip(_MARK) for piece in self._ids) or self.library.normalize("Ａ  b ") != f"{_MARK}Ａ{_MARK * 2}b{_MARK}":
            raise ValueError("the model joins words or rewrites texts")
        self._words: dict[bytes, bytes] = {}
        self._most = most_words

    def merge(self, word: str) -> list[str]:
        """The pieces and single characters that a word (with space marks) ends up as."""
        symbols: list[str] = list(word)
        n, score = len(symbols), self._score
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(score[pair], at, len(pair)) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in score]
        heapify(agenda)
        while agenda:
            _, left, size = heappop(agenda)
            right = after[left]
            # Symbols that have merged since make the pair longer, or leave nothing at its place.
            if not symbols[left] or right == n or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (pair := symbols[left] + symbols[right]) in score:
                    heappush(agenda, (score[pair], left, len(pair)))
            if (first := before[left]) >= 0 and (pair := symbols[first] + symbols[left]) in score:
                heappush(agenda, (score[pair], first, len(pair)))
        return [s for s in symbols if s]

    def by_library(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word that starts with a space, as the library encodes it alone."""
        # It puts that space before a text itself, but not before an empty one.
        found = self.library.encode([w[1:].decode("utf-8", "replace") for w in words], num_threads=1)
        return [ids or [self._ids[_MARK]] for ids in found]

    def by_agenda(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word that starts with a space; a difference from the library raises ValueError."""
        found = []
        for word, expected in zip(words, self.by_library(words)):
            ids: list[int] = []
            for piece in self.merge(word.decode("utf-8", "replace").replace(" ", _MARK)):
                known = self._ids.get(piece)
                ids.extend([known] if known is not None else [self._bytes[b] for b in piece.encode()])
            if ids != expected:
                raise ValueError(f"the agenda and the library encode {word!r} differently")
            found.append(ids)
        return found

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of distinct words, some of which earlier texts may have had, as little-endian 32-bit numbers."""
        if len(self._words) > self._most:
            self._words.clear()
        new = [w for w in words if w not in self._words]
        self._words.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in zip(new, self.by_agenda(new)))
        return [self._words[w] for w in words]

    def encode(self, texts: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
        """The ids of each text between the given ones, as little-endian 32-bit numbers."""
        words, first = spaced_words(texts)
        coded = words.dictionary_encode()
        encoded = pa.array(self._encode_words(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.LargeListArray.from_arrays(first, encoded), pa.scalar(b"", pa.large_binary()))
        return pc.binary_join_element_wise(pa.scalar(before, pa.large_binary()), joined, pa.scalar(after, pa.large_binary()),
                                           pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def _model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())  # one file of fixed size


def encode(spark: SparkSession, text: Column, model_file: str, begin_end: bool = True) -> Column:
    """Ids of each whole text as little-endian unsigned 32-bit numbers, in a binary column.

    With ``begin_end``, the model's begin and end ids enclose them.  Null and empty
    texts have no other ids.  Bytes that are no UTF-8 count as U+FFFD.
    """
    model, encoders = _model(spark, model_file), []

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(PieceEncoder(model.value))
        library = encoders[0].library
        before, after = [np.array([n] if begin_end else [], "<u4").tobytes() for n in (library.bos_id(), library.eos_id())]
        return pa.concat_arrays([encoders[0].encode(part, before, after) for part in slices(texts, 4 << 20)] or [pa.array([], pa.binary())])

    return ids.asNondeterministic()(text.cast("binary"))


def decode(spark: SparkSession, ids: Column, model_file: str) -> Column:
    """The text of ids as ``encode`` gives them, from the library; null gives null."""
    model, libraries = _model(spark, model_file), []

    @F.arrow_udf("string")
    def texts(packed: pa.Array) -> pa.Array:
        if not libraries:
            libraries.append(SentencePieceProcessor(model_proto=model.value))
        return pa.array([None if p is None else libraries[0].decode(np.frombuffer(p, "<u4").tolist())
                         for part in slices(packed, 4 << 20) for p in part.to_pylist()], pa.string())

    return texts.asNondeterministic()(ids)
