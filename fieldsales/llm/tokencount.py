"""Counting tokens with a tokenizer compiled to a finite-state transducer.

A byte-pair tokenizer would merge pairs again and again inside every word.  The
transducer reads each word once, byte by byte, and every transition carries the
change in the number of tokens.  A state is what of the bytes read so far can
still matter: the longest tail that may grow into a longer token, and which token
ends at each place of that tail.  States and transitions are compiled when a text
first needs them.

White space puts the transducer back into its start state.  A chunk of text
therefore maps any state it is entered in to a count and a state by three
parts: the head before its first white space, the count between, and the tail after
its last.  Two such maps compose to one, in any grouping, so long texts are
counted in chunks whose maps are combined pairwise.  One task counts a whole text.

Made for tokenizer files of byte-level pair encoding with a word-end mark.
"""

from __future__ import annotations

import json
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

# Latin, Cyrillic, kana, Chinese and Korean characters: all Unicode versions in use agree which of them are letters.
_SETTLED = regex.compile(r"[\x00-\u024F\u0400-\u0481\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]*").fullmatch


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Transducer:
    """Transitions from (state, byte) to (state, change in tokens), and to a last change where a word ends."""

    def __init__(self, merges: list, end: str):
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self._rank = {pair: n for n, pair in enumerate(pairs)}
        self._symbols, self._end = byte_symbols(), end
        self._tokens = {a + b for a, b in pairs}
        self._starts = {t.removesuffix(end)[:n] for t in self._tokens for n in range(1, len(t.removesuffix(end)) + 1)}
        self._adjacent: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state: its tail, and for each place from the tail's start on the token that ends there
        # and the tokens up to there, less those up to the tail's end.
        self._states, self._numbers = [], {}
        self.moves: list[dict[int, tuple[int, int]]] = []
        self.ends: list[dict[int, int]] = []
        self._number(("", ((None, 0),)))

    def _number(self, state) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self.moves.append({})
            self.ends.append({})
        return self._numbers[state]

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self._rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their bytes are tokenized together."""
        if (left, right) not in self._adjacent:
            ends = right.endswith(self._end)
            symbols = [*left, *right.removesuffix(self._end)]
            symbols[-1] += self._end if ends else ""
            self._adjacent[left, right] = self._merge(symbols) == [left, right]
        return self._adjacent[left, right]

    def _last_token(self, tail: str, places, end: str) -> tuple[str, int]:
        """The last token once the tail's last character is read, and the tokens up to it."""
        for start in range(len(tail)):
            token = tail[start:] + end
            before, count = places[start]
            if (start == len(tail) - 1 or token in self._tokens) and (before is None or self._may_follow(before, token)):
                return token, count + 1
        raise ValueError(f"no token ends {tail!r}")

    def move(self, state: int, byte: int) -> tuple[int, int]:
        tail, places = self._states[state]
        tail += self._symbols[byte]
        token, count = self._last_token(tail, places, "")
        places = [*places, (token, count)]
        keep = next(i for i in range(len(tail) + 1) if i == len(tail) or tail[i:] in self._starts)
        reached = self._number((tail[keep:], tuple((t, n - count) for t, n in places[keep:])))
        self.moves[state][byte] = reached, count
        return reached, count

    def finish(self, state: int, byte: int) -> int:
        tail, places = self._states[state]
        count = self.ends[state][byte] = self._last_token(tail + self._symbols[byte], places, self._end)[1]
        return count

    def count(self, word: bytes) -> int:
        """Tokens of one word that the tokenizer does not split any further before merging."""
        state, total, moves = 0, 0, self.moves
        for byte in word[:-1]:
            state, change = moves[state].get(byte) or self.move(state, byte)
            total += change
        change = self.ends[state].get(word[-1])
        return total + (self.finish(state, word[-1]) if change is None else change)


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``tail`` is None if the chunk holds no white space."""

    head: bytes
    count: int
    tail: bytes | None


class TokenCounter:
    """Counts the tokens of texts as the tokenizer of the given JSON definition does, special tokens inside texts included."""

    def __init__(self, definition: str, chunk_bytes: int = 1 << 16, most_words: int = 1_000_000, most_states: int = 300_000,
                 longest_kept: int = 100):
        model = json.loads(definition)
        splits = next(p for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(splits["pattern"]["Regex"]).findall
        self._split = Split(Regex(splits["pattern"]["Regex"]), splits["behavior"].lower(), splits["invert"]).pre_tokenize_str
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        self._normal = Tokenizer.from_str(definition).normalizer.normalize_str
        self._transducer = Transducer(model["model"]["merges"], model["model"]["end_of_word_suffix"])
        self._chunk, self._most_words, self._most_states = chunk_bytes, most_words, most_states
        self._longest_kept = longest_kept  # bytes of a word whose count is remembered
        self._words: dict[bytes, int] = {}

    def _word(self, word: bytes) -> int:
        known = self._words.get(word)
        if known is None:
            if len(self._transducer.moves) >= self._most_states:
                self._transducer.reset()
            known = self._count_word(word)
            if len(word) <= self._longest_kept:
                if len(self._words) >= self._most_words:
                    self._words.clear()
                self._words[word] = known
        return known

    def _count_word(self, word: bytes) -> int:
        if word.isalpha():  # ASCII letters only: one piece, which the tokenizer merely lower-cases
            return self._transducer.count(word.lower())
        parts = self._special.split(word.decode("utf-8", "replace"))
        return len(parts) - 1 + sum(self._transducer.count(piece.encode()) for part in parts if part for piece in self._cut(part))

    def _cut(self, text: str) -> list[str]:
        """The pieces that the tokenizer merges each on its own."""
        normal = text.lower() if text.isascii() else self._normal(text)
        if _SETTLED(normal):
            return self._pieces(normal)
        return [piece for piece, _ in self._split(normal)]  # slower, but knows the tokenizer's own letters

    def map_chunk(self, chunk: bytes) -> ChunkMap:
        words = chunk.split()
        if len(words) < 2 and not chunk[:1].isspace() and not chunk[-1:].isspace():
            return ChunkMap(chunk, 0, None)
        head = b"" if chunk[:1].isspace() else words.pop(0)
        tail = b"" if chunk[-1:].isspace() or not words else words.pop()
        return ChunkMap(head, sum(map(self._word, words)), tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._edge(a.tail + b.head) + b.count, b.tail)

    def _edge(self, word: bytes) -> int:
        return self._word(word) if word else 0

    def count(self, text: bytes | None) -> int:
        maps = [self.map_chunk(text[i:i + self._chunk]) for i in range(0, len(text or b""), self._chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return sum(self._edge(m.head) + m.count + self._edge(m.tail or b"") for m in maps)


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text without begin or end tokens.

    Null and empty texts have none, repeated rows get equal counts, and a very long
    text is counted to its end.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # one file of fixed size
    counters: list[TokenCounter] = []

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        if not counters:
            counters.append(TokenCounter(definition.value))
        return pa.array([counters[0].count(t.as_py()) for t in texts], pa.int64())

    return of.asNondeterministic()(text.cast("binary"))
