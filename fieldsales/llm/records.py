"""Token ids of documents in length-delimited binary record files, with an offset index.

A file is a sequence of records:

    length    8 bytes, little-endian: bytes of the body
    check     4 bytes: masked checksum of the length
    body      flags (1 byte), document id (8 bytes), token ids
    check     4 bytes: masked checksum of the body
    line feed

Token ids take two bytes each if flag 1 is set, else four.  Flag 2 marks a
document without an id.  The checksum is CRC-32, rotated and shifted by a
constant, so that checksums of data holding checksums stay meaningful.

Spark's text writer stores the records (hence the line feed), so files appear
only when their task has succeeded, on any file system Spark can write.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldsales.llm.storage import small_batches

_HEAD, _BODY, _CHECK = "<QI", "<Bq", "<I"
_SHORT, _NO_ID = 1, 2


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def pack_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its line feed, which the text writer adds."""
    short = not len(ids) or int(ids.max()) < 1 << 16
    body = (struct.pack(_BODY, _SHORT * short | _NO_ID * (doc_id is None), doc_id or 0) + ids.astype("<u2" if short else "<u4").tobytes())
    length = len(body).to_bytes(8, "little")
    return length + struct.pack(_CHECK, masked_checksum(length)) + body + struct.pack(_CHECK, masked_checksum(body))


def unpack_record(data: memoryview, start: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and the next record's offset; a damaged record raises ValueError."""
    length, check = struct.unpack_from(_HEAD, data, start)
    body_at = start + struct.calcsize(_HEAD)
    body = data[body_at:body_at + length]
    stop = body_at + length + struct.calcsize(_CHECK)
    if check != masked_checksum(data[start:start + 8]) or stop >= len(data) \
            or struct.unpack_from(_CHECK, data, body_at + length)[0] != masked_checksum(body):
        raise ValueError(f"damaged record at byte {start}")
    flags, doc_id = struct.unpack_from(_BODY, body)
    ids = np.frombuffer(body[struct.calcsize(_BODY):], "<u2" if flags & _SHORT else "<u4").astype("<u4")
    return None if flags & _NO_ID else doc_id, ids, stop + 1


class TextEncoder:
    """Token ids of texts from the tokenizers library, each distinct piece of a word merged once.

    For tokenizer files of byte-level pair encoding with a word-end mark, which
    split normalized text by a pattern that never takes in white space.  Words of
    Latin letters are lower-cased and split here, and the library merges the pieces
    not met before.  It takes all other words whole.
    """

    def __init__(self, definition: str, most_pieces: int = 200_000, slice_bytes: int = 4 << 20):
        model = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        splits = next(p for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._split = regex.compile(splits["pattern"]["Regex"]).findall
        end = model["model"]["end_of_word_suffix"]
        self._last = np.zeros(self._tokenizer.get_vocab_size(), bool)  # by id: whether the token ends a piece
        self._last[[n for token, n in model["model"]["vocab"].items() if token.endswith(end)]] = True
        self._pieces: dict[str, bytes] = {}
        self._most, self._slice = most_pieces, slice_bytes

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 1000):
            some = pieces[at:at + 1000]
            ids = self._ids(" ".join(some))
            stops = (np.flatnonzero(self._last[ids]) + 1).tolist()
            data, start = ids.tobytes(), 0
            for piece, stop in zip(some, stops, strict=True):
                self._pieces[piece] = data[4 * start:4 * stop]
                start = stop

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if len(self._pieces) > self._most:
            self._pieces.clear()
        # Below U+0300 (first byte CC) letters have one composed form and one lower case, whatever stands
        # beside them.  A word with "<" may hold a special token.
        split = [self._split(w.decode().lower()) if w and max(w) < 0xCC and b"<" not in w else None for w in words]
        self._learn(list({p for pieces in split if pieces for p in pieces}.difference(self._pieces)))
        known = self._pieces
        return [self._ids(w.decode("utf-8", "replace")).tobytes() if pieces is None else b"".join([known[p] for p in pieces])
                for w, pieces in zip(words, split)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text (strings or UTF-8 bytes); a null text has none."""
        texts = pc.fill_null(texts.cast(pa.binary()), b"")
        ends, start = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype="i8"), 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + self._slice, "right")))
            words = pc.ascii_split_whitespace(texts[start:stop].view(pa.string()))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary.view(pa.binary())
            encoded = [pa.array(self._encode_words(distinct[at:at + 20_000].to_pylist()), pa.large_binary())
                       for at in range(0, len(distinct), 20_000)]
            ids = pa.concat_arrays(encoded or [pa.array([], pa.large_binary())]).take(coded.indices)
            sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4
            bounds = np.concatenate([[0], np.cumsum(sizes, dtype="i8")])[words.offsets.to_numpy()]
            flat = np.frombuffer(ids.buffers()[2] or b"", "<u4", int(bounds[-1]))
            yield from (flat[a:b] for a, b in zip(bounds, bounds[1:]))
            start = stop


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One for all tasks of a Python worker, so that a task starts with the pieces that earlier ones met."""
    return TextEncoder(definition)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                  end_id: int | None = None, bytes_per_file: int = 64 << 20) -> None:
    """Tokenize whole texts and store them in ``folder``, in ascending id order over all files (null ids first).

    Files follow each other by part number; each takes about ``bytes_per_file`` of text.
    ``end_id`` is appended to every document.  Null and empty texts have no other
    token.  Repeated rows are stored again.
    """
    sc = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = sc.broadcast(f.read())  # one file of fixed size
    last = np.array([] if end_id is None else [end_id], "<u4")

    @F.arrow_udf("binary")
    def record(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        encoded = _encoder(definition.value).encode(texts)
        return pa.array([pack_record(d.as_py(), np.concatenate([ids, last])) for d, ids in zip(doc_ids, encoded)], pa.binary())

    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    with small_batches(docs.sparkSession):
        (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
         .repartitionByRange(total // bytes_per_file + 1, "doc_id").sortWithinPartitions("doc_id")
         .select(record.asNondeterministic()("doc_id", "text").cast("string").alias("value")).write.text(folder))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int | None, np.ndarray]]:
    """File, byte offset, document id and token ids of each record in batches of whole files."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            file, data, at = path.as_py(), memoryview(content.as_buffer()), 0
            while at < len(data):
                start = at
                doc_id, ids, at = unpack_record(data, start)
                yield file, start, doc_id, ids


def _record_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and check all records: file, byte_offset, doc_id, tokens (array of ids)."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = _scan(batches)
        while some := list(islice(records, 256)):
            files, offsets, doc_ids, tokens = zip(*some)
            yield pa.record_batch([pa.array(files), pa.array(offsets, pa.int64()), pa.array(doc_ids, pa.int64()),
                                   pa.array(tokens, pa.list_(pa.int64()))], ["file", "byte_offset", "doc_id", "tokens"])

    return _record_files(spark, folder).mapInArrow(parse, "file string, byte_offset long, doc_id long, tokens array<bigint>")


def index_records(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Read and check all records once and store their index: file, byte_offset, doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all records before.  ``ids_crc32`` is the CRC-32 of
    the ids as little-endian 32-bit numbers.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((file, at, doc_id, len(ids), zlib.crc32(ids.tobytes())) for file, at, doc_id, ids in _scan(batches))
        while some := list(islice(rows, 10_000)):
            files, *numbers = zip(*some)
            yield pa.record_batch([pa.array(files), *[pa.array(n, pa.int64()) for n in numbers]],
                                  ["file", "byte_offset", "doc_id", "n_tokens", "ids_crc32"])

    path = f"{index_folder}/records"
    with small_batches(spark):  # a row is a whole file
        (_record_files(spark, folder)
         .mapInArrow(describe, "file string, byte_offset long, doc_id long, n_tokens long, ids_crc32 long").write.parquet(path))
    records = spark.read.parquet(path)
    # A row a file.  Part numbers have five digits until they need more, so names alone do not sort.
    in_order = Window.orderBy(F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("long"), "file")
    files = (records.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", (F.sum("n").over(in_order) - F.col("n")).alias("before")))
    within = Window.partitionBy("file").orderBy("byte_offset")
    (records.withColumn("in_file", F.sum("n_tokens").over(within) - F.col("n_tokens")).join(files, "file")
     .select("file", "byte_offset", "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")
     .write.parquet(f"{index_folder}/index"))
    return spark.read.parquet(f"{index_folder}/index")


def read_at(index: DataFrame, folder: str) -> DataFrame:
    """The documents (doc_id, tokens) of any rows of the index, such as one shuffled part of an epoch, without parsing the rest."""
    spark = index.sparkSession

    @F.arrow_udf("array<struct<doc_id: bigint, tokens: array<bigint>>>")
    def pick(contents: pa.Array, offsets: pa.Array) -> pa.Array:
        found = [[dict(zip(("doc_id", "tokens"), unpack_record(memoryview(c.as_buffer()), o)[:2])) for o in at.as_py()]
                 for c, at in zip(contents, offsets)]
        return pa.array(found, pa.list_(pa.struct([("doc_id", pa.int64()), ("tokens", pa.list_(pa.int64()))])))

    wanted = index.groupBy("file").agg(F.collect_list("byte_offset").alias("offsets"))  # bounded by the size of a file
    files = _record_files(spark, folder)
    return (files.join(wanted, files["path"] == wanted["file"])
            .select(F.inline(pick.asNondeterministic()("content", "offsets"))))
