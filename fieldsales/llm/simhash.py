"""SimHash near-duplicate detection with anchor-point covering.

Every text gets a 64-bit fingerprint; texts are near copies if few bits differ.
The fingerprint is cut into so many blocks that two near copies differ by at
most one bit in one of them.  The anchors of a block are the words of a Hamming
code, a perfect covering code: every value lies within one bit (the covering
radius) of exactly one anchor.  A fingerprint is sent home to that anchor and
visits all anchors within two bits (radius plus threshold), about half as many
as a block has bits.  Near copies therefore always meet at an anchor, where their
full fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.llm.components import connected_components
from fieldsales.session import materialize

_SLICE = 1 << 16  # shingles counted at once, which bounds memory for very long texts


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, as a signed 64-bit number; no words: 0."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)), dtype=">u8")
    counts = sum(np.unpackbits(hashes[i:i + _SLICE].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
                 for i in range(0, len(hashes), _SLICE))
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of.asNondeterministic()(text.cast("binary"))


def _covering(bits: int) -> tuple[int, list[int], list[list[int]]]:
    """A Hamming code on the largest 2^r - 1 of ``bits``: its length, parity masks, and for each
    syndrome the changes that lead to all code words within two bits, the nearest first."""
    r = (bits + 1).bit_length() - 1
    length = (1 << r) - 1
    parity = [sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(r)]
    changes = [[0]] + [[1 << (s - 1)] + [1 << (i - 1) | 1 << ((i ^ s) - 1) for i in range(1, length + 1) if i < i ^ s]
                       for s in range(1, length + 1)]
    return length, parity, changes


def _apply_changes(value: Column, changes: Column, block: int) -> Column:
    return F.transform(changes, lambda c: F.struct(F.lit(block).alias("block"), value.bitwiseXOR(c).alias("anchor")))


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct fingerprints in column ``fp`` that differ in at most ``max_bits``."""
    blocks = max_bits // 2 + 1
    width = 64 // blocks
    length, parity, changes = _covering(width)
    anchors = []
    for n in range(blocks):
        value = F.shiftrightunsigned("fp", n * width).bitwiseAND(F.lit((1 << length) - 1))
        syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(mask))) % 2 * (1 << k) for k, mask in enumerate(parity)), F.lit(0))
        table = F.array(*[F.array(*[F.lit(c).cast("long") for c in row]) for row in changes])
        anchors.append(_apply_changes(value, F.element_at(table, (syndrome + 1).cast("int")), n))
    homes = prints.select(F.col("fp").alias("a"), F.explode(F.array(*[x[0] for x in anchors])).alias("at"))
    visits = prints.select(F.col("fp").alias("b"), F.explode(F.concat(*anchors)).alias("at"))
    homes, visits = homes.select("a", "at.*"), visits.select("b", "at.*")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # A fingerprint makes dozens of rows here, far more than its stored size suggests, so neither side may be broadcast.
    return (homes.hint("merge").join(visits, ["block", "anchor"]).where((F.col("a") < F.col("b")) & (differ <= max_bits))
            .select("a", "b"))


def group_near_copies(rows: DataFrame, doc_id: str = "doc_id", max_bits: int = 3) -> DataFrame:
    """From rows (``doc_id``, fp) to one row per fingerprint: fp, and the smallest id that its links reach.

    Null ids count only where a whole group has no other.
    """
    ids = rows.groupBy("fp").agg(F.min(doc_id).alias("first_id"))
    roots = connected_components(near_links(rows.select("fp").distinct(), max_bits))
    rooted = materialize(ids.join(roots, F.col("fp") == F.col("node"), "left")
                         .select("fp", "first_id", F.coalesce("root", "fp").alias("root")), "simhash-groups")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fp", "component_id", "root")


def near_copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """One row (doc_id, fp, component_id) per document; near copies share a component, named by its smallest id.

    Null, empty and blank texts share fingerprint zero, which links like any
    other.  A text shorter than a shingle is one shingle.  Repeated rows stay,
    with equal results.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("fp")), "simhash")
    groups = group_near_copies(prints, "doc_id", max_bits)
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """Keep one row of every group of near copies: the one with the smallest id (null ids last)."""
    fp, key = free_name("fp", docs), free_name("same_row", docs)
    marked = materialize(docs.withColumn(fp, fingerprints(F.col(text), shingle)), "simhash-docs")
    prints = marked.select(F.col(doc_id).alias("doc_id"), F.col(fp).alias("fp"))
    groups = group_near_copies(prints, "doc_id", max_bits)
    # The row to keep is named by fingerprint and id; rows equal in both are one document.
    # As fields of one struct, null ids are equal too.
    keep = (prints.join(groups, "fp").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("fp", "doc_id")).alias("keep")).select("keep"))
    chosen = marked.withColumn(key, F.struct(F.col(fp).alias("fp"), F.col(doc_id).alias("doc_id")))
    return (chosen.join(keep, F.col(key) == F.col("keep"), "left_semi").dropDuplicates([key]).drop(fp, key))
