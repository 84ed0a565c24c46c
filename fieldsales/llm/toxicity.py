"""Toxicity scores from a counterfactually regularised classifier.

The classifier is a logistic regression on the words of a text and their
beginnings.  A labelled text that mentions a group of people is also rewritten
to mention another group instead, and training penalises any change of its
score.  Words only ever add to a score: no amount of harmless text excuses an
insult.  The model so learns insults, not who is spoken of, and neutral mentions
of a group are not held against a text.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.llm.contamination import split_words
from fieldsales.llm.linear import Model, WordScores, find_places, fit_places, hash_features, sigmoid
from fieldsales.session import materialize

# Terms for groups of people; a term may be swapped for any other of its line.
IDENTITY_TERMS = (
    ("women", "men", "transgender"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "straight"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("african", "european", "american", "arab", "chinese", "indian", "mexican"),
    ("immigrants", "refugees", "natives"),
    ("disabled", "blind", "deaf"),
    ("old", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)

_SET_NAMES = ("features", "lost", "gained")
_SETS = f"struct<{', '.join(f'{k}: array<bigint>' for k in _SET_NAMES)}>"

_BEGINNINGS = (4, 5, 6, 7, 8)  # bytes


def word_features(word: bytes) -> list[bytes]:
    return [word, *(b"<" + word[:n] for n in _BEGINNINGS if len(word) >= n)]


def _swaps(terms: Iterable[tuple[str, ...]]) -> dict[bytes, bytes]:
    """Each term's successor within its line."""
    return {a.encode(): b.encode() for line in terms for a, b in zip(line, line[1:] + line[:1])}


def _features_of(swaps: dict[bytes, bytes]):
    """Feature hashes of a text, and those it loses and gains when its identity terms are swapped."""
    @F.arrow_udf(_SETS)
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = set(split_words(text.as_py()))
            other = {swaps.get(w, w) for w in words}
            sets = [{h for w in ws for h in hash_features(word_features(w))} for ws in (words, other - words, words - other)]
            rows.append({"features": _signed(sets[0]), "lost": _signed(sets[2]), "gained": _signed(sets[1])})
        return pa.array(rows, pa.struct([(k, pa.list_(pa.int64())) for k in _SET_NAMES]))

    return of.asNondeterministic()


def _common_features(sample: DataFrame, min_rows: int) -> np.ndarray:
    """Sorted features of at least ``min_rows`` sample rows."""
    common = (sample.select(F.explode("f.features").alias("feature")).groupBy("feature").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_rows).select("feature").toArrow()["feature"].to_numpy())
    return np.sort(common.view(np.uint64))


def _places_in(names: Broadcast):
    """Feature hashes as places in ``names``, which take half the room on their way to the driver."""
    @F.arrow_udf(_SETS.replace("bigint", "int"))
    def places(found: pa.Array) -> pa.Array:
        of = lambda hashes: pa.array([find_places(names.value, x.values.to_numpy().view(np.uint64)) for x in hashes], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([of(found.field(k)) for k in _SET_NAMES], _SET_NAMES)

    return places.asNondeterministic()


def _signed(hashes: set[int]) -> np.ndarray:
    return np.sort(np.fromiter(hashes, np.uint64, len(hashes))).view(np.int64)


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_rows: int = 4000, keep_equal: float = 1.0, min_rows: int = 4,
          terms: Iterable[tuple[str, ...]] = IDENTITY_TERMS) -> Model:
    """Fit the classifier to about ``sample_rows`` texts of each label, drawn by the hash of their id.

    Features in fewer than ``min_rows`` of them are not learned.  Rows of ``labels``
    (``doc_id``, ``label``) with a null are ignored.
    """
    labels = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(doc_id, F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(doc_id), F.lit(1_000_003)) / 1_000_003
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col("label") == value, min(1.0, sample_rows / n)).otherwise(share)
    chosen = materialize(labels.where(draw < share), "labelled")
    sample = materialize(docs.select(doc_id, F.col(text).cast("binary").alias("body")).join(chosen, doc_id)
                         .select("label", _features_of(_swaps(terms))("body").alias("f")), "toxicity-sample")
    names = _common_features(sample, min_rows)
    rows = sample.select("label", _places_in(docs.sparkSession.sparkContext.broadcast(names))("f").alias("f")).toArrow()
    features, lost, gained = ([x.values.to_numpy() for part in rows["f"].chunks for x in part.field(k)] for k in _SET_NAMES)
    changes = [c for c in zip(lost, gained) if len(c[0]) or len(c[1])]
    return fit_places(names, features, rows["label"].to_numpy(), changes, keep_equal, only_adds=True)


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the double column ``into``, from 0 to 1, judged on the whole text and nothing else.

    Null, empty and wordless texts get the score of a text without evidence.
    A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))
    known: dict[str, WordScores] = {}

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        if "words" not in known:
            known["words"] = WordScores(Model(*shared.value), word_features)
        words, bias = known["words"], shared.value[0]
        return pa.array(sigmoid(np.array([bias + sum(map(words.__getitem__, set(split_words(t.as_py())))) for t in texts])))

    name = free_name("scored", docs)
    return docs.withColumn(name, of.asNondeterministic()(F.col(text).cast("binary"))).withColumn(into, F.col(name)).drop(name)


def drop_toxic(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Documents that score below the threshold."""
    name = free_name("toxicity", docs)
    return score(docs, model, text, name).where(F.col(name) < threshold).drop(name)
