"""Quality scores by co-training a text-content and a page-metadata classifier.

Two classifiers look at different sides of a document: one at how its words are
written and follow each other, one at the page around them (source, language,
length, lines, share of letters).  Few documents have labels, so in each round
either classifier labels the unlabelled documents it is surest about, and the
other one learns from them.  Each is then calibrated on labelled documents that
it did not learn from, and the mean of both gives the score.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.columns import free_name
from fieldsales.llm.linear import Model, fit, hash_features, sigmoid
from fieldsales.session import materialize

# Letters by case (non-ASCII counts as lower case), digits as 0, white space and marks as they are.
_SHAPES = bytes(0x41 if 65 <= b <= 90 else 0x61 if 97 <= b <= 122 or b >= 128 else 0x30 if 48 <= b <= 57 else b for b in range(256))
VIEWS = ("content", "page")


def _share(part: float, whole: float, steps: int = 10) -> int:
    return round(steps * part / whole) if whole else -1


def _level(count: float) -> int:
    return round(2 * math.log2(count + 1))


class WordShapes(dict):
    """A word's kinds of characters without repeats: ``Aa`` for a capitalised word, ``a%`` for one before percent signs."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 200_000:
            self.clear()
        shape = self[word] = bytes(b for i, b in enumerate(word) if not i or b != word[i - 1])[:6]
        return shape


def content_features(text: bytes, shapes: WordShapes) -> list[str]:
    words = text.split()
    kinds = Counter(map(shapes.__getitem__, text.translate(_SHAPES).split()))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [f"again {_share(repeats, len(words))}", f"distinct {_share(len(set(words)), len(words))}",
            *(f"{kind!r} {_share(n, len(words))}" for kind, n in kinds.most_common(12))]


def page_features(text: bytes, page: dict[str, str | None]) -> list[str]:
    kinds = text.translate(_SHAPES)
    capitals, letters, spaces = kinds.count(b"A"), kinds.count(b"a"), len(kinds.split())
    marks = len(kinds) - capitals - letters - spaces - kinds.count(b"0")
    return [*(f"{name}={value}" for name, value in page.items()), f"length {_level(len(text))}",
            f"lines {_level(text.count(10))}", f"line {_level(len(text) / (text.count(10) + 1))}",
            f"capitals {_share(capitals, len(text), 20)}", f"marks {_share(marks, len(text), 20)}",
            f"word {round(2 * len(text) / (spaces + 1))}"]


@dataclass
class CoTrained:
    """A model and its calibration (factor, offset) for each view."""

    models: dict[str, Model]
    scales: dict[str, tuple[float, float]]


def _features(text: str, page: tuple[str, ...]) -> Column:
    kind = pa.struct([(v, pa.list_(pa.int64())) for v in VIEWS])
    shapes = WordShapes()

    @F.arrow_udf("struct<content: array<bigint>, page: array<bigint>>")
    def of(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        rows = []
        for text, *values in zip(texts, *columns):
            body = text.as_py() or b""
            views = (content_features(body, shapes), page_features(body, dict(zip(page, (v.as_py() for v in values)))))
            rows.append({v: np.array(hash_features(n.encode() for n in names), np.uint64).view(np.int64) for v, names in zip(VIEWS, views)})
        return pa.array(rows, kind)

    return of.asNondeterministic()(F.col(text).cast("binary"), *[F.col(c).cast("string") for c in page])


def _logits(model: Model, rows: list[np.ndarray]) -> np.ndarray:
    known = model.weights
    return np.array([model.bias + sum(known.get(h, 0.0) for h in r.tolist()) for r in rows])


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor and offset that make the logits likeliest, by Newton steps with a slight pull to (1, 0).

    A step that would make them less likely is shortened; far from the best values, full steps can run away.
    """
    x, scale = np.stack([logits, np.ones_like(logits)], 1), np.array([1.0, 0.0])
    loss = lambda s: np.logaddexp(0, (1 - 2 * labels) * (x @ s)).sum() + ((s - [1, 0]) ** 2).sum() / 2
    for _ in range(20):
        p = sigmoid(x @ scale)
        slope = x.T @ (p - labels) + (scale - [1, 0])
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
        while np.abs(step).max() > 1e-9 and loss(scale - step) > loss(scale):
            step /= 2
        scale -= step
    return float(scale[0]), float(scale[1])


def co_train(views: dict[str, list[np.ndarray]], labels: np.ndarray, rounds: int = 5, per_round: int = 400,
             sure: float = 0.95) -> CoTrained:
    """Train on rows whose labels are 0, 1, or -1 for none."""
    labelled = np.nonzero(labels >= 0)[0]
    checks, taught = labelled[::5], np.setdiff1d(labelled, labelled[::5])
    given = {v: {int(i): int(labels[i]) for i in taught} for v in VIEWS}
    learn = lambda v: fit([views[v][i] for i in given[v]], np.array(list(given[v].values())))
    models = {v: learn(v) for v in VIEWS}
    for _ in range(rounds):
        for teacher, learner in (VIEWS, VIEWS[::-1]):
            free = np.array([i for i in np.nonzero(labels < 0)[0] if int(i) not in given[learner]], int)
            if not len(free):
                continue
            p = sigmoid(_logits(models[teacher], [views[teacher][i] for i in free]))
            for value, belief in ((1, p), (0, 1 - p)):
                surest = np.argsort(-belief)[:per_round]
                given[learner].update({int(free[i]): value for i in surest if belief[i] >= sure})
        models = {v: learn(v) for v in VIEWS}
    scales = {v: _calibrate(_logits(models[v], [views[v][i] for i in checks]), labels[checks]) for v in VIEWS}
    return CoTrained(models, scales)


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          page: tuple[str, ...] = ("source", "lang"), sample_rows: int = 12_000) -> CoTrained:
    """Co-train on about ``sample_rows`` labelled and as many unlabelled documents, drawn by the hash of their id.

    Rows of ``labels`` (``doc_id``, ``label``) with a null are ignored.
    """
    wanted = labels.where(F.col(doc_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(doc_id).alias("labelled_id"), F.col(label).cast("int").alias("label"))
    n_labels, n_docs = wanted.count(), docs.count()
    draw = lambda c, n: F.pmod(F.xxhash64(c), F.lit(1_000_003)) < F.lit(1_000_003 * min(1.0, sample_rows / max(n, 1)))
    some = materialize(docs.select(F.col(doc_id).alias("id")).where(draw("id", n_docs)).distinct()
                       .join(wanted, F.col("id") == F.col("labelled_id"), "left_anti").withColumn("label", F.lit(-1))
                       .unionByName(wanted.where(draw("labelled_id", n_labels)).withColumnRenamed("labelled_id", "id")), "quality-sample")
    rows = (docs.join(some.withColumnsRenamed({"id": (key := free_name("sample_id", docs)), "label": (truth := free_name("truth", docs))}),
                      F.col(doc_id) == F.col(key))
            .select(F.col(truth).alias("label"), _features(text, page).alias("f")).toArrow())
    if not rows.num_rows:
        return CoTrained({v: Model() for v in VIEWS}, {v: (1.0, 0.0) for v in VIEWS})
    features = rows["f"].combine_chunks()
    views = {v: [np.asarray(x.values, np.int64).view(np.uint64) for x in features.field(v)] for v in VIEWS}
    return co_train(views, rows["label"].to_numpy())


def score(docs: DataFrame, model: CoTrained, text: str = "text", page: tuple[str, ...] = ("source", "lang"),
          into: str = "quality") -> DataFrame:
    """Add the double column ``into``: how likely the document is good, from 0 to 1.

    Null and empty texts are judged by their page alone and by having no words.
    A column already named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        {v: (model.models[v].bias, model.models[v].weights, *model.scales[v]) for v in VIEWS})

    @F.arrow_udf("double")
    def of(features: pa.Array) -> pa.Array:
        total = 0.0
        for view, (bias, weights, factor, offset) in shared.value.items():
            rows = [np.asarray(x.values, np.int64).view(np.uint64) for x in features.field(view)]
            total = total + factor * _logits(Model(bias, weights), rows) + offset
        return pa.array(sigmoid(total / len(shared.value)))

    name = free_name("features", docs)
    found = docs.withColumn(name, _features(text, page))
    return found.withColumn(into, of.asNondeterministic()(name)).drop(name)
