"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every
passage is encoded; gated attention learns which passages matter for the label, and
the attention-weighted mean of the encodings is scored. A document that is
mostly fine but holds a long stretch of debris can so be told from a clean one.

A passage is seen through its character classes alone (case, digits, kinds of
punctuation): the frequencies of neighbouring pairs of classes. This works for any
language with no word list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.text_arrays import text_slices

PASSAGE_BYTES = 512
SLICE_BYTES = 1 << 20

# The model is fitted on at most this many labelled documents, none longer than
# TRAIN_CHARS; every document is scored whole.
TRAIN_DOCS, TRAIN_CHARS = 4000, 100_000
STEPS, RATE, DECAY = 400, 0.02, 1e-4

_CLASSES = ["aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUYBCDFGHJKLMNPQRSTVWXZ", "0123456789", " ", "\n\r", ".", ",", "!", "?",
            "|", "$%&#*@^~", "\"'`", "()[]{}<>/\\", ":;-_=+"]
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members.encode())] = _number
KINDS = len(_CLASSES) + 1


def passage_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of every passage, and the number of passages of each text.

    An empty text is one passage without any characters.
    """
    for data, ends in text_slices(texts, SLICE_BYTES):
        starts = np.concatenate([[0], ends[:-1]])
        passages = np.maximum(1, -(-(ends - starts) // PASSAGE_BYTES))
        first = np.cumsum(passages) - passages
        doc = np.repeat(np.arange(len(ends)), ends - starts)
        passage = first[doc] + (np.arange(len(data)) - starts[doc]) // PASSAGE_BYTES
        kinds = _CLASS[data]
        pairs = kinds[:-1] * KINDS + kinds[1:]
        inside = passage[:-1] == passage[1:]
        counts = np.bincount(passage[:-1][inside] * KINDS ** 2 + pairs[inside], minlength=passages.sum() * KINDS ** 2)
        counts = counts.reshape(-1, KINDS ** 2).astype(np.float32)
        yield np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))), passages


class AttentionModel:
    """Gated attention over encoded passages, with a logistic score of their weighted mean."""

    def __init__(self, inputs: int = KINDS ** 2, width: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed)
        shapes = {"encode": (inputs, width), "shift": (width,), "tanh": (width, gates), "gate": (width, gates),
                  "attend": (gates,), "score": (width,), "bias": (1,)}
        self.weights = {name: draw.normal(0, (shape[0] ** -0.5) if name not in ("shift", "bias") else 0, shape)
                        for name, shape in shapes.items()}

    def _forward(self, features: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        w, first, doc = self.weights, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
        h = np.tanh(features @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        logit = (t * g) @ w["attend"]
        a = np.exp(logit - np.maximum.reduceat(logit, first)[doc])
        a /= np.add.reduceat(a, first)[doc]
        z = np.add.reduceat(a[:, None] * h, first)
        return {"first": first, "doc": doc, "h": h, "t": t, "g": g, "a": a, "z": z,
                "p": 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"], -50, 50)))}

    def predict(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The score of each document, given the features of all their passages."""
        return self._forward(features, sizes)["p"]

    def _gradients(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(features, sizes)
        error = (f["p"] - labels) / len(labels)
        dz = (error[:, None] * w["score"])[f["doc"]]
        pull = (f["h"] * dz).sum(axis=1)
        dlogit = f["a"] * (pull - np.add.reduceat(f["a"] * pull, f["first"])[f["doc"]])
        both = dlogit[:, None] * w["attend"]
        dt, dg = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": features.T @ dh, "shift": dh.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "attend": (f["t"] * f["g"]).T @ dlogit, "score": f["z"].T @ error, "bias": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Minimise the logistic loss over all documents with Adam."""
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, STEPS + 1):
            for name, slope in self._gradients(features, sizes, labels).items():
                slope = slope + DECAY * self.weights[name]
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope ** 2
                self.weights[name] -= (RATE * mean[name] / (1 - 0.9 ** step)
                                       / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8))
        return self


def train_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit a model on ``labels`` (``doc_id, quality`` of 0 or 1) and the texts of ``docs``.

    Other labels, and null ones, are left out. Without any label the model knows
    nothing and scores every text 0.5, so that a filter at 0.5 keeps them all.
    """
    chosen = (labels.where("quality in (0, 1) and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
              .limit(TRAIN_DOCS).select("doc_id", "quality"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for features, sizes in passage_features(batch["text"]):
                cuts = np.cumsum(sizes)[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sizes)), batch["quality"].slice(at, len(sizes)),
                     pa.array([part.astype("<f4").tobytes() for part in np.split(features, cuts)])],
                    ["doc_id", "quality", "features"])
                at += len(sizes)

    rows = (docs.where(F.coalesce(F.length("text"), F.lit(0)) <= TRAIN_CHARS).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")
            .select(F.col("doc_id").cast("long"), F.col("quality").cast("double"), "text")
            .mapInArrow(encode, "doc_id bigint, quality double, features binary").toPandas().sort_values(["doc_id", "features"]))
    model = AttentionModel()
    if rows.empty:
        model.weights["score"][:] = 0
        return model
    bags = [np.frombuffer(part, "<f4").reshape(-1, KINDS ** 2) for part in rows["features"]]
    return model.fit(np.concatenate(bags), np.array([len(bag) for bag in bags]), rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for its ``text``; higher is better.

    Null and empty texts get the score of an empty passage. A ``score`` column that
    exists already is replaced.
    """
    docs = docs.drop("score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.predict(*bags) for bags in passage_features(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores) if scores else [], pa.float64())], [*names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)
