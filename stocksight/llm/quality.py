"""A quality classifier with learned vectors for words and parts of words.

Every word (what stands between blanks), every three bytes in a row and every
word that repeats the one before has a vector in a hashed table.  A text is the
mean of its vectors; a softmax layer turns it into chances of both labels.  The
vectors and the layer are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from stocksight.llm.texts import NOT_BLANK, add_columns, mixed, slices, words

#: Hashed vectors, their length, passes over the sample, texts in a step and step size.
BUCKETS, DIM, PASSES, BATCH, RATE = 1 << 16, 8, 12, 32, 1.0
REPEATED = BUCKETS


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place in the table of each feature, repeated ones as often as they occur."""
    _, _, hashes, rows = words(data, at, NOT_BLANK)
    again = rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])]
    wide = data.astype(np.uint32)
    grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16) if len(data) > 2 else np.zeros(0, np.uint32)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    whole = np.flatnonzero(row[: len(grams)] == row[len(row) - len(grams) :])
    # Words count as much as the bytes they are made of are many, so neither drowns the other; a repeated word counts eightfold.
    return np.concatenate([rows, row[whole], np.repeat(again, 8)]), np.concatenate([(hashes % BUCKETS).astype(np.int64), grams[whole].astype(np.int64), np.full(8 * len(again), REPEATED)])


@dataclass
class QualityModel:
    vectors: np.ndarray
    layer: np.ndarray  # DIM x 2
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """What each vector adds to label 1 over label 0: the mean and the layer are linear, so this is all that scoring needs."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0])


def fit_quality(texts: pa.Array, labels: pa.Array, seed: int = 1) -> QualityModel:
    """Learns from texts labelled 0 or 1; each label weighs the same."""
    rng = np.random.default_rng(seed)
    y = labels.to_numpy().astype(np.int64)
    model = QualityModel(rng.uniform(-1 / DIM, 1 / DIM, (BUCKETS + 1, DIM)), rng.normal(0, 0.5, (DIM, 2)), np.zeros(2))
    texts_of: list[tuple[np.ndarray, np.ndarray]] = []
    for lo, hi, data, at in slices(texts):
        rows, places = features(data, at)
        pairs, counts = np.unique(rows * (BUCKETS + 1) + places, return_counts=True)
        rows, places = np.divmod(pairs, BUCKETS + 1)
        cuts = np.searchsorted(rows, np.arange(hi - lo + 1))
        texts_of += [(places[a:b].astype(np.int32), (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)) for a, b in zip(cuts, cuts[1:])]
    if not len(y):
        return model
    for turn in range(PASSES):
        rate = RATE * (1 - turn / PASSES)
        order = rng.permutation(len(y))
        for some in (order[k : k + BATCH] for k in range(0, len(y), BATCH)):
            places = np.concatenate([texts_of[k][0] for k in some])
            shares = np.concatenate([texts_of[k][1] for k in some])[:, None]
            owner = np.repeat(np.arange(len(some)), [len(texts_of[k][0]) for k in some])
            used, at = np.unique(places, return_inverse=True)
            weights = np.zeros((len(some), len(used)), np.float32)
            weights[owner, at] = shares[:, 0]
            means = weights @ model.vectors[used]
            z = means @ model.layer + model.bias
            p = np.exp(z - z.max(1, keepdims=True))
            error = (p / p.sum(1, keepdims=True) - np.eye(2)[y[some]]) / len(some)
            back = error @ model.layer.T
            model.layer -= rate * means.T @ error
            model.bias -= rate * error.sum(0)
            model.vectors[used] -= rate * 200 * weights.T @ back
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds each whole text's chance of label 1; null and empty texts get that of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast((model.margins(), float(model.bias[1] - model.bias[0])))

    def work(batches: Iterator[pa.RecordBatch]):
        margins, bias = shared.value
        for batch in batches:
            for lo, hi, data, at in slices(batch.column(text)):
                rows, places = features(data, at)
                mean = np.bincount(rows, margins[places], hi - lo) / np.maximum(np.bincount(rows, minlength=hi - lo), 1)
                yield batch.slice(lo, hi - lo), [pa.array(1 / (1 + np.exp(-np.clip(mean + bias, -500, 500))))]

    return add_columns(docs, [StructField(to, DoubleType())], work)
