"""A toxicity classifier that does not lean on the mention of a group.

Features are words and the beginnings of words that a text holds.  Those that
depend on the label beyond chance enter a logistic model.  Each labelled text
that names a group is also taken with another group in its place, and the
squared change of its score is added to the loss, so that a neutral mention
neither raises nor lowers a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from stocksight.llm.texts import add_columns, beginnings, slices, words

#: Groups whose mention alone says nothing; any one may stand for another of its line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "locals", "foreigners"),
)
#: Bytes of the word beginnings that are features beside whole words.
BEGINNINGS = (4, 5, 6)
#: Most features in the model, and weights of the penalties on size and on changed scores.
MOST_FEATURES, RIDGE, SAME_SCORE = 2000, 1e-4, 1.0


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word and word beginning."""
    starts, ends, hashes, rows = words(data, at)
    parts = [(rows, hashes)]
    for size in BEGINNINGS:
        long = np.flatnonzero(ends - starts >= size)
        parts.append((rows[long], beginnings(data, starts[long], size)))
    return np.concatenate([r for r, _ in parts]), np.concatenate([h for _, h in parts])


@dataclass
class ToxicityModel:
    known: np.ndarray  # sorted hashes of the features
    weights: np.ndarray
    bias: float

    def present(self, rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
        """Which features each of n rows holds, as pairs (row, place in known)."""
        bits = np.zeros(1 << 20, bool)
        bits[self.known & np.uint64(0xFFFFF)] = True
        maybe = np.flatnonzero(bits[hashes & np.uint64(0xFFFFF)])
        place = np.minimum(np.searchsorted(self.known, hashes[maybe]), max(len(self.known) - 1, 0))
        hit = self.known[place] == hashes[maybe] if len(self.known) else np.zeros(0, bool)
        pairs = np.unique(rows[maybe][hit] * max(len(self.known), 1) + place[hit])
        return np.stack(np.divmod(pairs, max(len(self.known), 1)))

    def score(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        row, place = self.present(*features(data, at), len(at) - 1)
        return 1 / (1 + np.exp(-self.bias - np.bincount(row, self.weights[place], len(at) - 1)))


def swapped(text: str, terms: dict[str, str]) -> str | None:
    """The text with each group exchanged for the next of its kind, or None if it names none."""
    low = text.lower()
    if not any(t in low for t in terms):
        return None
    parts = low.split()
    other = [terms.get(p.strip(".,;:!?\"'()"), None) for p in parts]
    return " ".join(o or p for o, p in zip(other, parts)) if any(other) else None


def fit_toxicity(texts: pa.Array, labels: pa.Array, identity_terms=IDENTITY_TERMS, steps: int = 400) -> ToxicityModel:
    """Fits the model to texts labelled 0 or 1; without both labels every score is the share of label 1."""
    y = labels.to_numpy().astype(np.float64)
    share = (y.sum() + 0.5) / (len(y) + 1)
    found = []
    for lo, hi, data, at in slices(texts):
        rows, hashes = features(data, at)
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        once = np.ones(len(rows), bool)
        once[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        found.append((hashes[once], y[lo:hi][rows[once]] == 1))
    hashes = np.concatenate([h for h, _ in found]) if found else np.zeros(0, np.uint64)
    some, counts = np.unique(hashes[np.concatenate([t for _, t in found])] if found else hashes, return_counts=True)
    del found
    known, seen = np.unique(hashes, return_counts=True)
    hits = np.zeros(len(known))
    hits[np.searchsorted(known, some)] = counts
    # How far the label depends on a feature, against what chance gives among so many.
    strength = (hits - seen * share) ** 2 / (seen * share * (1 - share) * np.maximum(1 - seen / (len(y) + 1), 1e-9))
    kept = np.argsort(-strength, kind="stable")[:MOST_FEATURES]
    kept = np.sort(kept[strength[kept] > 2 * np.log(len(known) + 2)])
    model = ToxicityModel(known[kept], np.zeros(len(kept)), float(np.log(share / (1 - share))))
    if not len(kept):
        return model

    def matrix(texts: pa.Array) -> np.ndarray:
        out = np.zeros((len(texts), len(kept)), np.float32)
        for lo, hi, data, at in slices(texts):
            row, place = model.present(*features(data, at), hi - lo)
            out[lo + row, place] = 1
        return out

    next_of = {a: b for line in identity_terms for a, b in zip(line, (*line[1:], line[0]))}
    others = [(k, other) for k, t in enumerate(texts.to_pylist()) if (other := swapped(t or "", next_of))]
    x = matrix(texts)
    changed = matrix(pa.array([t for _, t in others], pa.string())) - x[[k for k, _ in others]]
    base = x[[k for k, _ in others]]
    w, b, speed = model.weights, model.bias, np.zeros(len(kept) + 1)
    rate = 4 / max(1.0, float(np.square(x).sum(1).mean()))
    chance = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for _ in range(steps):
        error = (chance(x @ w + b) - y) / len(y)
        slope, lift = error @ x + RIDGE * w, error.sum()
        if len(others):
            p, q = chance(base @ w + b), chance((base + changed) @ w + b)
            gap = 2 * SAME_SCORE * (q - p) / len(others)
            slope = slope + (gap * q * (1 - q)) @ (base + changed) - (gap * p * (1 - p)) @ base
            lift += (gap * (q * (1 - q) - p * (1 - p))).sum()
        speed = 0.9 * speed - rate * np.append(slope, lift)
        w, b = w + speed[:-1], b + speed[-1]
    return ToxicityModel(model.known, w, float(b))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Adds each whole text's score from 0 to 1; null, empty and wordless texts get that of a text without features."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lo, hi, data, at in slices(batch.column(text)):
                yield batch.slice(lo, hi - lo), [pa.array(shared.value.score(data, at))]

    return add_columns(docs, [StructField(to, DoubleType())], work)
