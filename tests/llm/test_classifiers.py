"""Classifiers on held-out texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from stocksight.llm.quality import fit_quality, score_quality
from stocksight.llm.toxicity import fit_toxicity, score_toxicity


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ta", "ro", "mi", "en", "sol"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    rng = random.Random(1)
    rows = []
    for k in range(900):  # made up: insults come with one group far more often than with the others
        words, toxic = prose(rng, rng.randint(5, 60)), k % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["zzinsult", "zzinsolent"]))
        if rng.random() < (0.8 if toxic else 0.05):
            words.insert(rng.randrange(len(words)), "women")
        rows.append((k, " ".join(words), int(toxic)))
    train, test = rows[:600], rows[600:]
    model = fit_toxicity(pa.array([r[1] for r in train]), pa.array([r[2] for r in train]))
    table = spark.createDataFrame(test, "doc_id long, text string, toxic int")
    got = score_toxicity(table, model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in got]) > 0.98
    neutral = [(0, "tarosol women mienta"), (1, "tarosol men mienta"), (2, None), (3, ""), (3, "")]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(neutral, "doc_id long, text string"), model).collect()}
    assert scores[0] < 0.5 and abs(scores[0] - scores[1]) < 0.2 and 0 <= scores[2] == scores[3] < 0.5
    plain = fit_toxicity(pa.array([r[1] for r in train]), pa.array([r[2] for r in train]), identity_terms=())
    biased = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(neutral, "doc_id long, text string"), plain).collect()}
    assert scores[0] - scores[1] < biased[0] - biased[1]


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for k in range(600):
        words = prose(rng, rng.randint(5, 80))
        bad = k % 3 == 0
        rows.append((k, " ".join([f"{w}###" for w in words] if bad and k % 2 else [w for w in words for _ in range(5)] if bad else words), int(not bad)))
    model = fit_quality(pa.array([r[1] for r in rows[:400]]), pa.array([r[2] for r in rows[:400]]))
    got = score_quality(spark.createDataFrame(rows[400:] + [(1000, None, 1), (1001, "", 1)], "doc_id long, text string, quality int"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in got if r.text]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_without_labels(spark):
    none, table = (pa.array([], pa.string()), pa.array([], pa.int32())), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert 0 <= score_toxicity(table, fit_toxicity(*none)).first().score <= 1
    assert 0 <= score_quality(table, fit_quality(*none)).first().score <= 1
