"""Near copies against all pairs, on texts that the test makes up."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from stocksight.llm import near_dedup as N
from stocksight.llm.texts import slices, words


def expected(rows, similar) -> dict[int, int]:
    group = {k: k for k, _ in rows}

    def top(k):
        return k if group[k] == k else top(group[k])

    for (a, x), (b, y) in combinations(rows, 2):
        if similar(x, y):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {k: top(k) for k in group}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6)))
    rows, key = [], 0
    for size in [1] * 40 + [2] * 15 + [3] * 6 + [60]:
        base = [word() for _ in range(rng.randint(120, 300))]
        for n in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2]) if n else 0):
                text[rng.randrange(len(text))] = word()
            rows.append((key, " ".join(text) + rng.choice(["", ".", "\n"])))
            key += 1
    rows += [(key, "a b"), (key + 1, "A, b!"), (key + 2, "a c")]

    def plain(x, y):
        parts = [re.findall(r"\w+", t.lower()) for t in (x, y)]
        a, b = ({tuple(p[k : k + 5]) for k in range(max(1, len(p) - 4))} for p in parts)
        return len(a & b) / len(a | b) >= 0.8

    rng.shuffle(rows)
    odd = [(10_000, None), (10_001, ""), (10_002, ""), (10_003, "...")]
    got = {r.doc_id: r.group_id for r in N.group_near_copies(spark.createDataFrame(rows + odd, "doc_id long, text string").repartition(4)).collect()}
    truth = expected(sorted(rows), plain)
    assert {k: got[k] for k, _ in odd} == {k: k for k, _ in odd}
    assert np.mean([got[k] == truth[k] for k in truth]) > 0.99


def test_draws_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(3)
    texts = []
    for share in np.linspace(0, 0.2, 400):
        base = [f"w{k}" for k in rng.integers(0, 10**6, 200)]
        texts += [" ".join(base), " ".join(w if rng.random() > share else "other" for w in base)]
    (_, n, data, at), = slices(pa.array(texts), 1 << 30)
    known = np.unique(words(data, at)[2])
    row, own, weight = N.shingles(data, at, (known, rng.uniform(1, 9, len(known) + 1).astype(np.float32)))
    signs = N.draws(row, own, weight, n)
    side = lambda k: (row[row % 2 == k] // 2, own[row % 2 == k], weight[row % 2 == k])
    exact = N.similarity(side(0), side(1), n // 2)
    assert abs(((signs[::2] == signs[1::2]).mean(1) - exact).mean()) < 0.02


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "one two three"), (1, "one two three"), (None, "One two, three"), (2, "four")]
    got = sorted((str(r.doc_id), str(r.group_id), r.copies) for r in N.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("1", "None", 3), ("1", "None", 3), ("2", "2", 1), ("None", "None", 3)]
    assert N.group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_that_resemble_only_their_original_are_one_group(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(7))
    base = [word() for _ in range(500)]
    rows = [(0, " ".join(base))]
    for key in range(1, 1001):
        text = list(base)
        for at in rng.sample(range(500), 8):
            text[at] = rng.choice(base)
        rows.append((key, " ".join(text)))
    got = [r.group_id for r in N.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()]
    assert set(got) == {0}


def test_weights_do_not_depend_on_the_number_of_different_words(spark):
    texts = [" ".join(f"w{k}" for k in range(first, first + 1000)) for first in range(0, 200_000, 1000)]
    idf = N.word_weights(spark.createDataFrame([(t,) for t in [*texts, texts[0]]], "text string").repartition(3))
    (_, _, data, at), = slices(pa.array(texts), 1 << 30)
    row, _, weight = N.shingles(data, at, idf)
    assert np.allclose(weight, np.log1p(201 / np.where(row == 0, 3, 2)), rtol=1e-4)
