"""Repeated byte strings against a search of every window, and suffix arrays against sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stocksight.llm.substring_dedup import remove_repeated_bytes
from stocksight.llm.suffixes import suffix_array


@pytest.mark.parametrize("letters", [1, 2, 3, 250])
def test_suffix_array_equals_sorting(letters):
    rng = np.random.default_rng(letters)
    for n in [0, 1, 2, 3, 7, 40, 300] * 8:
        text = rng.integers(0, letters, n).astype(np.uint8)
        own = text.tobytes()
        assert suffix_array(text, n + 1).tolist() == sorted(range(n), key=lambda k: own[k:])


def expected(rows, length=50):
    first: dict[bytes, int] = {}
    data = [(k, (t or "").encode()) for k, t in rows]
    for key, own in data:
        for k in range(len(own) - length + 1):
            first[own[k : k + length]] = min(first.get(own[k : k + length], key), key)
    out = []
    for key, own in data:
        gone = bytearray(len(own))
        for k in range(len(own) - length + 1):
            if first[own[k : k + length]] < key:
                gone[k : k + length] = b"\x01" * length
        kept = bytes(c for c, g in zip(own, gone) if not g)
        out.append((key, len(own), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]), kept))
    return sorted(out)


def test_equals_a_search_of_every_window(spark):
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice(["ta ", "ro", "mi", "é", "sol ", "\n", "日", "x"]) for _ in range(n))
    shared = [prose(rng.randint(10, 80)) for _ in range(12)] + ["ab" * 60, "a" * 130]
    rows = [(rng.randrange(10**6), "".join(rng.choice([prose(rng.randint(0, 40)), rng.choice(shared)]) for _ in range(rng.randint(0, 8)))) for _ in range(250)]
    rows += [(10**6 + k, rows[5][1] + shared[0]) for k in range(30)]
    rows += [(-1, None), (-2, ""), (7, "z" * 49), (8, "z" * 49), (9, "z" * 50), (10, "z" * 50), (10, "z" * 50), (11, shared[3] * 900)]
    got = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected(rows)


def test_empty_and_null_keys(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = remove_repeated_bytes(spark.createDataFrame([(3, "q" * 60), (None, "q" * 60)], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("3", 60), ("None", 0)]
