"""Spelling groups against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from stocksight.llm import spelling_variants
from stocksight.llm.spelling_variants import count_words, group_spellings


def changed(word: str) -> set[str]:
    """All words of these letters that one change makes of a word."""
    letters = "abcdeiéÿx×"
    parts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + c + b for a, b in parts for c in letters} | {a + b[1:] for a, b in parts if b} | {a + c + b[1:] for a, b in parts if b for c in letters}


def expected(counts: dict[str, int], times: int = 5) -> dict[str, tuple]:
    near = {w: [v for v in changed(w) if v in counts and v != w] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= times * counts[w] else None for w, v in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (counts[w], len(near[w]), form[w], counts[form[w]] if form[w] else None, root(w)) for w in counts}


def made_up_words() -> dict[str, int]:
    rng = random.Random(11)
    words = {"".join(rng.choices("abcdeiéÿx×", k=rng.randint(6, 9))) for _ in range(60)}
    for _ in range(900):  # slips of slips, so that forms make chains
        words.add(rng.choice(sorted(changed(rng.choice(sorted(words))))))
    long = "abcde" * 14
    words |= {long, long + "x", long[:60] + "x" + long[61:], "x" + long, "a" * 50, "a" * 51, "a" * 49 + "b"}
    return {w: 5 * 3 ** rng.randint(0, 9) for w in words if len(w) >= 6}


@pytest.mark.parametrize("branch_words", [2, 60, 100_000])
def test_equals_a_comparison_of_all_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", branch_words)
    counts = made_up_words()
    table = spark.createDataFrame(list(counts.items()), "word string, n int").repartition(3)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_spellings(table).collect()}
    assert got == expected(counts)


def test_counts_whole_runs_of_latin_letters(spark):
    texts = ["Straße STRASSE straßen1straßen", "ÉCOLES écoles École2 écoles", "日本abcdefg abcdefg_ABCDEFG", None, "", "short words", "letter " * 50_000, "abcdefg"]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 6)
    got = {r.word: r.n for r in count_words(rows, least_count=1).collect()}
    assert got == want and got["letter"] == 50_000 and got["abcdefg"] == 4
    assert {r.word for r in count_words(rows, least_count=4).collect()} == {"letter", "abcdefg"}


def test_tables_without_words(spark):
    none = spark.createDataFrame([], "text string")
    assert group_spellings(count_words(none)).count() == 0
    assert group_spellings(spark.createDataFrame([(None, 7)], "word string, n long")).count() == 0
