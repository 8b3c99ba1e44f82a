"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from stocksight.llm import filter_audit
from stocksight.llm.filter_audit import audit_filters, merged_sizes


def test_merge_counts_each_combination_of_lists():
    rng = random.Random(1)
    for _ in range(300):
        lists = [sorted(rng.sample(range(60), rng.choice([0, 1, 5, 40]))) for _ in range(rng.randint(1, 5))]
        want = Counter(sum(1 << k for k, ids in enumerate(lists) if x in ids) for x in {x for ids in lists for x in ids})
        assert +merged_sizes(lists) == want


def fails(rows: list[tuple], k: int) -> str:
    """The filters that a row fails, by their definitions."""
    key, _, text, *_ = rows[k]
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lower = [r for r in rows if (r[2] or "") == text and (r[0] is None and key is not None or None not in (r[0], key) and r[0] < key)]
    tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             "D": bool(re.search("[#$%&*|]", text)), "E": bool(lower)}
    return "".join(f for f, failed in tests.items() if failed)


def expected(rows: list[tuple]) -> set[tuple]:
    failed = [fails(rows, k) for k in range(len(rows))]
    out, shares = [], Counter()
    for part in {r[1] or "" for r in rows}:
        for order in permutations("ABCDE"):
            left = [k for k, r in enumerate(rows) if (r[1] or "") == part]
            gone = []
            for step, f in enumerate(order, 1):
                removed = [k for k in left if f in failed[k]]
                left = [k for k in left if f not in failed[k]]
                own = [k for k in [*removed, *gone, *left] if failed[k] == f]
                shares[part, f] += len(removed)
                out.append((f, part, "".join(order), step, len(left), len(removed), sum(f in failed[k] for k in gone), len(own),
                            sum(rows[k][3] is True for k in removed), sum(rows[k][4] is True for k in removed)))
                gone += removed
    return {(*row, shares[row[0], f]) for f, *row in out}


def test_equals_filters_in_turn(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE", 8)
    rng = random.Random(4)
    texts = [" ".join(rng.choices([*map(str, range(rng.choice([20, 400]))), "Ab", "é\t", "x"], k=rng.randint(40, 70))) + rng.choice(["", "", "#", " ABCDEFGH IJKLMNOP"]) for _ in range(30)]
    texts += [None, "", "", " \n", "日本 語", "A", "word " * 40_000]
    rows = [(k, rng.choice(["web", "news", "", None]), rng.choice(texts), rng.choice([True, False, None]), rng.random() < 0.3, "own") for k in range(150)]
    rows += [(k, "web", texts[k % 3], True, None, "own") for k in range(150, 260)]  # a large group of copies
    rows += [rows[3], rows[3], (3, "news", texts[0], *rows[3][3:]), (None, "web", texts[1], None, None, "own"), (None, "web", texts[1], None, None, "own")]
    table = spark.createDataFrame([(*r[:3], r[5]) for r in rows], "doc_id long, source string, text string, id string").repartition(4)
    labels = spark.createDataFrame([(r[0], *r[3:5]) for r in rows], "doc_id long, good boolean, toxic boolean")
    got = audit_filters(table, "source", labels=labels).collect()
    assert len(got) == 3 * 600
    assert {tuple(r) for r in got} == expected(rows)


def test_empty_table(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, source string, text string"), "source").count() == 0
