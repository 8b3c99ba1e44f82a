"""Benchmark passages against a search of every window in plain Python."""

from __future__ import annotations

import random
import re

from stocksight.llm.decontaminate import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    words = split(text)
    hits, names = set(), set()
    for name, own in items:
        parts = split(own)
        size = min(window, len(parts))
        for k in range(len(parts) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == parts[k : k + size]:
                    hits.update(range(j, j + size))
                    names.add(str(name))
    return len(words), sorted(hits), sorted(names)


def test_equals_a_search_of_every_window(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "to", "été", "Ÿ1", "the", "ohne", "x9", "日本", "K"]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "  "]) for _ in range(n))
    items = [(k, prose(n)) for k, n in enumerate([12, 30, 10, 3, 1, 7, 5, 40])] + [(8, None), (9, " .,"), (10, "Zebra")]
    docs = [(k, prose(rng.randint(0, 60)) + (items[rng.randrange(8)][1] if k % 3 else "") + prose(5)) for k in range(120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "zebra-zebra"), (203, "zebra-zebra"), (None, items[1][1].upper() * 400)]
    table = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id long, text string, n_words string")
    got = find_benchmark_passages(table, spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == ["doc_id", "text", "n_words", "hit_words", "hit_items"]
    rows = got.collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row.n_words, row.hit_words, row.hit_items) == expected(row.text, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_benchmark_passages(docs, none).collect()[0].hit_words == []
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
