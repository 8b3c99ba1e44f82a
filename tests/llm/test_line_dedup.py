"""Repeated line windows against a search in plain Python."""

from __future__ import annotations

import random

from stocksight.llm.line_dedup import remove_repeated_lines


def expected(rows: list[tuple[int, str]]) -> dict[int, str]:
    seen: dict[tuple, tuple[int, int]] = {}
    out = {}
    for key, text in sorted(rows):
        lines, gone = text.split("\n"), set()
        full = [k for k, line in enumerate(lines) if line.strip()]
        for k in range(len(full) - 2):
            at = full[k : k + 3]
            window = tuple(lines[j].strip() for j in at)
            if window not in seen:
                seen[window] = (key, at[-1])
            else:
                owner, last = seen[window]
                gone.update(j for j in range(at[0], at[-1] + 1) if owner != key or j > last)
        out[key] = "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_equals_a_search_in_order(spark):
    rng = random.Random(2)
    lines = [f"line {k}" for k in range(5)] + ["", " "]
    rows = [(k, "\n".join(rng.choice(lines) if rng.random() < 0.7 else f"own {rng.random()}" for _ in range(rng.randint(1, 14)))) for k in range(80)]
    rows += [(100 + k, "a\nb\nc\nd\n" * 30) for k in range(40)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n_lines int").repartition(5)
    got = {r.doc_id: r.text for r in remove_repeated_lines(table).collect()}
    assert got == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a\nb\nc"), (3, "a\nb\nc"), (3, "a\nb\nc"), (3, "a\nb\nc\nd")]
    got = sorted((str(r.doc_id), r.text or "", r.n_lines, r.n_removed) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("1", "", 0, 0), ("2", "", 1, 0), ("3", "", 3, 3), ("3", "", 3, 3), ("3", "d", 4, 3), ("None", "a\nb\nc", 3, 0)]
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
