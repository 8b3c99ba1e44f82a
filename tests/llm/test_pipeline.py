"""The corpus pipeline on a small table whose rows say what should become of them."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice(["ta", "ro", "mi", "en", "sol", "ka"]) for _ in range(rng.randint(1, 5))) for _ in range(n))
    rows, toxic = [], {}
    for k in range(300):  # made up: every fifth text holds an insult
        rows.append((k, prose(60) + (" zzinsult" if k % 5 == 0 else "")))
        toxic[k] = int(k % 5 == 0)
    passage, item = "\n".join(prose(9) for _ in range(4)), prose(40)
    rows += [(1001, f"{passage}\n{prose(50)}"), (1002, f"{prose(50)}\n{passage}"), (1003, passage)]
    copied = prose(200)
    rows += [(1010, copied), (1011, copied + " more"), (1012, copied.upper()), (1010, copied)]
    rows += [(1020, prose(30) + " " + item[20:150]), (1030, None), (1031, "")]
    save = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save("documents", [(k, t, "en", "made up", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(k, 1, v) for k, v in toxic.items()], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, item)], "item_id long, text string")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(texts) == len(got)
    assert set(texts) == {k for k, v in toxic.items() if not v} | {1001, 1002, 1010, 1030, 1031}
    assert texts[1] == dict(rows)[1] and passage in texts[1001] and passage not in texts[1002]
    assert all(r.ids[-1] == 2 for r in got)


def test_columns_named_like_results_stay(spark, tmp_path):
    """Made up: a table that has columns of the names that the stages give to their results."""
    names = ["toxicity", "n_lines", "n_removed", "n_words", "hit_words", "hit_items", "score"]
    docs = spark.createDataFrame([(k, "some plain words here", 21, *(f"own {n}" for n in names)) for k in (1, 2)], "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for rows in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:2] + corpus_pipeline.STAGES[3:4]:
            kept = stage(spark, rows, str(tmp_path))
            assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(rows.collect())
