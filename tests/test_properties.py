"""Properties and brute-force checks for queries that have no simple SQL statement."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stocksight.operators import bronze as B
from stocksight.operators import reports as R
from stocksight.plans import warehouse as W
from stocksight.sources import raw as RW
from stocksight.sources.storage import new_work_dir
from stocksight.sources.tables import read_stock_raw
from stocksight.streaming import jobs as SJ

D = dt.date


def test_stockout_runs_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for store in ("A", "B"):
        for sku in (1, 2, 3):
            day = D(2024, 1, 1)
            for _ in range(60):
                day += dt.timedelta(days=rng.choice([1, 1, 2, 5]))
                closing = rng.choice([None, -3.0, 0.0, 0.0, 4.0, 10.0])
                rows.append((day, store, sku, closing))
    df = spark.createDataFrame(rows, "date date, store_name string, sku int, closing_balance double").withColumn(
        "sku", F.col("sku").cast("decimal(38,0)"))
    got = sorted((r.store_name, int(r.sku), r.start_date, r.end_date, r.rows, r.min_closing)
                 for r in R.stockout_runs(df).collect())
    expected = []
    for store in ("A", "B"):
        for sku in (1, 2, 3):
            series = sorted((d, c) for d, s, k, c in rows if s == store and k == sku)
            run = []
            for d, c in series + [(None, None)]:
                if c is not None and c <= 0:
                    run.append((d, c))
                elif run:
                    expected.append((store, sku, run[0][0], run[-1][0], len(run), min(x[1] for x in run)))
                    run = []
    assert got == sorted(expected)


def test_components_match_union_find(spark):
    edges = [(1, "Oat Milk"), (2, "Oat Milk"), (2, "'Oat' Milk 1L"), (3, "'Oat' Milk 1L"), (4, "Cone"),
             (5, "Cup"), (6, "Cup"), (6, "Bowl"), (7, "Bowl"), (8, None), (None, "Orphan"), (9, '"Cone"')]
    df = spark.createDataFrame(edges, "sku int, name string").withColumn("sku", F.col("sku").cast("decimal(38,0)"))
    got = {int(r.sku): (int(r.component_sku), r.component_skus, r.component_names)
           for r in R.product_identity_components(df).collect()}
    # Union-find over the same graph, names cleaned the same way.
    import re

    def clean(n):
        return re.sub(r"\s+", " ", re.sub("[\"']+", " ", n).strip(" "))

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    links = [(s, clean(n)) for s, n in edges if s is not None and n is not None]
    for s, n in links:
        parent[find(("s", s))] = find(("n", n))
    comps = {}
    for s, n in links:
        comps.setdefault(find(("s", s)), set()).update({("s", s), ("n", n)})
    expected = {}
    for members in comps.values():
        skus = sorted(v for k, v in members if k == "s")
        names = {v for k, v in members if k == "n"}
        for s in skus:
            expected[s] = (skus[0], len(skus), len(names))
    assert got == expected
    assert got[4] == got[9] == (4, 2, 1)


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    rows = [("A", D(2024, 1, d % 28 + 1), i) for d, i in enumerate(range(60))]
    rows += [("A", D(2024, 1, 3), i) for i in range(30)]
    rows += [("B", D(2024, 2, 1 + i % 28), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "store_name string, date date, sku int").withColumn(
        "sku", F.col("sku").cast("decimal(38,0)"))
    got = {r.store_name: (r.exact_rows, r.estimated_items) for r in R.approx_distinct_items(df).collect()}
    assert got["A"] == (90, 60)
    assert got["B"][0] == 5000 and abs(got["B"][1] - 5000) <= 0.05 * 5000


def test_approx_percentiles_are_near_rank_values(spark):
    rng = random.Random(3)
    values = [rng.uniform(-50, 200) for _ in range(2000)]
    df = spark.createDataFrame([(D(2024, 1, 1), "R", v) for v in values] + [(D(2024, 1, 1), None, 1.0)],
                               "date date, store_region string, cover_days double")
    rows = {r.store_region: r for r in R.approx_cover_percentiles(df).collect()}
    ordered = sorted(values)
    n = len(values)
    for q, col in ((0.5, "p50"), (0.9, "p90")):
        rank = ordered.index(getattr(rows["R"], col))
        assert abs(rank - q * n) <= 0.01 * n + 1
    assert rows[None].n == 1 and rows[None].p50 == 1.0


def _raw_sample(spark, sf001):
    return read_stock_raw(spark, sf001)


def test_partitioning_never_changes_bronze(spark, sf001):
    raw = _raw_sample(spark, sf001)
    one = B.latest_version(B.typed_extract(raw.repartition(1)))
    many = B.latest_version(B.typed_extract(raw.repartition(13, "SKU")))
    assert sorted(map(str, one.collect())) == sorted(map(str, many.collect()))


def test_incremental_equals_full_when_restatements_are_inside_the_lookback(spark, sf001):
    raw = _raw_sample(spark, sf001)
    newest = raw.agg(F.max("_load_dt")).first()[0]
    cutoff = newest - dt.timedelta(days=3)
    early = raw.filter(F.col("_load_dt").isNull() | (F.col("_load_dt") < F.lit(cutoff)))
    root = new_work_dir(spark, "test-incremental")
    W.build_bronze_full(spark, early, f"{root}/bronze")
    inc = W.build_bronze_incremental(spark, raw, f"{root}/bronze", f"{root}/staging")
    inc_rows = sorted(map(str, inc.collect()))
    inc = spark.createDataFrame(inc.collect(), inc.schema)
    again = W.build_bronze_incremental(spark, raw, f"{root}/bronze", f"{root}/staging")
    full = B.latest_version(B.typed_extract(raw))
    # Rerunning the same batch changes nothing.
    assert inc_rows == sorted(map(str, again.collect()))
    late = early.filter(F.col("_load_dt") < F.lit(newest - dt.timedelta(days=8)))
    touched = B.typed_extract(raw.filter(F.col("_load_dt") >= F.lit(cutoff))).select(*W.BRONZE_KEY)
    stale = B.typed_extract(late).select(*W.BRONZE_KEY).intersect(touched)
    # Keys without versions loaded before the lookback agree with a full build.
    safe_full = full.join(stale, B.null_safe_key_match(full, stale, W.BRONZE_KEY), "left_anti")
    safe_inc = inc.join(stale, B.null_safe_key_match(inc, stale, W.BRONZE_KEY), "left_anti")
    assert sorted(map(str, safe_full.collect())) == sorted(map(str, safe_inc.collect()))


def test_ingest_keeps_new_fields(spark):
    root = new_work_dir(spark, "test-ingest")
    a = spark.createDataFrame([("2024-01-01", "x")], "Date string, NAME string")
    b = spark.createDataFrame([("2024-01-02", "y", "new")], "Date string, NAME string, Extra_Field string")
    a.write.parquet(f"{root}/landing/business_date=2024-01-01")
    b.write.parquet(f"{root}/landing/flat")
    RW.ingest_raw(spark, f"{root}/landing", f"{root}/raw", dt.datetime(2024, 1, 3))
    RW.ingest_raw(spark, f"{root}/landing", f"{root}/raw", dt.datetime(2024, 1, 4))
    raw = spark.read.parquet(f"{root}/raw")
    assert raw.count() == 4
    extras = {r[0] for r in raw.select(F.try_variant_get("payload", "$.Extra_Field", "string")).collect()}
    assert extras == {None, "new"}
    loads = {(r.Date, r._load_dt) for r in RW.raw_fields(raw).collect()}
    assert loads == {("2024-01-01", D(2024, 1, 1)), ("2024-01-02", None)}


def test_stream_to_bronze_survives_restarts_and_equals_full_build(spark, sf001):
    raw = _raw_sample(spark, sf001)
    root = new_work_dir(spark, "test-stream")
    src, ck, bronze = f"{root}/source", f"{root}/ck", f"{root}/bronze"
    # Newest loads arrive first, oldest last, to show arrival order does not matter.
    months = [r[0] for r in raw.select(F.date_format("_ingested_at", "yyyyMM")).distinct().collect()]
    months.sort(reverse=True)
    half = len(months) // 2
    for wave in (months[:half], months[half:]):
        part = raw.filter(F.date_format("_ingested_at", "yyyyMM").isin(*wave))
        part.withColumn("_m", F.date_format("_ingested_at", "yyyyMM")).write.mode("append").partitionBy(
            "_m").parquet(src)
        SJ.stream_to_bronze(spark, src, bronze, ck, max_files_per_trigger=5).awaitTermination()
    SJ.stream_to_bronze(spark, src, bronze, ck).awaitTermination()
    got = W.read_bronze(spark, bronze)
    full = B.latest_version(B.typed_extract(raw))
    assert sorted(map(str, got.collect())) == sorted(map(str, full.collect()))


def test_a_long_chain_of_skus_is_one_product(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)  # neighbours on the chain get unrelated codes
    rows = [(f"S{order[k + j]:04}", f"name {k}") for k in range(999) for j in (0, 1)] + [("X", "alone"), (None, "name 1"), ("Y", None)]
    got = R.product_identity_components(spark.createDataFrame(rows, "sku string, name string")).collect()
    assert {(r.component_sku, r.component_skus) for r in got if r.sku != "X"} == {("S0000", 1000)}
    assert len(got) == 1001
