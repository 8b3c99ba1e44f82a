"""Raw compaction and removal of withdrawn items, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from stocksight.plans import upkeep
from stocksight.plans.warehouse import build_bronze_full, build_bronze_incremental
from stocksight.schema import MEASURE_COLUMNS, RAW_SCHEMA
from stocksight.sources.storage import new_work_dir
from test_refresh import DAY, RUN, directory, pages, record

LOADED = dt.datetime(2025, 3, 9)


def raw_rows(spark, rows: list[dict]):
    """Raw rows with the given fields and zeros for measures, as the extract lands them."""
    usual = {c: "0.0" for c in MEASURE_COLUMNS} | {"_source_file": "a", "_load_dt": RUN - DAY, "_ingested_at": LOADED}
    return spark.createDataFrame([tuple((usual | r).get(f) for f in RAW_SCHEMA.fieldNames()) for r in rows], RAW_SCHEMA)


def test_first_and_last_load_of_each_record_stay(spark, monkeypatch):
    root = new_work_dir(spark, "compact")
    day = {"Date": "2025-03-01", "Store_Name": "North Mall", "SKU": "12"}
    loads = [day | {"_ingested_at": LOADED + k * DAY} for k in (0, 1, 1, 2)] + [day | {"SKU": "12.0"}, day | {"_load_dt": None}, day | {"_load_dt": None}]
    raw_rows(spark, loads).write.partitionBy("_load_dt").parquet(f"{root}/raw")
    with monkeypatch.context() as patch:
        patch.setattr(upkeep, "first_and_last_loads", lambda raw: raw.where("SKU = '12.0'"))  # loses records
        with pytest.raises(ValueError):
            upkeep.compact_raw(spark, f"{root}/raw", f"{root}/staging")
    assert spark.read.parquet(f"{root}/raw").count() == len(loads)
    for _ in range(2):
        got = upkeep.compact_raw(spark, f"{root}/raw", f"{root}/staging")
        assert sorted((r["SKU"], str(r["_load_dt"]), r["_ingested_at"]) for r in got.collect()) == [
            ("12", "2025-03-09", LOADED), ("12", "2025-03-09", LOADED + 2 * DAY), ("12", "None", LOADED), ("12.0", "2025-03-09", LOADED)]


def test_items_missing_from_a_full_answer_are_withdrawn(spark):
    root = new_work_dir(spark, "sync")
    stored = [("S1", "North Mall", 1, "1"), ("S1", "North Mall", 1, "2"), ("S1", "North Mall", 2, "1"), ("S2", "South Mall", 1, "1"), ("S3", "West Mall", 1, "1"), ("S1", "North Mall", 9, "1")]
    raw = raw_rows(spark, [{"Date": str(RUN - back * DAY), "Store_Code": c, "Store_Name": n, "SKU": sku, "NAME": "old"} for c, n, back, sku in stored])
    build_bronze_full(spark, raw, f"{root}/bronze")
    before = spark_rows(spark.read.parquet(f"{root}/bronze"))

    def rows(df):
        return sorted((str(r["date"]), r["store_code"], int(r["sku"]), r["name"]) for r in df.collect())

    aborted = pages(spark, [(RUN, "S1", RUN - DAY, []), (RUN, "S2", RUN - DAY, None)])
    upkeep.sync_deletions(spark, aborted, directory(spark), root)
    assert spark_rows(spark.read.parquet(f"{root}/bronze")) == before

    # S1 reports one item of two, and none two days back; S2 fails; nobody asks for S3 or the ninth day back.
    run = pages(spark, [(RUN, "S1", RUN - DAY, [record(1, 5), record(7, 5)]), (RUN, "S1", RUN - 2 * DAY, []), (RUN, "S2", RUN - DAY, None)])
    left = [("2025-03-01", "S1", 1, "old"), ("2025-03-09", "S1", 1, "Item 1"), ("2025-03-09", "S1", 7, "Item 7"), ("2025-03-09", "S2", 1, "old"), ("2025-03-09", "S3", 1, "old")]
    assert rows(upkeep.sync_deletions(spark, run, directory(spark), root, max_failure_percent=50)) == left
    files = set(spark.read.parquet(f"{root}/bronze").inputFiles())
    assert rows(upkeep.sync_deletions(spark, run, directory(spark), root, max_failure_percent=50)) == left
    assert set(spark.read.parquet(f"{root}/bronze").inputFiles()) == files

    withdrawn = spark.read.parquet(f"{root}/withdrawn")
    later = raw.where("SKU = '2'").withColumn("_ingested_at", F.lit("2025-03-11").cast("timestamp_ntz"))
    after = build_bronze_incremental(spark, raw, f"{root}/bronze", f"{root}/staging/load", withdrawn=withdrawn)
    assert {r[:3] for r in rows(after)} == {r[:3] for r in left}
    after = build_bronze_incremental(spark, raw.unionByName(later), f"{root}/bronze", f"{root}/staging/load", withdrawn=withdrawn)
    assert ("2025-03-09", "S1", 2) in {r[:3] for r in rows(after)}  # reported again since
