"""The daily run, backfills and raw loads on small made-up tables, against full rebuilds and hand-worked results."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from stocksight.operators.gold import inventory_summary, latest_date
from stocksight.operators.bronze import latest_version, typed_extract
from stocksight.operators.conform import conformed_distinct
from stocksight.operators.silver import resolve
from stocksight.plans import refresh
from stocksight.schema import DIRECTORY_SCHEMA, MASTER_SCHEMAS, PAGES_SCHEMA, RAW_SCHEMA
from stocksight.sources.raw import load_folder, raw_fields, read_raw_table
from stocksight.sources.storage import new_work_dir
from stocksight.streaming.jobs import stream_raw_table

DAY, RUN = dt.timedelta(days=1), dt.date(2025, 3, 10)
STORES = {"S1": "North Mall", "S2": "South Mall"}


def record(item: int, sold: float, name: str | None = None) -> dict:
    return {"skuCode": str(item), "itemName": name or f"Item {item}", "closingBalance": 50 + item, "activities": [{"type": "Sales", "quantity": sold, "cost": 1}]}


def pages(spark, requests: list[tuple]):
    """One page each, from (run date, store code, day, records or None for a failed request)."""
    rows = []
    for k, (run, code, day, records) in enumerate(requests):
        values = {"page_id": k, "request_id": k, "run_date": run, "branch": code, "day": day, "page_no": 1, "status": 500 if records is None else 200,
                  "body": None if records is None else json.dumps({"data": records}), "fetched_at": dt.datetime(2025, 3, 10)}
        rows.append(tuple(values.get(f.name) for f in PAGES_SCHEMA.fields))
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def directory(spark):
    return spark.createDataFrame([(k, c, n) for k, (c, n) in enumerate(STORES.items())], DIRECTORY_SCHEMA)


@pytest.fixture(scope="module")
def tables(spark):
    """Raw rows of forty days up to the day before the run, some of them missing, and masters for one region."""
    rng, rows = random.Random(7), []
    for back in range(1, 41):
        day = RUN - DAY * back
        for code, name in STORES.items():
            for item in range(6):
                if rng.random() < 0.8:
                    values = {"Date": str(day), "Store_Name": name, "Store_Code": code, "SKU": str(item), "NAME": f"Item {item}", "Sales": str(rng.randint(0, 9)),
                              "Closing_Balance": "40", "_source_file": f"business_date={day}/a", "_load_dt": day, "_ingested_at": dt.datetime(2025, 3, 9)}
                    rows.append(tuple(values.get(f) for f in RAW_SCHEMA.fieldNames()))
    old = dict(zip(RAW_SCHEMA.fieldNames(), rows[0])) | {"Date": "2023-03-09"}
    rows.append(tuple(old[f] for f in RAW_SCHEMA.fieldNames()))
    masters = {n: spark.createDataFrame([], s) for n, s in MASTER_SCHEMAS.items()}
    masters["outlet_category"] = spark.createDataFrame([(n, "Metro Region") for n in STORES.values()], MASTER_SCHEMAS["outlet_category"])
    return spark.createDataFrame(rows, RAW_SCHEMA), masters


def rebuilt(spark, root, masters):
    conformed = conformed_distinct(resolve(latest_version(typed_extract(refresh.read_raw(spark, root))), masters))
    return inventory_summary(conformed, latest_date(conformed))


def versions(spark, root) -> dict:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(f"{root}/inventory_summary")
    out: dict = {}
    for r in files.select("path").collect():
        out.setdefault(r["path"].split("date=")[1].split("/")[0], set()).add(r["path"])
    return out


def test_daily_run_equals_a_rebuild_and_rewrites_changed_dates_only(spark, tables):
    raw, masters = tables
    root = new_work_dir(spark, "refresh")
    start = spark_rows(refresh.build_layers(spark, raw, masters, root))
    assert start == spark_rows(rebuilt(spark, root, masters))
    before = versions(spark, root)
    assert "2023-03-09" in before

    failed = pages(spark, [(RUN, "S1", RUN - DAY, [record(1, 5)]), (RUN, "S2", RUN - DAY, None)])
    assert spark_rows(refresh.daily_refresh(spark, failed, directory(spark), masters, root)) == start
    assert versions(spark, root) == before

    # A restated day, an item that changed its name, a new item, and a new day that ends the oldest date's two years.
    run = [(RUN, "S1", RUN - 3 * DAY, [record(1, 77), record(2, 3, "Item 2 new"), record(9, 1)]), (RUN, "S2", RUN - DAY, [record(4, 60)]), (RUN, "S1", RUN - DAY, [])]
    later = RUN + DAY
    for requests, date in ((run, RUN), ([(later, "S1", RUN, [record(1, 2)])], later)):
        got = spark_rows(refresh.daily_refresh(spark, pages(spark, requests), directory(spark), masters, root))
        want = spark_rows(rebuilt(spark, root, masters))
        assert got == want, diff(got[1], want[1])
        after = versions(spark, root)
        changed = {d for d in after if after[d] != before.get(d)}
        assert str(date - DAY) in changed and min(changed - {"2023-03-09"}) >= str(RUN - 3 * DAY)
        before = after
    again = spark_rows(refresh.daily_refresh(spark, pages(spark, requests), directory(spark), masters, root))
    assert again == got and versions(spark, root) == after


def test_an_interrupted_run_is_completed_by_the_next(spark, tables, monkeypatch):
    raw, masters = tables
    root = new_work_dir(spark, "refresh")
    refresh.build_layers(spark, raw, masters, root)
    requests = pages(spark, [(RUN, "S1", RUN - 2 * DAY, [record(1, 99)])])
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_update_layers", lambda *_: 1 / 0)  # stops once bronze is written
        with pytest.raises(ZeroDivisionError):
            refresh.daily_refresh(spark, requests, directory(spark), masters, root)
    got = spark_rows(refresh.daily_refresh(spark, requests, directory(spark), masters, root))
    assert got == spark_rows(rebuilt(spark, root, masters))
    assert any(99.0 in r for r in got[1])


def test_bulk_and_stream_fill_one_raw_table(spark):
    root = new_work_dir(spark, "raw-table")
    landing, table, checkpoint = (f"{root}/{n}" for n in ("landing", "raw", "checkpoint"))

    def arrive(day: str, *columns: str) -> None:
        row = spark.range(2).select(*[F.lit(f"{day} {c}").alias(c) for c in columns])
        row.coalesce(1).write.mode("append").parquet(f"{landing}/business_date={day}")

    arrive("2024-12-01", "NAME", "SKU")
    load_folder(spark, landing, table, "bulk")
    load_folder(spark, landing, table, "bulk")  # after a failure, say
    arrive("2025-03-01", "NAME", "Shelf_Note")
    stream_raw_table(spark, landing, table, checkpoint).awaitTermination()
    arrive("2025-03-02", "Shelf_Note")
    arrive("2025-03-01", "NAME")  # a second file of that date
    for _ in range(2):
        stream_raw_table(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = raw_fields(read_raw_table(spark, table), ("Shelf_Note",)).groupBy("_load_dt", "NAME", "SKU", "Shelf_Note").count()
    assert {(str(r[0]), *r[1:]) for r in got.collect()} == {
        ("2024-12-01", "2024-12-01 NAME", "2024-12-01 SKU", None, 2), ("2025-03-01", "2025-03-01 NAME", None, "2025-03-01 Shelf_Note", 2),
        ("2025-03-02", None, None, "2025-03-02 Shelf_Note", 2), ("2025-03-01", "2025-03-01 NAME", None, None, 2)}

