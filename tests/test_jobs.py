"""Jobs that write: interrupted swaps, backfills, gates by date and page bodies.  All rows are made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stocksight.operators.extract import paged_scan, request_window
from stocksight.schema import PAGES_SCHEMA
from stocksight.sources import storage
from stocksight.sources.storage import finish_swap, new_work_dir, read_parquet_or_none, swap_partitions


def test_an_interrupted_swap_is_completed(spark, monkeypatch):
    root = new_work_dir(spark, "swap")
    table, staging = f"{root}/table", f"{root}/staging"
    spark.sql("select 1 as v, 'a' as part union all select 2, 'b'").write.partitionBy("part").parquet(table)
    with monkeypatch.context() as patch:
        patch.setattr(storage, "_write_staged", lambda *_: None)  # stops between staging and swap
        swap_partitions(spark.sql("select 3 as v, 'a' as part"), table, "part", staging)
    finish_swap(spark, table, "part", staging)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == [(2, "b"), (3, "a")]
    spark.sql("select 4 as v, 'a' as part").write.mode("append").partitionBy("part").parquet(table)
    finish_swap(spark, table, "part", staging)  # nothing is pending now
    assert spark.read.parquet(table).count() == 3


def test_only_a_missing_path_is_a_missing_table(spark):
    root = new_work_dir(spark, "tables")
    assert read_parquet_or_none(spark, f"{root}/none") is None
    spark.range(3).select(F.col("id").cast("string")).write.text(f"{root}/text")
    with pytest.raises(Exception):
        read_parquet_or_none(spark, f"{root}/text").count()


def _pages(spark, rows):
    """Rows of (request_id, day, status, body), one page each, of the run of 10 March."""
    fields = {f.name: None for f in PAGES_SCHEMA.fields}
    made = [fields | {"request_id": i, "run_date": dt.date(2025, 3, 10), "branch": "S1", "day": day, "page_no": 1, "status": status, "body": body}
            for i, day, status, body in rows]
    return spark.createDataFrame([tuple(m[f] for f in fields) for m in made], PAGES_SCHEMA)


def test_a_page_is_one_json_object(spark):
    bodies = {'{"data":[]}': True, ' {"data":[]}\n': True, '{"data":[]} junk': False, '{"data":[]}{}': False, '{"data":[]},{}': False,
              '{"data":[]}] junk': False, "[]": False, "": False, None: False, '{"data":': False}
    rows = [(k, dt.date(2025, 3, 1), 200, body) for k, body in enumerate(bodies)]
    got = {r["body"]: r["ok"] for r in paged_scan(_pages(spark, rows)).collect()}
    assert got == bodies


def test_today_is_that_of_the_zone():
    ahead, behind = (request_window(days_back=1, zone=z)[1] for z in ("Pacific/Kiritimati", "Pacific/Niue"))
    assert ahead - behind >= dt.timedelta(days=1)
