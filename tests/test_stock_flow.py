"""Hand-worked cases of the stock reports, the dimension check and the extract's counts, on rows made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stocksight.operators import extract as X
from stocksight.operators.bronze import lost_values
from stocksight.operators.forecast import forecast_error, forecast_sales
from stocksight.schema import MASTER_SCHEMAS, PAGES_SCHEMA, RAW_SCHEMA
from stocksight.sources.storage import new_work_dir
from stocksight.sources.tables import read_masters


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def bronze(spark, rows: list[tuple], *columns: str):
    types = {"date": "date", "store_name": "string", "name": "string", "sku": "decimal(38,0)"}
    from decimal import Decimal

    made = [tuple(Decimal(v) if c == "sku" and v is not None else v for c, v in zip(columns, r)) for r in rows]
    return spark.createDataFrame(made, ", ".join(f"{c} {types.get(c, 'double')}" for c in columns))


def test_lost_texts_are_listed_as_they_came(spark):
    texts = {"Sales": ["n/a", "", "1,250.00", "12.0", None, "N/A", "n/a"], "SKU": ["TOP-2041", "7", "7.0", "007", None, " 7", "7"], "Date": ["2024-02-30", "2024-02-29", *["2024-03-01"] * 5]}
    rows = [tuple({"_ingested_at": dt.datetime(2025, 1, 1 + k), **{c: v[k] for c, v in texts.items()}}.get(f) for f in RAW_SCHEMA.fieldNames()) for k in range(7)]
    got = {tuple(r)[:3]: (r.first_ingested_at.day, r.last_ingested_at.day) for r in lost_values(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert got == {("Sales", "n/a", 2): (1, 7), ("Sales", "", 1): (2, 2), ("Sales", "1,250.00", 1): (3, 3), ("Sales", "N/A", 1): (6, 6),
                   ("SKU", "TOP-2041", 1): (1, 1), ("Date", "2024-02-30", 1): (1, 1)}


def test_masters_are_read_as_they_are(spark):
    folder = new_work_dir(spark, "masters")
    for name, schema in MASTER_SCHEMAS.items():
        spark.createDataFrame([("k ",), ("k ",), (None,)], schema.fieldNames()[0] + " string").write.parquet(f"{folder}/{name}.parquet")
    moved = read_masters(spark, folder, {"item_category": f"{folder}/chest_freezer_data.parquet"})
    assert {n: m.schema for n, m in moved.items()} == MASTER_SCHEMAS
    assert sorted(str(r[0]) for r in moved["outlet_category"].collect()) == ["None", "k ", "k "]
    assert [r["name"] for r in moved["item_category"].collect()] == [None] * 3  # the other table has no such column


def test_grid_has_each_store_and_day_once(spark):
    stores = spark.createDataFrame([("S1",), ("S2",), ("S1",)], "store_code string")
    got = sorted(map(tuple, X.request_grid(stores, day("2024-02-28"), day("2024-03-01")).collect()))
    assert got == [(s, day(d)) for s in ("S1", "S2") for d in ("2024-02-28", "2024-02-29", "2024-03-01")]


def test_good_pages_count_after_a_failed_one(spark):
    body = json.dumps({"data": [{"skuCode": "1"}, {"skuCode": "2"}], "lastKey": "k"})
    rows = [(k, 1, day("2025-03-10"), "S1", day("2025-03-09"), k, None, status, body, dt.datetime(2025, 3, 10)) for k, status in enumerate([200, 500, 200])]
    outcomes = X.request_outcomes(X.judged_pages(spark.createDataFrame(rows, PAGES_SCHEMA)))
    assert {tuple(r) for r in X.fetch_summary(outcomes).select("day", "rows", "attempts", "failures").collect()} == {(day("2025-03-09"), 4, 1, 1), (None, 4, 1, 1)}


def test_forecasts_know_nothing_of_later_sales(spark):
    # One day in thirty sells far more than usual, the last before the cutoff among them.
    start, cutoff = day("2024-12-01"), day("2025-03-01")
    rows = [(start + dt.timedelta(days=k), "A", name, 1, float((k * 7) % 5) if k % 30 != 29 else 500.0) for k in range(110) for name in ("x", None)]
    rows += [(day("2025-02-28"), "B", "once", 2, 3.0), (day("2025-02-28"), "B", "unknown", 3, None), (cutoff, "B", "new", 4, 1.0)]
    table = bronze(spark, rows, "date", "store_name", "name", "sku", "sales")
    got = forecast_sales(table, cutoff).orderBy("store_name", "name", "date").collect()
    assert got == forecast_sales(table.where("date < '2025-03-01'"), cutoff).orderBy("store_name", "name", "date").collect()
    assert {(r.store_name, r.name, r.forecast) for r in got} == {("A", "x", 2.0), ("A", None, 2.0), ("B", "once", 3.0)}
    assert len(got) == 3 * 28 and (got[0].date, got[27].date) == (cutoff, day("2025-03-28"))
    error = forecast_error(table, forecast_sales(table, cutoff), cutoff).first()
    assert error["rows"] == 40 and error["forecast_error"] < error["recent_average_error"]
