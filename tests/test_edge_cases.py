"""Hand-worked cases for each operator, on rows the tests build (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stocksight.functions import clean_item_name, name_key
from stocksight.operators import bronze as B
from stocksight.operators import extract as X
from stocksight.operators import gold as G
from stocksight.operators import silver as S
from stocksight.operators.conform import conformed_distinct
from stocksight.schema import LANDED_COLUMNS, MASTER_SCHEMAS, PAGES_SCHEMA, RAW_SCHEMA

D = dt.date


def raw_rows(spark, rows):
    """Raw rows from partial dicts; unspecified landed fields are '0' or text defaults."""
    full = []
    for r in rows:
        base = {c: None for c in RAW_SCHEMA.fieldNames()}
        base.update({"Date": "2024-05-01", "Store_Name": "Oslo Mall", "Store_Code": "S1", "Branch_Labels": "Outlet",
                     "SKU": "1", "NAME": "Oat Milk", "Sales": "0", "Closing_Balance": "0",
                     "_source_file": "f.parquet", "_ingested_at": dt.datetime(2024, 5, 2, 12)})
        base.update(r)
        full.append(tuple(base[c] for c in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, RAW_SCHEMA)


# ------------------------------------------------------------------ metrics

METRIC_CASES = [
    # region, closing, adc7, days left, indent, band
    ("Central Warehouse", 50.0, 10.0, 5.0, 200.0, "Critical"),
    ("Central Warehouse", 150.0, 10.0, 15.0, 100.0, "Normal"),
    ("Central Warehouse", 151.0, 10.0, 15.1, 0.0, "Normal"),
    ("Central Warehouse", 250.0, 10.0, 25.0, 0.0, "Excess"),
    ("Remote Region", 100.0, 10.0, 10.0, 400.0, "Critical"),
    ("Remote Region", 450.0, 10.0, 45.0, 50.0, "Normal"),
    ("Remote Region", 500.0, 10.0, 50.0, 0.0, "Excess"),
    ("Other Region", 50.0, 10.0, 5.0, None, None),
    ("Central Warehouse", 40.0, 0.0, None, 40.0, None),
    ("Central Warehouse", 50.0, None, None, None, None),
    ("Central Warehouse", -20.0, 10.0, 2.0, 270.0, "Critical"),
    ("Central Warehouse", 50.0, -10.0, 5.0, 300.0, "Critical"),
    ("Central Warehouse", 1.0, 0.07, 12.5, 0.75, "Normal"),
    (None, 50.0, 10.0, 5.0, None, None),
]


def test_stock_metrics(spark):
    schema = "store_region string, closing_balance double, adc_7_days double"
    df = spark.createDataFrame([c[:3] for c in METRIC_CASES], schema)
    out = df.select(
        G.stock_left_days().alias("days"), G.suggested_indent().alias("indent"), G.stock_health().alias("band"),
        G.reported_adc().alias("reported"),
    ).collect()
    def same(a, b):
        return a is None and b is None or a is not None and b is not None and a == pytest.approx(b)

    for case, row in zip(METRIC_CASES, out):
        assert same(row["days"], case[3]) and same(row["indent"], case[4]) and row["band"] == case[5], (case, row)
    assert out[12]["reported"] == pytest.approx(0.08)


def test_freezer_space_and_next_indent(spark):
    df = spark.createDataFrame(
        [(10.0, 2.0, 100.0, D(2024, 5, 1), 7), (None, 2.0, 100.0, None, 7)],
        "closing_balance double, frozen_capacity_in_ltr_for_one_unit double, available_space_in_ltr double, "
        "last_indent_date date, indent_cycle int",
    )
    rows = df.select(G.consumed_space(), G.remaining_freezer_space(), G.next_indent_date()).collect()
    assert tuple(rows[0]) == (20.0, -80.0, D(2024, 5, 8))
    assert tuple(rows[1]) == (None, None, None)


def test_recent_years_steps_back_from_leap_day(spark):
    df = spark.createDataFrame([(D(2022, 2, 27),), (D(2022, 2, 28),), (D(2030, 1, 1),), (None,)], "date date")
    kept = [r[0] for r in G.recent_years(df, D(2024, 2, 29)).collect()]
    assert sorted(kept) == [D(2022, 2, 28), D(2030, 1, 1)]


# ------------------------------------------------------------------ bronze


def test_typing_rejects_bad_text(spark):
    df = raw_rows(spark, [
        {"Date": "2024-1-5", "SKU": "007", "Sales": "n/a"},
        {"Date": "20240105", "SKU": "7.0", "Sales": "NaN"},
        {"Date": "2024-02-30", "SKU": "TOP-2041", "Sales": "inf"},
        {"Date": "2024-05-01", "SKU": "123456.5", "Sales": "1,250.00"},
        {"Date": "2024-05-01", "SKU": " 42 ", "Sales": "12..5"},
        {"Date": "2024-05-01", "SKU": "", "Sales": "-0.25"},
    ])
    rows = B.typed_extract(df).select("date", "sku", "sales").collect()
    assert [r["date"] for r in rows] == [None, None, None, D(2024, 5, 1), D(2024, 5, 1), D(2024, 5, 1)]
    assert [r["sku"] and int(r["sku"]) for r in rows] == [7, 7, None, 123457, 42, None]
    assert [r["sales"] for r in rows] == [None, None, None, None, None, -0.25]


def test_latest_version_collapses_non_numeric_skus(spark):
    df = raw_rows(spark, [{"SKU": s} for s in ("007", "7.0", "A1", "B2")])
    out = B.latest_version(B.typed_extract(df)).select("sku").collect()
    assert sorted((r["sku"] is None, r["sku"]) for r in out) == [(False, 7), (True, None)]


def test_winner_order(spark):
    t = dt.datetime
    df = raw_rows(spark, [
        {"Sales": "1", "_load_dt": D(2024, 5, 3), "_ingested_at": t(2024, 5, 4)},
        {"Sales": "2", "_load_dt": D(2024, 5, 3), "_ingested_at": t(2024, 5, 5)},
        {"Sales": "3", "_load_dt": None, "_ingested_at": t(2024, 5, 1)},
        {"Sales": "4", "_load_dt": D(2024, 5, 9), "_ingested_at": t(2024, 5, 9), "House_Consumed_Cost": "x",
         "Store_Code": "B"},
        {"Sales": "5", "_load_dt": D(2024, 5, 9), "_ingested_at": t(2024, 5, 9), "Store_Code": "A"},
    ])
    # A NULL load date sorts first when newest first is asked for.
    assert B.latest_version(B.typed_extract(df)).first()["sales"] == 3.0
    df2 = df.filter(F.col("_load_dt").isNotNull())
    # The complete payload beats a lower store code.
    assert B.latest_version(B.typed_extract(df2)).first()["sales"] == 4.0


def test_lookback_bound_is_inclusive(spark):
    df = raw_rows(spark, [{"_load_dt": D(2024, 5, 12)}, {"_load_dt": D(2024, 5, 11)}, {"_load_dt": None}])
    kept = [r["_load_dt"] for r in B.lookback_filter(df, D(2024, 5, 20)).collect()]
    assert kept == [D(2024, 5, 12)]


def test_merge_upsert_is_null_safe_and_idempotent(spark):
    target = B.latest_version(B.typed_extract(raw_rows(spark, [
        {"SKU": "A1", "Sales": "1"}, {"SKU": "2", "Sales": "2"}, {"SKU": "3", "Sales": "3"}])))
    batch = B.latest_version(B.typed_extract(raw_rows(spark, [
        {"SKU": "B9", "Sales": "10"}, {"SKU": "3", "Sales": "30"}, {"SKU": "4", "Sales": "40"}])))
    once = B.merge_upsert(target, batch)
    twice = B.merge_upsert(once, batch)
    got = sorted((r["sku"] is None, r["sku"], r["sales"]) for r in once.collect())
    assert got == [(False, 2, 2.0), (False, 3, 30.0), (False, 4, 40.0), (True, None, 10.0)]
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_exclude_stores_is_exact(spark):
    names = ["Loading...", "#REF!", "Retired Store", "Retired Store\n", None, "", "retired store",
             " Retired Store", "Oslo"]
    df = spark.createDataFrame([(n,) for n in names], "store_name string")
    assert sorted(r[0] for r in B.exclude_stores(df).collect()) == ["", " Retired Store", "Oslo", "retired store"]


# ------------------------------------------------------------------ silver


def test_dedupe_store_master_prefers_real_city(spark):
    sm = MASTER_SCHEMAS["store_master_data"]
    rows = [("Oslo Mall", "A", None, None, "#ERROR!", None), ("OSLO MALL ", "B", None, None, None, None),
            (" oslo mall", "C", None, None, "Oslo", None)]
    out = S.dedupe_store_master(spark.createDataFrame(rows, sm)).collect()
    assert [r["city"] for r in out] == ["Oslo"] and out[0]["outlet_name"] == " oslo mall"
    out = S.dedupe_store_master(spark.createDataFrame(rows[:2], sm)).collect()
    assert [r["city"] for r in out] == [None]


def test_padded_store_master_winner_matches_nothing(spark):
    sm = spark.createDataFrame([(" Oslo Mall", "Kiosk", None, None, "Oslo", None)],
                               MASTER_SCHEMAS["store_master_data"])
    df = spark.createDataFrame([("Oslo Mall",), ("oslo mall",)], "store_name string")
    assert [r["outlet_type"] for r in S.join_store_master(df, sm).collect()] == [None, None]
    sm2 = spark.createDataFrame([("OSLO MALL", "Kiosk", None, None, "Oslo", None)],
                                MASTER_SCHEMAS["store_master_data"])
    assert [r["outlet_type"] for r in S.join_store_master(df, sm2).collect()] == ["Kiosk", "Kiosk"]


def test_repeated_master_keys_multiply_rows(spark):
    oc = spark.createDataFrame([("Oslo", "Metro Region"), ("Oslo", "Remote Region"), (None, "X")],
                               MASTER_SCHEMAS["outlet_category"])
    df = spark.createDataFrame([("Oslo",), ("Bergen",)], "store_name string")
    got = sorted((r["store_name"], r["store_region"] or "") for r in S.join_region(df, oc).collect())
    assert got == [("Bergen", ""), ("Oslo", "Metro Region"), ("Oslo", "Remote Region")]


def test_rolling_adc_counts_rows_not_days(spark):
    rows = [("S", "I", D(2024, 1, 1), 1, 10.0), ("S", "I", D(2024, 1, 2), 1, None), ("S", "I", D(2024, 1, 30), 1, 20.0)]
    df = spark.createDataFrame(rows, "store_name string, name string, date date, sku int, sales double")
    got = [r["adc_7_days"] for r in S.rolling_adc(df).orderBy("date").collect()]
    assert got == [10.0, 10.0, 15.0]
    rows = [("S", "I", D(2024, 1, d), 1, float(d)) for d in range(1, 9)]
    last = S.rolling_adc(spark.createDataFrame(rows, df.schema)).orderBy(F.col("date").desc()).first()
    assert (last["adc_7_days"], last["adc_28_days"]) == (5.0, 4.5)


def test_clean_names_and_keys(spark):
    names = ["Oat Milk", '"Oat Milk"', "oat milk ", "\tOat  Milk", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(clean_item_name(F.col("name")).alias("c"), name_key(F.col("name")).alias("k")).collect()
    assert [r["c"] for r in rows] == ["Oat Milk", "Oat Milk", "oat milk", " Oat Milk", None]
    keys = [r["k"] for r in rows]
    assert keys[0] == keys[2] and keys[0] != keys[1] and keys[4] is not None and all(k >= 0 for k in keys)


def test_conformed_drops_exact_duplicates(spark):
    bronze = B.latest_version(B.typed_extract(raw_rows(spark, [{"SKU": "1"}, {"SKU": "2"}])))
    masters = {n: spark.createDataFrame([], s) for n, s in MASTER_SCHEMAS.items()}
    masters["item_category"] = spark.createDataFrame([("Oat Milk", "High", "Chilled", 6)] * 2,
                                                     MASTER_SCHEMAS["item_category"])
    resolved = S.resolve(bronze, masters)
    assert resolved.count() == 4
    assert conformed_distinct(resolved).count() == 2


# ------------------------------------------------------------------ gold


def test_dim_date_calendar(spark):
    df = spark.createDataFrame([(D(2024, 12, 30),), (D(2024, 12, 30),), (None,)], "date date")
    rows = G.dim_date(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date_key, r.day_of_week, r.week_of_year, r.week_start_date, r.week_end_date) == (
        "20241230", 1, 1, D(2024, 12, 30), D(2025, 1, 5))
    assert (r.month_name, r.quarter_name, r.year_num, r.is_leap_year, r.days_in_month, r.is_last_day_of_month) == (
        "Dec", "Q4", 2024, True, 31, False)


# ------------------------------------------------------------------ extract


def pages_df(spark, pages):
    """Recorded pages from (request_id, page_no, status, body) tuples; made up for the test."""
    rows = []
    for i, (req, no, status, body) in enumerate(pages):
        rows.append((i, req, D(2024, 5, 10), "s1", D(2024, 5, 9), no, None, status,
                     body if body is None or isinstance(body, str) else json.dumps(body),
                     dt.datetime(2024, 5, 10, 1)))
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_paged_scan_keeps_pages_before_failure(spark):
    pages = pages_df(spark, [
        (1, 1, 200, {"data": [{"skuCode": "1"}], "lastKey": "k"}),
        (1, 2, 500, None),
        (2, 1, 200, {"data": [{"skuCode": "2"}, "junk", None, 5], "lastKey": ""}),
        (2, 2, 200, {"data": [{"skuCode": "3"}], "lastKey": None}),
        (3, 1, 200, '{"data": [{"skuCode": "4"}'),
    ])
    scan = X.paged_scan(pages)
    assert sorted((r.request_id, r.page_no, r.ok) for r in scan.collect()) == [
        (1, 1, True), (1, 2, False), (2, 1, True), (3, 1, False)]
    out = X.request_outcomes(scan).orderBy("request_id").collect()
    assert [(r.rows, r.failed) for r in out] == [(1, True), (1, False), (0, True)]
    recs = X.page_records(scan).collect()
    assert sorted((r.request_id, r.record_pos) for r in recs) == [(1, 0), (2, 0)]


def test_pivot_sums_exact_types_and_keeps_rows(spark):
    acts = [{"type": "Sales", "quantity": 2, "cost": 1}, {"type": "Sales", "quantity": "3", "cost": "x"},
            {"type": "Purchase", "quantity": "x"}, {"type": "Returns", "quantity": 4}, None, "junk",
            {"type": "sales", "quantity": 100}, {"type": "Transfer In", "quantity": "NaN", "cost": 2.5}]
    body = {"data": [{"skuCode": "1", "activities": acts}, {"skuCode": "2", "activities": None},
                     {"skuCode": "3", "activities": []}, {"skuCode": "4", "activities": "Sales"},
                     {"skuCode": "5"}]}
    recs = X.page_records(X.paged_scan(pages_df(spark, [(1, 1, 200, body)])))
    piv = {r.record_pos: r for r in X.pivot_activities(recs).collect()}
    assert len(piv) == 5
    assert (piv[0].sales, piv[0].sales_cost, piv[0].purchase, piv[0].transfer_in, piv[0].transfer_in_cost) == (
        5.0, 1.0, 0.0, 0.0, 2.5)
    assert all(getattr(piv[i], c) == 0.0 for i in (1, 2, 3, 4) for c in ("sales", "purchase", "shrinkage"))
    exploded = X.explode_activities(recs).collect()
    assert len(exploded) == 6


def test_conform_landing_layout(spark):
    body = {"data": [{"skuCode": 7, "itemName": "Oat Milk", "openingBalance": "n/a", "closingBalance": "12.5",
                      "Returns": 2, "StoreCode": "WRONG", "Date": "1999-01-01",
                      "activities": [{"type": "Shrinkage", "quantity": 1, "cost": 3}]}]}
    recs = X.page_records(X.paged_scan(pages_df(spark, [(1, 1, 200, body)])))
    stores = spark.createDataFrame([("S1", "North Warehouse")], "store_code string, store_name string")
    row = X.conform_landing(X.join_store_name(recs, stores)).first()
    assert row.__fields__ == LANDED_COLUMNS
    assert (row.Date, row.Store_Code, row.Store_Name, row.Branch_Labels) == (
        "2024-05-09", "S1", "North Warehouse", "Central Store")
    assert (row.SKU, row.NAME, row.TYPE, row.Opening_Balance, row.Closing_Balance, row.Returns) == (
        "7", "Oat Milk", "", 0.0, 12.5, 2.0)
    assert (row.Shrinkage, row.Shrinkage_Cost, row.Yield) == (1.0, 3.0, 0.0)


def test_store_directory_canonical_codes(spark):
    rows = [(1, " s1 ", "First"), (2, "S1", "Second"), (3, "", "Blank"), (4, None, "Null"), (5, "\tS2\n", None)]
    out = X.store_directory(spark.createDataFrame(rows, "list_pos long, store_code string, store_name string"))
    assert sorted(map(tuple, out.collect())) == [("S1", "First"), ("S2", "")]
    with pytest.raises(ValueError):
        X.store_directory(spark.createDataFrame(rows[2:4], "list_pos long, store_code string, store_name string"))


def test_request_window_rules():
    today = D(2024, 5, 10)
    assert X.request_window(today=today) == (D(2024, 5, 5), D(2024, 5, 9))
    assert X.request_window(today=today, exclude_today=False) == (D(2024, 5, 6), D(2024, 5, 10))
    assert X.request_window(today=today, days_back=0) == (D(2024, 5, 5), D(2024, 5, 9))
    with pytest.raises(ValueError):
        X.request_window(today=today, days_back=-1)
    with pytest.raises(ValueError):
        X.request_window(start=D(2024, 5, 2), end=D(2024, 5, 1))
    with pytest.raises(ValueError):
        X.request_window(start=D(2024, 5, 2))


@pytest.mark.parametrize("attempts,failures,rows,verdict,reason", [
    (10, 1, 5, "pass", None),
    (10, 2, 5, "abort", "failure_rate"),
    (20, 1, 0, "abort", "no_rows"),
    (20, 0, 0, "pass", None),
    (0, 0, 0, "abort", "no_attempts"),
])
def test_fetch_gate(spark, attempts, failures, rows, verdict, reason):
    outcomes = [(D(2024, 5, 10), D(2024, 5, 9), i, rows if i == 0 else 0, i < failures) for i in range(attempts)]
    df = spark.createDataFrame(outcomes, "run_date date, day date, request_id long, rows long, failed boolean")
    g = X.fetch_gate(df, D(2024, 5, 10)).first()
    assert (g.verdict, g.reason) == (verdict, reason)


# ------------------------------------------------------------------ opt-in corrections


def test_trim_keys_and_dedupe_masters(spark):
    sm = spark.createDataFrame([(" Oslo Mall", "Kiosk", None, None, "Oslo", None)],
                               MASTER_SCHEMAS["store_master_data"])
    df = spark.createDataFrame([("Oslo Mall",)], "store_name string")
    assert S.join_store_master(df, sm, trim_keys=True).first()["outlet_type"] == "Kiosk"
    oc = spark.createDataFrame([("Oslo", "Metro Region"), ("Oslo", "Remote Region")], MASTER_SCHEMAS["outlet_category"])
    assert [tuple(r) for r in S.dedupe_master(oc).collect()] == [("Oslo", "Metro Region")]


def test_clean_names_first_gives_one_key(spark):
    bronze = B.latest_version(B.typed_extract(raw_rows(spark, [
        {"SKU": "1", "NAME": "Oat Milk"}, {"SKU": "2", "NAME": '"Oat  Milk"'}])))
    masters = {n: spark.createDataFrame([], s) for n, s in MASTER_SCHEMAS.items()}
    resolved = S.resolve(bronze, masters)
    assert conformed_distinct(resolved).select("product_key").distinct().count() == 2
    assert conformed_distinct(resolved, clean_names_first=True).select("product_key").distinct().count() == 1


def test_fetch_gate_per_date(spark):
    outcomes = [(D(2024, 5, 10), D(2024, 5, d), d * 10 + i, 1, d == 1) for d in range(1, 11) for i in range(10)]
    df = spark.createDataFrame(outcomes, "run_date date, day date, request_id long, rows long, failed boolean")
    assert X.fetch_gate(df, D(2024, 5, 10)).first()["verdict"] == "pass"
    per_day = {r.day: r.verdict for r in X.fetch_gate_per_date(df).collect()}
    assert per_day[D(2024, 5, 1)] == "abort" and per_day[D(2024, 5, 2)] == "pass"
