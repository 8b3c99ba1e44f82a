"""Named queries of the warehouse, each a function of (spark, data_dir) returning a DataFrame.

`data_dir` holds the input tables as `<name>.parquet`.  Queries that write
(jobs, sinks) write into a fresh folder under the session's shared
checkpoint folder and return what they wrote, read back.  The others return a
lazy plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.functions import clean_item_name as clean_name_expr, strict_iso_date
from stocksight.operators import bronze as B
from stocksight.operators import extract as X
from stocksight.operators import forecast as FC
from stocksight.operators import gold as G
from stocksight.operators import reports as R
from stocksight.operators import silver as S
from stocksight.operators.conform import surrogate_keys as add_keys
from stocksight.plans import layers as L
from stocksight.plans import warehouse as W
from stocksight.schema import LANDED_COLUMNS, MASTER_SCHEMAS
from stocksight.sources.storage import new_work_dir
from stocksight.sources.tables import (
    read_activity_pages,
    read_branch_directory,
    read_masters as read_master_tables,
    read_stock_raw,
)

KEY_COLS = ["date", "store_name", "name", "sku"]


# ---------------------------------------------------------------- bronze


def typed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed: strict dates, decimal SKUs, finite doubles; bad values NULL."""
    return B.typed_extract(read_stock_raw(spark, data_dir))


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed version per (date, store_name, sku), NULLs equal, by the bronze winner order."""
    return L.bronze_full(spark, data_dir)


def build_bronze_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of bronze, written partitioned by date, read back."""
    path = new_work_dir(spark, "bronze-full") + "/bronze"
    return W.build_bronze_full(spark, read_stock_raw(spark, data_dir), path)


def exclude_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of real stores: NULL and placeholder names dropped."""
    return L.bronze_stores(spark, data_dir)


# ---------------------------------------------------------------- silver


def dedupe_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One store-master row per trimmed, upper-cased outlet name, preferring a real city."""
    return S.dedupe_store_master(read_master_tables(spark, data_dir)["store_master_data"])


def _joined(spark, data_dir, join, master, cols):
    df = join(L.bronze_stores(spark, data_dir), read_master_tables(spark, data_dir)[master])
    return df.select(*cols)


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_region, "outlet_category", ["date", "store_name", "sku", "store_region"])


def join_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_item_category, "item_category",
                   ["date", "store_name", "sku", "name", "criticality", "frozen_ambient", "case_size"])


def join_item_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_item_volume, "chest_freezer_data",
                   ["date", "store_name", "sku", "name", "frozen_capacity_in_ltr_for_one_unit"])


def join_freezer_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_freezer_capacity, "freezer_capacity_data",
                   ["date", "store_name", "sku", "available_space_in_ltr"])


def join_store_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_store_master, "store_master_data",
                   ["date", "store_name", "sku", "outlet_type", "field_coach", "area_coach", "city", "state"])


def join_indent_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _joined(spark, data_dir, S.join_indent_cycle, "indent_cycle_data",
                   ["date", "store_name", "sku", "last_indent_date", "indent_cycle"])


def rolling_adc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADC 7 and 28 over real-store bronze rows, per store and raw item name."""
    return S.rolling_adc(L.bronze_stores(spark, data_dir)).select(
        "date", "store_name", "name", "sku", "sales", "adc_7_days", "adc_28_days")


def build_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze (full build, written) enriched with masters and ADC, written as a full rebuild, read back."""
    root = new_work_dir(spark, "resolved")
    bronze = W.build_bronze_full(spark, read_stock_raw(spark, data_dir), f"{root}/bronze")
    return W.write_table(S.resolve(bronze, read_master_tables(spark, data_dir)), f"{root}/resolved")


def clean_item_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw item name (NULL included) with its cleaned form."""
    names = read_stock_raw(spark, data_dir).select(F.col("NAME").alias("raw_name")).distinct()
    return names.withColumn("clean_name", clean_name_expr(F.col("raw_name")))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, store_name, raw name) of bronze with the integer date key and hashed name keys."""
    df = L.bronze_full(spark, data_dir).select("date", "store_name", "name").distinct()
    return add_keys(df).select("date", "store_name", "name", "date_key", "store_key", "product_key")


def _written(df: DataFrame, name: str) -> DataFrame:
    """A table rebuilt in a fresh folder, read back."""
    return W.write_table(df, f"{new_work_dir(df.sparkSession, name)}/{name}")


def conformed_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed table, written as a full rebuild, read back."""
    return _written(L.conformed(spark, data_dir), "conformed")


# ---------------------------------------------------------------- gold


def recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of the two years up to the newest date (averages from the full history)."""
    return G.recent_years(L.conformed(spark, data_dir), L.default_as_of(spark, data_dir))


def cover_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, "closing_balance", "adc_7_days", G.cover_days().alias("cover_days"))


def stock_left_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, "closing_balance", "adc_7_days",
        G.reported_adc().alias("reported_adc"), G.stock_left_days().alias("stock_left_in_days"))


def suggested_indent(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, "store_region", "closing_balance", "adc_7_days",
        G.suggested_indent().alias("suggested_indent"))


def stock_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, "store_region", G.cover_days().alias("cover_days"), G.stock_health().alias("stock_health"))


def freezer_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, G.consumed_space().alias("consumed_space"),
        F.col("available_space_in_ltr").alias("total_freezer_space_f"),
        G.remaining_freezer_space().alias("remaining_freezer_space"))


def next_indent_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.conformed(spark, data_dir).select(
        *KEY_COLS, "last_indent_date", "indent_cycle", G.next_indent_date().alias("upcoming_indent_cycle"))


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting mart as of the newest business date, written as a full rebuild, read back."""
    return _written(L.mart(spark, data_dir), "inventory_summary")


def fact_item_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(G.fact_item_balance(L.conformed(spark, data_dir)), "fact_item_balance")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(G.dim_date(L.conformed(spark, data_dir)), "dim_date")


def _run_ts() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(G.dim_store(L.conformed(spark, data_dir), _run_ts()), "dim_store")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(G.dim_product(L.conformed(spark, data_dir), _run_ts()), "dim_product")


def _gold_for_checks(spark, data_dir):
    conformed = conformed_distinct(spark, data_dir)  # written once for the five tables built on it
    ts = _run_ts()
    dims = {"dim_date": G.dim_date(conformed), "dim_store": G.dim_store(conformed, ts),
            "dim_product": G.dim_product(conformed, ts)}
    return conformed, G.fact_item_balance(conformed), dims


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and gold tables as full rebuilds; rows read back per table."""
    root = new_work_dir(spark, "layers")
    bronze = W.build_bronze_full(spark, read_stock_raw(spark, data_dir), f"{root}/bronze")
    return W.materialize_layers(spark, bronze, read_master_tables(spark, data_dir), root)


def read_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six masters stacked: master name, first-column value and the master's row count."""
    parts, counts = [], []
    for name, df in read_master_tables(spark, data_dir).items():
        first = MASTER_SCHEMAS[name].fields[0].name
        parts.append(df.select(F.lit(name).alias("master"), F.col(first).cast("string").alias("key_value")))
        counts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("master"), "row_count"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    totals = counts[0]
    for c in counts[1:]:
        totals = totals.unionByName(c)
    return stacked.join(F.broadcast(totals), "master").select("master", "key_value", "row_count")


# ---------------------------------------------------------------- extract


def _run_date(pages: DataFrame) -> dt.date | None:
    return pages.agg(F.max("run_date")).first()[0]


def store_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.store_directory(read_branch_directory(spark, data_dir))


def label_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.label_stores(X.store_directory(read_branch_directory(spark, data_dir)))


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of today's rolling run: every store times the five days before today."""
    start, end = X.request_window()
    return X.request_grid(X.store_directory(read_branch_directory(spark, data_dir)), start, end)


def _scan(spark, data_dir) -> DataFrame:
    return X.paged_scan(read_activity_pages(spark, data_dir))


def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan(spark, data_dir).select("request_id", "branch", "day", "page_no", "body", "ok")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.page_records(_scan(spark, data_dir)).select(
        "request_id", "page_no", F.col("branch").alias("store_code"), F.col("day").alias("business_date"),
        F.to_json("record").alias("record_json"))


def explode_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.explode_activities(X.page_records(_scan(spark, data_dir)))


def pivot_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.pivot_activities(X.page_records(_scan(spark, data_dir)))


def join_store_name(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = X.store_directory(read_branch_directory(spark, data_dir))
    return X.join_store_name(X.page_records(_scan(spark, data_dir)), stores).select(
        "request_id", "page_no", "record_pos", "store_code", "store_name")


def conform_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    stores = X.store_directory(read_branch_directory(spark, data_dir))
    return X.conform_landing(X.join_store_name(X.page_records(_scan(spark, data_dir)), stores))


def _run_scan(spark, data_dir, run_date=None):
    pages = read_activity_pages(spark, data_dir)
    run_date = run_date or _run_date(pages)
    return run_date, X.judged_pages(pages.filter(F.col("run_date") == F.lit(run_date)))


def fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, attempts and failures per requested day of the newest run, plus a total row."""
    _, scan = _run_scan(spark, data_dir)
    return X.fetch_summary(X.request_outcomes(scan)).select("day", "rows", "attempts", "failures")


def fetch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    run_date, scan = _run_scan(spark, data_dir)
    return X.fetch_gate(X.request_outcomes(scan), run_date)


# ---------------------------------------------------------------- reports


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.restatement_audit(B.typed_extract(read_stock_raw(spark, data_dir))).select(
        "date", "store_name", "sku", "loads", "versions", "first_ingested_at", "last_ingested_at",
        "first_sales", "latest_sales", "sales_change")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_arrivals(B.typed_extract(read_stock_raw(spark, data_dir)))


def store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.store_day_totals(L.bronze_stores(spark, data_dir))


def stock_health_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_health_by_region(L.mart(spark, data_dir))


def critical_items_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    as_of = L.default_as_of(spark, data_dir)
    return R.critical_items_as_of(L.mart(spark, data_dir, as_of), as_of)


def stockout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stockout_runs(L.bronze_stores(spark, data_dir))


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dead_stock(L.resolved(spark, data_dir)).select(
        "store_name", "name", "sku", "date", "closing_balance", "closing_cost")


def freezer_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_master_tables(spark, data_dir)
    return R.freezer_overflow(L.bronze_stores(spark, data_dir), m["chest_freezer_data"], m["freezer_capacity_data"])


def indent_due_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = L.bronze_full(spark, data_dir)
    as_of = G.latest_date(bronze)
    return R.indent_due_stores(B.exclude_stores(bronze), read_master_tables(spark, data_dir)["indent_cycle_data"],
                               as_of)


def master_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.master_coverage(L.bronze_stores(spark, data_dir), read_master_tables(spark, data_dir))


def duplicate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.duplicate_master_keys(read_master_tables(spark, data_dir))


def sku_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sku_name_conflicts(L.bronze_full(spark, data_dir))


def top_sellers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_sellers_by_region(L.bronze_stores(spark, data_dir),
                                   read_master_tables(spark, data_dir)["outlet_category"])


def shrinkage_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shrinkage_by_store_month(L.bronze_stores(spark, data_dir)).select(
        "store_name", "month", "shrinkage", "shrinkage_cost", "sales_cost", "shrink_ratio")


def adc_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.adc_backtest(S.rolling_adc(L.bronze_stores(spark, data_dir)))


def product_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.product_identity_components(L.bronze_full(spark, data_dir))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_items(L.bronze_stores(spark, data_dir))


def approx_cover_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cover = L.conformed(spark, data_dir).select("date", "store_region", G.cover_days().alias("cover_days"))
    return R.approx_cover_percentiles(cover)


def lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts that typing turns into NULL, by column."""
    return B.lost_values(read_stock_raw(spark, data_dir))


def forecast_sales(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2025, 3, 1)) -> DataFrame:
    """Expected daily sales of each item and store in the 28 days from `cutoff`; their error is written beside them."""
    root = new_work_dir(spark, "forecast")
    sold = L.bronze_stores(spark, data_dir).where("date is not null").select(*KEY_COLS, "sales")
    sold = W.write_table(sold, f"{root}/sold")
    forecasts = W.write_table(FC.forecast_sales(sold, cutoff), f"{root}/forecast")
    W.write_table(FC.forecast_error(sold, forecasts, cutoff), f"{root}/error")
    return forecasts
