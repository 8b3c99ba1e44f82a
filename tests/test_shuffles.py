"""Layers move their rows no more often than they need to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from stocksight.operators.bronze import latest_version, typed_extract
from stocksight.operators.conform import conformed_distinct
from stocksight.operators.silver import dedupe_store_master, resolve
from stocksight.plans import layers
from stocksight.plans.upkeep import first_and_last_loads
from stocksight.plans.warehouse import read_bronze
from stocksight.sources.storage import new_work_dir
from stocksight.sources.tables import read_masters
from stocksight.streaming.jobs import upsert_bronze_batch
from test_upkeep import raw_rows

DATES = [str(dt.date(2025, 3, 1) + dt.timedelta(days=d)) for d in range(5)]


def stock(spark):
    return raw_rows(spark, [{"Date": d, "Store_Name": f"Mall {s}", "SKU": str(i), "NAME": f"Item {i}"} for d in DATES for s in range(4) for i in range(5)])


def tasks_of(df, *columns: str) -> list[int]:
    """In how many tasks each value of the columns is, while small partitions are left apart."""
    spark, setting = df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        placed = df.withColumn("task", F.spark_partition_id()).select(*columns, "task").distinct()
        return [r["count"] for r in placed.groupBy(*columns).count().collect()]
    finally:
        spark.conf.unset(setting)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_each_date_of_bronze_is_in_one_task(spark):
    assert tasks_of(latest_version(typed_extract(stock(spark))), "date") == [1] * len(DATES)


def test_duplicates_are_removed_without_another_shuffle(spark, sf001):
    resolved = resolve(latest_version(typed_extract(stock(spark))), read_masters(spark, sf001))
    assert exchanges(conformed_distinct(resolved)) == exchanges(resolved)


def test_versions_averages_and_duplicates_share_one_shuffle(spark, sf001):
    of_master = exchanges(dedupe_store_master(read_masters(spark, sf001)["store_master_data"]))
    assert exchanges(layers.conformed(spark, sf001)) == 1 + of_master


def test_loads_of_a_record_are_dealt_out_by_load_and_date(spark):
    assert tasks_of(first_and_last_loads(stock(spark)), "_load_dt", "Date") == [1] * len(DATES)


def test_batches_in_any_order_give_the_bronze_of_a_full_build(spark):
    root = new_work_dir(spark, "batches")
    first = stock(spark)
    later = first.where("SKU < '3'").withColumn("Sales", F.lit("7.5")).withColumn("_ingested_at", F.lit("2025-04-01").cast("timestamp_ntz"))
    for batch in (later, first):
        upsert_bronze_batch(spark, batch, f"{root}/bronze", f"{root}/staging")
    assert spark_rows(read_bronze(spark, f"{root}/bronze")) == spark_rows(latest_version(typed_extract(first.unionByName(later))))
