"""The daily run as one job: extract, load, upsert, and a mart brought up to date instead of rebuilt.

All layers lie under one root, partitioned by business date.  A run finds the item
series whose rows changed, works out their averages again from the first change
on, and rewrites only the dates whose rows come out different.  What is still to be
worked out is written down before bronze changes, so a run that was interrupted is
completed by the next one.

The masters must be those of the first build, with one row for each key; after a
change of the masters, `build_layers` makes all layers anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.functions import name_key
from stocksight.operators import extract as X
from stocksight.operators.bronze import HAS_HCC, exclude_stores, latest_version, typed_extract
from stocksight.operators.checks import ChecksFailed
from stocksight.operators.conform import conformed_distinct
from stocksight.operators.gold import MART_COLUMNS, dim_date, dim_product, dim_store, fact_item_balance, inventory_summary, latest_date, recent_years
from stocksight.operators.silver import attach_masters, by_store, rolling_adc
from stocksight.plans.extract_job import extract_to_landing
from stocksight.plans.warehouse import date_filter, declared_checks, read_bronze, touched_dates, upsert_by_rank, write_partitioned_by_date, write_table
from stocksight.policy import DEFAULT_POLICY, Policy
from stocksight.schema import LANDED_COLUMNS, RAW_SCHEMA, RESOLVED_COLUMNS, TYPED_COLUMNS
from stocksight.sources import landing as LD
from stocksight.sources.storage import finish_swap, is_empty, read_parquet_or_none, swap_partitions

CHANGED = "store_name string, product_key bigint, date date"


def build_layers(spark: SparkSession, raw: DataFrame, masters: dict[str, DataFrame], root: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """First load: store raw, build every layer from it in full, and return the mart."""
    raw.select(*RAW_SCHEMA.fieldNames(), F.lit("first").alias("load")).write.mode("overwrite").partitionBy("load").parquet(f"{root}/raw")
    write_partitioned_by_date(latest_version(typed_extract(read_raw(spark, root)), keep_flag=True), f"{root}/bronze", together=True)
    bronze = read_bronze(spark, f"{root}/bronze")
    write_partitioned_by_date(_conformed(rolling_adc(by_store(exclude_stores(bronze))), masters), f"{root}/conformed")
    conformed = spark.read.parquet(f"{root}/conformed")
    write_partitioned_by_date(fact_item_balance(conformed).withColumn("date", _day()), f"{root}/fact_item_balance")
    write_partitioned_by_date(inventory_summary(conformed, latest_date(conformed), policy), f"{root}/inventory_summary")
    _write_dimensions(conformed, root)
    return read_mart(spark, root)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw")


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """The reporting mart in its own column order."""
    return spark.read.parquet(f"{root}/inventory_summary").select(*MART_COLUMNS)


def read_since(spark: SparkSession, path: str, first: dt.date) -> DataFrame:
    """A table's dates from `first` on; only their months are listed, however long the history is."""
    end, months = max(dt.date.today(), first), []
    year, month = first.year, first.month
    while (year, month) <= (end.year + 1, 12):  # dates may lie ahead of the clock
        months.append(f"{year}-{month:02d}-*")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    dates = spark.read.option("basePath", path).parquet(f"{path}/date={{{','.join(months)}}}")
    return dates.where(F.col("date") >= F.lit(first))


def daily_refresh(
    spark: SparkSession,
    pages: DataFrame,
    directory: DataFrame,
    masters: dict[str, DataFrame],
    root: str,
    run_date: dt.date | None = None,
    ingested_at: dt.datetime | None = None,
    max_failure_percent: float = 10.0,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One day's run over the layers that `build_layers` made; returns the mart, equal to one built from all of raw.

    When the fetch gate aborts, nothing is written.  Running a day again replaces
    what it loaded before and changes no row.  After the layers are written,
    `ChecksFailed` is raised if the rewritten dates break a declared key check.
    """
    run_date = run_date or latest_date(pages, "run_date")
    outcomes = X.request_outcomes(X.judged_pages(pages.where(F.col("run_date") == F.lit(run_date))))
    if X.fetch_gate(outcomes, run_date, max_failure_percent).first()["verdict"] != "pass":
        return read_mart(spark, root)
    extract_to_landing(spark, pages, directory, f"{root}/landing", run_date, max_failure_percent=max_failure_percent)
    _load_landed(spark, root, run_date, ingested_at or dt.datetime.now())
    changed = _upsert_bronze(spark, root, run_date)
    if not is_empty(changed):
        _update_layers(spark, root, changed, masters, policy)
    return read_mart(spark, root)


def _load_landed(spark: SparkSession, root: str, run_date: dt.date, ingested_at: dt.datetime) -> None:
    """Append the run's landed dates to raw; each run has a folder of its own, which a repeated run overwrites."""
    start, end = X.request_window(today=run_date)
    landed = read_parquet_or_none(spark, f"{root}/landing", LD.LANDING_READ_SCHEMA)
    landed = spark.createDataFrame([], LD.LANDING_READ_SCHEMA) if landed is None else landed.where(F.col("business_date").between(start, end))
    rows = landed.select(
        *LANDED_COLUMNS, F.concat(F.lit("business_date="), "business_date").alias("_source_file"), F.col("business_date").alias("_load_dt"),
        F.lit(str(ingested_at)).cast("timestamp_ntz").alias("_ingested_at"))
    rows.write.mode("overwrite").parquet(f"{root}/raw/load={run_date}")


def _upsert_bronze(spark: SparkSession, root: str, run_date: dt.date) -> DataFrame:
    """Merge the run's rows into bronze; the series and dates whose rows changed, with those of an interrupted run."""
    bronze, staging, pending = f"{root}/bronze", f"{root}/staging/bronze", f"{root}/staging/changed"
    finish_swap(spark, bronze, "date", staging)
    fresh = latest_version(typed_extract(spark.read.schema(RAW_SCHEMA).parquet(f"{root}/raw/load={run_date}")), keep_flag=True)
    dates = touched_dates(fresh)
    old = read_bronze(spark, bronze, [HAS_HCC]).where(date_filter(dates))
    merged = write_table(upsert_by_rank(old, fresh), f"{root}/staging/merged")
    before, after = old.select(*TYPED_COLUMNS), merged.select(*TYPED_COLUMNS)
    changed = before.exceptAll(after).unionByName(after.exceptAll(before)).where("store_name is not null")
    changed = changed.select("store_name", name_key(F.col("name")).alias("product_key"), "date").distinct()
    changed.write.mode("append").parquet(pending)
    swap_partitions(merged, bronze, "date", staging, together=True)
    return spark.read.schema(CHANGED).parquet(pending)


def _conformed(averaged: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    return conformed_distinct(attach_masters(averaged, masters).select(*RESOLVED_COLUMNS))


def _day():
    """The date that a row's date key stands for."""
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def _update_layers(spark: SparkSession, root: str, changed: DataFrame, masters: dict[str, DataFrame], policy: Policy) -> None:
    """Bring silver and gold up to date with the changed series."""
    series = write_table(changed.groupBy("store_name", "product_key").agg(F.min("date").alias("since")), f"{root}/staging/series")
    first = series.agg(F.min("since")).first()[0]
    bronze = exclude_stores(read_bronze(spark, f"{root}/bronze")).withColumn("product_key", name_key(F.col("name")))
    # Rows before the first change only feed the averages, so few of their columns are read.
    earlier = bronze.where(F.col("date") < F.lit(first)).select("date", "store_name", "name", "sku", "sales", "product_key")
    rows = bronze.where(F.col("date") >= F.lit(first)).unionByName(earlier, allowMissingColumns=True).join(series, ["store_name", "product_key"])
    later = rolling_adc(rows).where("date >= since").drop("since", "product_key")

    path = f"{root}/conformed"
    finish_swap(spark, path, "date", f"{root}/staging/conformed")
    stored = read_since(spark, path, first)
    kept = stored.join(series, ["store_name", "product_key"], "left").where("since is null or date < since").select(stored.columns)
    conformed = write_table(kept.unionByName(_conformed(later, masters)), f"{root}/staging/later")
    replaced = rewrite_changed_dates(conformed, path, f"{root}/staging/conformed", first)

    stored = spark.read.parquet(path)
    as_of, later = latest_date(stored), read_since(spark, path, first)
    rewrite_changed_dates(fact_item_balance(later).withColumn("date", _day()), f"{root}/fact_item_balance", f"{root}/staging/fact", first)
    rewrite_changed_dates(inventory_summary(later, as_of, policy), f"{root}/inventory_summary", f"{root}/staging/mart", first)
    _drop_old_dates(spark, f"{root}/inventory_summary", as_of)
    dims = _write_dimensions(stored, root)
    spark.createDataFrame([], CHANGED).write.mode("overwrite").parquet(f"{root}/staging/changed")
    if replaced:
        now = later.where(date_filter(replaced))
        report = write_table(declared_checks(now, fact_item_balance(now), dims), f"{root}/checks")
        failed = report.where("not passed").count()
        if failed:
            raise ChecksFailed(f"{failed} declared check(s) failed on the dates of this run", f"{root}/checks")


def rewrite_changed_dates(rows: DataFrame, path: str, staging: str, first: dt.date) -> list[dt.date]:
    """Replace the dates from `first` on whose rows differ from the stored ones; return these dates.

    Rows are compared by how many there are and the sum of their hashes, one
    number each for a date.
    """
    spark = rows.sparkSession
    finish_swap(spark, path, "date", staging)

    def digest(df: DataFrame, name: str) -> DataFrame:
        own = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
        return df.groupBy("date").agg(F.struct(F.count("*"), F.sum(own)).alias(name))

    stored = read_since(spark, path, first)
    both = digest(rows, "new").join(digest(stored.select(rows.columns), "old"), "date", "left")
    dates = [r["date"] for r in both.where("not new <=> old").select("date").collect()]  # calendar days
    if dates:
        swap_partitions(rows.where(date_filter(dates)), path, "date", staging)
    return dates


def _drop_old_dates(spark: SparkSession, path: str, as_of: dt.date) -> None:
    """Empty the mart's dates that are older than its two years by now."""
    mart = spark.read.parquet(path)
    old = mart.select("date").distinct().join(recent_years(mart, as_of).select("date").distinct(), "date", "left_anti")
    for (day,) in old.where("date is not null").collect():
        mart.drop("date").limit(0).write.mode("overwrite").parquet(f"{path}/date={day}")


def _write_dimensions(conformed: DataFrame, root: str) -> dict[str, DataFrame]:
    now = dt.datetime.now().replace(microsecond=0)
    dims = {"dim_date": dim_date(conformed), "dim_store": dim_store(conformed, now), "dim_product": dim_product(conformed, now)}
    return {name: write_table(df, f"{root}/{name}") for name, df in dims.items()}
