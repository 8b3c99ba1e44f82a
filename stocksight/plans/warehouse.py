"""Jobs that write the warehouse layers.

Bronze is partitioned by business date, so an incremental run rewrites only
the dates its batch touches.  Silver and gold are full rebuilds.  Every job
reads back what it wrote, which also cuts the lineage of the next layer.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocksight.operators.bronze import (
    latest_version,
    lookback_filter,
    merge_upsert,
    typed_extract,
    without_withdrawn,
)
from stocksight.operators.checks import ChecksFailed, check_not_null, check_unique
from stocksight.operators.conform import conformed_distinct
from stocksight.operators.gold import (
    dim_date,
    dim_product,
    dim_store,
    fact_item_balance,
    inventory_summary,
    latest_date,
)
from stocksight.operators.silver import by_store, resolve
from stocksight.policy import DEFAULT_POLICY, Policy
from stocksight.schema import BRONZE_COLUMNS, BRONZE_KEY, SKU_TYPE
from stocksight.sources.storage import finish_swap, is_empty, read_parquet_or_none, swap_partitions

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType() if c in ("date", "_load_dt") else
            SKU_TYPE if c == "sku" else
            T.TimestampNTZType() if c == "_ingested_at" else
            T.DoubleType() if c not in ("store_name", "store_code", "branch_labels", "type", "category", "name",
                                        "measuring_unit", "activity", "_source_file") else
            T.StringType(),
        )
        for c in BRONZE_COLUMNS
    ]
)


def write_partitioned_by_date(df: DataFrame, path: str, together: bool = False) -> None:
    """Write a whole table partitioned by `date`; `together` says that each date is in one task already."""
    (df if together else df.hint("rebalance", "date")).write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "static").partitionBy("date").parquet(path)


def read_bronze(spark: SparkSession, path: str, extra: list[str] | None = None) -> DataFrame | None:
    """Read a bronze table with its declared schema (`extra` names boolean side columns), or None."""
    schema = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(c, T.BooleanType()) for c in extra or []])
    df = read_parquet_or_none(spark, path, schema)
    if df is None:
        return None
    return df.select(*BRONZE_COLUMNS, *(extra or []))


def build_bronze_full(spark: SparkSession, raw: DataFrame, bronze_path: str) -> DataFrame:
    """First load or full refresh: type every raw row, keep the newest version per key, overwrite bronze."""
    write_partitioned_by_date(latest_version(typed_extract(raw)), bronze_path, together=True)
    return read_bronze(spark, bronze_path)


def touched_dates(batch: DataFrame) -> list:
    """Distinct business dates of a batch: at most one per calendar day of history."""
    return [r[0] for r in batch.select("date").distinct().collect()]


def date_filter(dates: list):
    """A literal predicate on `date` (NULL-aware) that prunes date partitions."""
    real = [d for d in dates if d is not None]
    cond = F.col("date").isin(*real) if real else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return cond


def build_bronze_incremental(
    spark: SparkSession,
    raw: DataFrame,
    bronze_path: str,
    staging_path: str,
    lookback_days: int = 8,
    full_refresh: bool = False,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Upsert raw rows loaded within the lookback into bronze; nothing is deleted.

    `withdrawn` lists keys with the time (`withdrawn_at`) at which the source no
    longer had them; records ingested up to then are passed over.

    `full_refresh` rebuilds bronze from all raw rows instead, which also picks
    up restatements older than the lookback.

    The lookback bound is the newest load date already in bronze minus
    `lookback_days`, applied as a literal so load-date partitions prune.  Per
    key (NULL-safe) the batch winner replaces the stored row or is inserted.
    With no bronze, or an empty one, this is a full build.  Rerunning the same
    batch gives the same table.
    """
    finish_swap(spark, bronze_path, "date", staging_path)
    target = read_bronze(spark, bronze_path)
    if full_refresh or is_empty(target):
        write_partitioned_by_date(latest_version(without_withdrawn(typed_extract(raw), withdrawn)), bronze_path, together=True)
        return read_bronze(spark, bronze_path)
    newest = latest_date(target, "_load_dt")
    if newest is None:
        return target  # no stored load date: nothing falls inside the lookback
    batch = latest_version(without_withdrawn(typed_extract(lookback_filter(raw, newest, lookback_days)), withdrawn))
    return merge_batch(spark, bronze_path, batch, staging_path)


def upsert_by_rank(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Per key, keep whichever of the stored and incoming versions ranks higher by the winner order.

    Both sides carry the completeness flag the order needs, so the result does
    not depend on batch boundaries or arrival order, and replaying a batch is
    harmless.
    """
    both = incoming if stored is None else stored.unionByName(incoming)
    return latest_version(both, keep_flag=True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Full rebuild of a table: overwrite, then read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


CONFORMED_UNIQUE_KEY = ["date_key", "store_key", "product_key", "sku"]


def declared_checks(conformed: DataFrame, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The warehouse's declared checks: grain uniqueness on conformed and not-null keys on five tables."""
    unique = check_unique(conformed, CONFORMED_UNIQUE_KEY).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique").alias("check"),
        F.lit("conformed_distinct").alias("table_name"),
        F.lit(",".join(CONFORMED_UNIQUE_KEY)).alias("column_list"),
        F.col("failures").cast("long"),
    )
    keys = ["date_key", "store_key", "product_key"]
    nulls = check_not_null([
        ("conformed_distinct", conformed, keys),
        ("fact_item_balance", fact, keys),
        ("dim_date", dims["dim_date"], ["date_key"]),
        ("dim_store", dims["dim_store"], ["store_key"]),
        ("dim_product", dims["dim_product"], ["product_key"]),
    ]).select(
        F.lit("not_null").alias("check"), "table_name",
        F.col("column_name").alias("column_list"), F.col("null_rows").alias("failures"),
    )
    return unique.unionByName(nulls).withColumn("passed", F.col("failures") == 0)


def build_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    masters: dict[str, DataFrame],
    root: str,
    as_of: dt.date | None = None,
    policy: Policy = DEFAULT_POLICY,
    run_ts: dt.datetime | None = None,
    publish_on_failure: bool = True,
    full_refresh: bool = False,
    dedupe_masters: bool = False,
    trim_keys: bool = False,
    clean_names_first: bool = False,
) -> DataFrame:
    """The daily modelling run; returns the check report and raises `ChecksFailed` after it on failure.

    bronze (incremental when it exists) -> resolved -> conformed, each written;
    the declared checks run on conformed and on the gold plans before gold is
    published; the report is written; gold is written (unless
    `publish_on_failure` is False and a check failed); then a failed check
    fails the job.  The remaining flags are opt-in corrections passed to the
    layers (see `build_bronze_incremental`, `resolve`, `conformed_distinct`).
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    root = root.rstrip("/")
    bronze = build_bronze_incremental(spark, raw, f"{root}/bronze/item_balance", f"{root}/staging/bronze",
                                      full_refresh=full_refresh)
    resolved = write_table(resolve(bronze, masters, dedupe_masters, trim_keys), f"{root}/silver/resolved")
    conformed = write_table(conformed_distinct(by_store(resolved), clean_names_first), f"{root}/silver/conformed")
    as_of = as_of or latest_date(conformed)
    gold = {
        "fact_item_balance": fact_item_balance(conformed),
        "dim_date": dim_date(conformed),
        "dim_store": dim_store(conformed, run_ts),
        "dim_product": dim_product(conformed, run_ts),
        "inventory_summary": inventory_summary(conformed, as_of, policy),
    }
    report = write_table(declared_checks(conformed, gold["fact_item_balance"], gold), f"{root}/checks/report")
    failed = report.filter(~F.col("passed")).count()
    if not failed or publish_on_failure:
        for name, df in gold.items():
            write_table(df, f"{root}/gold/{name}")
    if failed:
        raise ChecksFailed(f"{failed} declared check(s) failed", f"{root}/checks/report")
    return report


def materialize_layers(
    spark: SparkSession,
    bronze: DataFrame,
    masters: dict[str, DataFrame],
    root: str,
    as_of: dt.date | None = None,
    policy: Policy = DEFAULT_POLICY,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Write the two silver and five gold tables as full rebuilds; report rows read back per table."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    root = root.rstrip("/")
    written = []
    resolved = write_table(resolve(bronze, masters), f"{root}/silver/resolved")
    written.append(("silver", "build_resolved", resolved))
    conformed = write_table(conformed_distinct(by_store(resolved)), f"{root}/silver/conformed_distinct")
    written.append(("silver", "conformed_distinct", conformed))
    as_of = as_of or latest_date(conformed)
    for name, df in {
        "fact_item_balance": fact_item_balance(conformed),
        "dim_date": dim_date(conformed),
        "dim_store": dim_store(conformed, run_ts),
        "dim_product": dim_product(conformed, run_ts),
        "inventory_summary": inventory_summary(conformed, as_of, policy),
    }.items():
        written.append(("gold", name, write_table(df, f"{root}/gold/{name}")))
    counts = [(layer, name, df.count()) for layer, name, df in written]
    schema = "layer string, table_name string, rows bigint"
    return spark.createDataFrame(counts, schema)


def merge_batch(spark: SparkSession, target_path: str, batch: DataFrame, staging_path: str) -> DataFrame:
    """Upsert a batch (one row per key) into a date-partitioned table, rewriting only the dates it touches.

    Keys match NULL-safely; matching target rows are replaced, new keys are
    inserted and nothing is deleted.  Applying the same batch again gives the
    same table.  Without a target, the batch becomes the table.
    """
    finish_swap(spark, target_path, "date", staging_path)
    target = read_bronze(spark, target_path)
    batch = batch.persist()
    dates = touched_dates(batch)
    if target is None:
        write_partitioned_by_date(batch, target_path)
    elif dates:
        stored = target.filter(date_filter(dates))
        swap_partitions(merge_upsert(stored, batch, BRONZE_KEY), target_path, "date", staging_path)
    batch.unpersist()
    return read_bronze(spark, target_path)
