"""Jobs that keep stored layers small and true: raw compaction and removal of withdrawn items.

Both work out the new rows first, check them, and only then replace partitions
of the stored table; a run that stops half-way is completed by the next.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.functions import canon_code
from stocksight.operators import extract as X
from stocksight.operators.bronze import latest_version, null_safe_key_match, typed_extract
from stocksight.operators.gold import latest_date
from stocksight.plans.extract_job import extract_to_landing
from stocksight.plans.warehouse import date_filter, read_bronze, touched_dates, write_table
from stocksight.schema import BRONZE_COLUMNS, BRONZE_KEY, LANDED_COLUMNS, RAW_SCHEMA, TYPED_COLUMNS
from stocksight.sources import landing as LD
from stocksight.sources.storage import finish_swap, swap_partitions


def first_and_last_loads(raw: DataFrame) -> DataFrame:
    """Of all loads of a record from a file, the first and the last, or the one if there is no other.

    Records are the same if all their texts are, to the letter.  They are dealt out by
    load and business date, which keeps the rows of a load in few tasks.
    """
    record = [c for c in raw.columns if c != "_ingested_at"]
    loads = raw.repartition("_load_dt", "Date").groupBy(*record).agg(F.min("_ingested_at").alias("first"), F.max("_ingested_at").alias("last"))
    return loads.withColumn("_ingested_at", F.explode(F.array_distinct(F.array("first", "last")))).select(raw.columns)


def _fingerprint(raw: DataFrame) -> tuple:
    """How many rows bronze has when built from these raw rows, and the sum of their hashes."""
    hashed = F.xxhash64(*BRONZE_COLUMNS).cast("decimal(38,0)")
    return tuple(latest_version(typed_extract(raw)).agg(F.count("*"), F.sum(hashed)).first())


def compact_raw(spark: SparkSession, raw_path: str, staging: str) -> DataFrame:
    """Drop repeated loads from a raw table partitioned by `_load_dt`; return the table.

    The stored rows are replaced only after the new ones are written in full and
    bronze comes out of them unchanged, else a ValueError is raised.
    """
    finish_swap(spark, raw_path, "_load_dt", staging)
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_SCHEMA.fieldNames())

    def check(compacted: DataFrame) -> None:
        if _fingerprint(raw) != _fingerprint(compacted):
            raise ValueError(f"bronze would change with the compacted rows; {raw_path} was left as it is")

    swap_partitions(first_and_last_loads(raw), raw_path, "_load_dt", staging, check, together=True)
    return spark.read.schema(RAW_SCHEMA).parquet(raw_path).select(*RAW_SCHEMA.fieldNames())


def _complete_requests(judged: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Stores and days of the window of which every requested page arrived."""
    asked = judged.where(F.col("day").between(start, end)).groupBy(canon_code("branch").alias("asked_code"), F.col("day").alias("asked_day"))
    return asked.agg(F.bool_and("ok").alias("complete")).where("complete")


def sync_deletions(
    spark: SparkSession,
    pages: DataFrame,
    directory: DataFrame,
    root: str,
    run_date: dt.date | None = None,
    max_failure_percent: float = 10.0,
) -> DataFrame:
    """Make `root`/bronze hold what a run's extract reports for its window; return bronze.

    Reported rows replace stored ones or are added.  A stored row is withdrawn if its
    store and day were asked for and answered in full, and the answer lacks it; a
    failed request proves nothing.  Rows that did not change keep their lineage, so
    only dates with changes are rewritten and a second run changes nothing.  An
    aborted fetch gate leaves everything as it was.

    Keys withdrawn are listed in `root`/withdrawn, which `build_bronze_incremental`
    takes so that their old raw records do not bring them back.
    """
    bronze, staging = f"{root}/bronze", f"{root}/staging/sync"
    finish_swap(spark, bronze, "date", staging)
    run_date = run_date or latest_date(pages, "run_date")
    run = pages.where(F.col("run_date") == F.lit(run_date))
    judged = X.judged_pages(run)
    if X.fetch_gate(X.request_outcomes(judged), run_date, max_failure_percent).first()["verdict"] != "pass":
        return read_bronze(spark, bronze)
    extract_to_landing(spark, pages, directory, f"{root}/landing", run_date, max_failure_percent=max_failure_percent)
    start, end = X.request_window(today=run_date)
    fetched = F.lit(str(latest_date(run, "fetched_at"))).cast("timestamp_ntz")
    reported = LD.read_landing(spark, f"{root}/landing").where(F.col(LD.PARTITION).between(start, end)).select(
        *LANDED_COLUMNS, F.concat(F.lit("business_date="), LD.PARTITION).alias("_source_file"), F.col(LD.PARTITION).alias("_load_dt"), fetched.alias("_ingested_at"))

    row = lambda name: F.struct(*BRONZE_COLUMNS).alias(name)
    old = read_bronze(spark, bronze).where(F.col("date").between(start, end)).select(row("old"), *BRONZE_KEY)
    new = latest_version(typed_extract(reported)).select(row("new"), *BRONZE_KEY)
    both = old.join(new, null_safe_key_match(old, new, BRONZE_KEY), "full_outer").select("old", "new")
    same = F.struct(*(f"old.{c}" for c in TYPED_COLUMNS)).eqNullSafe(F.struct(*(f"new.{c}" for c in TYPED_COLUMNS)))
    answered = (F.col("old.store_code") == F.col("asked_code")) & (F.col("old.date") == F.col("asked_day"))
    judged_rows = both.join(_complete_requests(judged, start, end), answered, "left").select(
        F.when(F.col("new").isNull() | same, F.col("old")).otherwise(F.col("new")).alias("row"),
        (F.col("new").isNull() & F.col("complete").isNotNull()).alias("gone"), (F.col("new").isNotNull() & ~same).alias("changed"))
    merged = write_table(judged_rows.select("row.*", "gone", "changed"), f"{staging}/merged")

    dates = touched_dates(merged.where("gone or changed"))
    if dates:
        merged.where("gone").select(*BRONZE_KEY, fetched.alias("withdrawn_at")).write.mode("append").parquet(f"{root}/withdrawn")
        kept = merged.where("not gone").where(date_filter(dates)).select(*BRONZE_COLUMNS)
        left = touched_dates(kept)
        if left:
            swap_partitions(kept, bronze, "date", staging)
        for day in set(dates) - set(left):  # no row is left to replace the partition
            kept.drop("date").limit(0).write.mode("overwrite").parquet(f"{bronze}/date={day}")
    return read_bronze(spark, bronze)
