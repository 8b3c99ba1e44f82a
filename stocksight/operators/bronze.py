"""Bronze: type raw records and keep one version per business key.

Raw rows arrive many times: whole-row repeats within a load, unchanged reloads
on later days, and restatements that change sales and closing stock.  Bronze
keeps one row per (date, store_name, sku), NULLs equal, chosen by a total
order so reruns and any partitioning give the same winner.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocksight.functions.parse import finite, parsed_number, strict_iso_date, to_sku
from stocksight.schema import (
    BRONZE_COLUMNS,
    BRONZE_KEY,
    LANDED_COLUMNS,
    LINEAGE_COLUMNS,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
    TYPED_COLUMNS,
    TYPED_MEASURES,
    snake,
)

HAS_HCC = "has_house_consumed_cost"


def _typed(c: str) -> Column:
    """A landed field as its type; measures still need `finite`."""
    if c == "Date":
        return strict_iso_date(F.col(c))
    if c == "SKU":
        return to_sku(F.col(c))
    return parsed_number(F.col(c)) if c in MEASURE_COLUMNS else F.col(c)


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split its code for rows of many columns.

    Java never compiles a method of over 8,000 bytes, and one that handles all
    columns of a row is longer: it would run many times slower.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def typed_extract(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: strict ISO date, decimal SKU, finite doubles, text unchanged.

    `has_house_consumed_cost` records whether the raw field was present at all,
    even when it does not parse; the winner order prefers complete payloads.
    """
    compile_wide_rows(raw.sparkSession)
    cols = [_typed(c).alias(snake(c)) for c in LANDED_COLUMNS]
    assert set(TEXT_COLUMNS) <= set(LANDED_COLUMNS)
    # Two projections: each text is cast once, then the finite check reads the
    # cast value (Spark does not re-inline a non-trivial expression used twice).
    parsed = raw.select(
        *cols,
        *[F.col(c) for c in LINEAGE_COLUMNS],
        F.col("House_Consumed_Cost").isNotNull().alias(HAS_HCC),
    )
    return parsed.select(*[finite(c).alias(c) if c in TYPED_MEASURES else F.col(c) for c in parsed.columns])


def lost_values(raw: DataFrame) -> DataFrame:
    """Every text that typing turns into NULL, by landed column, with its rows and first and last ingestion.

    One pass: a row yields its lost texts alone, so clean rows cost no shuffle.
    """
    columns = ["Date", "SKU", *MEASURE_COLUMNS]
    typed = raw.select(*columns, "_ingested_at", *(_typed(c).alias(f"typed_{c}") for c in columns))
    value = lambda c: finite(f"typed_{c}") if c in MEASURE_COLUMNS else F.col(f"typed_{c}")
    lost = [F.when(F.col(c).isNotNull() & value(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in columns]
    each = typed.select("_ingested_at", F.explode(F.array_compact(F.array(*lost))).alias("lost")).select("lost.*", "_ingested_at")
    return each.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("raw_rows"), F.min("_ingested_at").alias("first_ingested_at"), F.max("_ingested_at").alias("last_ingested_at"))


# The order in which versions of a key are preferred: newest load first, newest
# ingestion, the complete payload, then every other typed column and the source
# file, which make the order total.
NEWEST_FIRST = ["_load_dt", "_ingested_at"]
WINNER_COLUMNS = [*NEWEST_FIRST, HAS_HCC, "store_code", *(c for c in TYPED_COLUMNS if c not in BRONZE_KEY and c != "store_code"), "_source_file"]


def winner_order() -> list[Column]:
    """The preferred version comes first; NULLs come before values."""
    return [F.col(c).desc_nulls_first() if c in (*NEWEST_FIRST, HAS_HCC) else F.col(c).asc_nulls_first() for c in WINNER_COLUMNS]


def winner_rank(columns: list[str]) -> Column:
    """Columns, in the order of WINNER_COLUMNS, as one value that is least for the preferred version, for use in aggregates."""
    def term(c: str) -> Column:
        if c in NEWEST_FIRST:  # the time from it to a fixed day is shorter the newer it is
            return F.lit("1970-01-01").cast("date" if c == "_load_dt" else "timestamp_ntz") - F.col(c)
        return ~F.col(c) if c == HAS_HCC else F.col(c)

    return F.struct(*(term(c).alias(c) for c in columns))


def latest_version(typed: DataFrame, keep_flag: bool = False, dealt_by: str = "date") -> DataFrame:
    """One row per (date, store_name, sku), NULLs equal, the first by `winner_order`.

    Rows are dealt out by date, which keeps the versions of a key together, needs no
    sort before the shuffle, and leaves each date in one task, ready to be
    written to a table partitioned by date.  Dealt out by `store_name`, the rows
    of a store are in one task instead, ready for its averages.
    """
    w = Window.partitionBy(*BRONZE_KEY).orderBy(*winner_order())
    out = typed.repartition(dealt_by).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    cols = BRONZE_COLUMNS + ([HAS_HCC] if keep_flag else [])
    return out.select(*cols)


def lookback_filter(raw: DataFrame, newest_load: object | None, days: int = 8) -> DataFrame:
    """Raw rows loaded on or after `newest_load - days`; NULL load dates never pass.

    `newest_load` is the newest `_load_dt` already in bronze, passed as a value
    so the predicate is a literal that prunes load-date partitions.  With no
    bronze yet (None), every row passes.
    """
    if newest_load is None:
        return raw
    bound = F.date_sub(F.lit(newest_load).cast("date"), days)
    return raw.filter(F.col("_load_dt") >= bound)


def null_safe_key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def without_withdrawn(typed: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
    """Typed rows but for those ingested no later than their key was withdrawn."""
    if withdrawn is None:
        return typed
    last = withdrawn.groupBy(*BRONZE_KEY).agg(F.max("withdrawn_at").alias("withdrawn_at"))
    return typed.join(last, null_safe_key_match(typed, last, BRONZE_KEY) & (typed["_ingested_at"] <= last["withdrawn_at"]), "left_anti")


def merge_upsert(target: DataFrame | None, batch: DataFrame, keys: list[str] = BRONZE_KEY) -> DataFrame:
    """Batch rows, plus target rows whose key (NULL-safe) is not in the batch.

    Nothing is deleted and applying the same batch again gives the same rows.
    The batch must already hold one row per key.
    """
    if target is None:
        return batch
    batch_keys = batch.select(*keys)
    kept = target.join(batch_keys, null_safe_key_match(target, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def exclude_stores(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Drop rows with no store name or a placeholder store name (exact comparison)."""
    from stocksight.schema import EXCLUDED_STORE_NAMES

    names = EXCLUDED_STORE_NAMES if names is None else names
    return df.filter(F.col("store_name").isNotNull() & ~F.col("store_name").isin(*names))
