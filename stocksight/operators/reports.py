"""Operational reports over the warehouse layers.

Each report is a DataFrame -> DataFrame function.  Per-series work (runs,
rolling comparisons) uses windows partitioned by a store and item series,
whose size is bounded by the days of history; per-group totals use
aggregations with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import clean_item_name, safe_divide
from stocksight.operators.bronze import HAS_HCC, WINNER_COLUMNS, winner_rank
from stocksight.operators.components import connected_components
from stocksight.operators.silver import dedupe_store_master, join_region
from stocksight.schema import BRONZE_KEY, MASTER_SCHEMAS, TYPED_COLUMNS


def restatement_audit(typed: DataFrame) -> DataFrame:
    """Store-item-days whose raw versions differ in any typed column, with first and surviving sales.

    versions counts distinct typed rows (lineage ignored, NULLs equal); the
    surviving version is the bronze winner and the first is the one ranking
    last in the same order.  Raw is read once: loads are summed up per version,
    then versions per key, both before their shuffle, so a key with very many
    loads or versions never lands whole in one task.
    """
    rest = [c for c in TYPED_COLUMNS if c not in BRONZE_KEY]
    load = winner_rank(["_load_dt", "_ingested_at", HAS_HCC])
    per_version = typed.groupBy(*BRONZE_KEY, *rest).agg(
        F.count("*").alias("_n"), F.min("_ingested_at").alias("_lo"), F.max("_ingested_at").alias("_hi"),
        F.min(load).alias("_best"), F.max(load).alias("_worst"))
    values = winner_rank([c for c in WINNER_COLUMNS if c in rest])
    return (
        per_version.groupBy(*BRONZE_KEY)
        .agg(F.count("*").alias("versions"), F.sum("_n").alias("loads"),
             F.min("_lo").alias("first_ingested_at"), F.max("_hi").alias("last_ingested_at"),
             F.max(F.struct("_worst", values.alias("_v")))["_v"]["sales"].alias("first_sales"),
             F.min(F.struct("_best", values.alias("_v")))["_v"]["sales"].alias("latest_sales"))
        .where("versions > 1")
        .withColumn("sales_change", F.col("latest_sales") - F.col("first_sales"))
    )


def late_arrivals(typed: DataFrame, lookback_days: int = 8) -> DataFrame:
    """Per load date, raw rows ingested more than lookback + 1 days after it, which the incremental lookback misses."""
    delay = F.datediff(F.to_date("_ingested_at"), F.col("_load_dt"))
    late = typed.filter(F.col("_load_dt").isNotNull()).withColumn("_delay", delay).filter(
        F.col("_delay") > lookback_days + 1
    )
    return late.groupBy(F.col("_load_dt").alias("load_dt")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct(F.struct(*BRONZE_KEY)).alias("late_keys"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def store_day_totals(bronze_stores: DataFrame) -> DataFrame:
    """Per (date, store): items reported and sums of sales, purchases, shrinkage and closing value."""
    return bronze_stores.groupBy("date", "store_name").agg(
        F.count(F.lit(1)).alias("item_rows"),
        *[F.sum(c).alias(c) for c in
          ["sales", "sales_cost", "purchase", "purchase_cost", "shrinkage_cost", "closing_cost"]],
    )


def stock_health_by_region(mart: DataFrame) -> DataFrame:
    return mart.groupBy("date", "store_region", "stock_health").agg(F.count(F.lit(1)).alias("rows"))


def critical_items_as_of(mart: DataFrame, as_of: dt.date, top: int = 10) -> DataFrame:
    """Per store, the `top` most urgent Critical items on the as-of date (ties at the cut included)."""
    w = Window.partitionBy("store_name").orderBy(
        F.col("stock_left_in_days").asc_nulls_last(), F.col("name").asc_nulls_last()
    )
    return (
        mart.filter((F.col("date") == F.lit(as_of).cast("date")) & (F.col("stock_health") == "Critical"))
        .withColumn("rank_in_store", F.rank().over(w))
        .filter(F.col("rank_in_store") <= top)
        .select("store_name", "name", "product_key", "closing_balance", "adc_7_days",
                "stock_left_in_days", "suggested_indent", F.col("rank_in_store").cast("int"))
    )


def stockout_runs(bronze_stores: DataFrame) -> DataFrame:
    """Maximal runs of consecutive reported days with closing stock at or below zero, per store and SKU.

    A running count of breaking rows (positive or NULL closing) labels each
    run; the labelling window and the run aggregation share the (store, sku)
    partitioning, so the whole report costs one shuffle.
    """
    df = bronze_stores.filter(F.col("date").isNotNull() & F.col("sku").isNotNull())
    df = df.withColumn("_oos", F.coalesce(F.col("closing_balance") <= 0, F.lit(False)))
    w = Window.partitionBy("store_name", "sku").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    runs = df.withColumn("_run", F.sum(F.when(F.col("_oos"), 0).otherwise(1)).over(w)).filter("_oos")
    return runs.groupBy("store_name", "sku", "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"),
        F.min("closing_balance").alias("min_closing"),
    ).drop("_run")


def dead_stock(resolved: DataFrame) -> DataFrame:
    """Items held (closing > 0) but unsold over the last 28 reported rows (ADC 28 = 0), at their latest report.

    Of the rows of the latest date a dead one counts; one aggregate finds it, so
    no group is gathered in one task.
    """
    dead = F.coalesce((F.col("adc_28_days") == 0) & (F.col("closing_balance") > 0), F.lit(False))
    last = F.max(F.struct("date", dead.alias("dead"), "closing_balance", "closing_cost")).alias("last")
    return (
        resolved.where("date is not null").groupBy("store_name", "name", "sku").agg(last).where("last.dead")
        .select("store_name", "name", "sku", "last.date", "last.closing_balance", "last.closing_cost")
    )


def freezer_overflow(bronze_stores: DataFrame, chest_freezer: DataFrame, freezer_capacity: DataFrame) -> DataFrame:
    """Store-days whose frozen stock needs more litres than the store has.

    Litres per unit count only for names whose non-NULL master values agree;
    a store's capacity is its largest non-NULL value.  Both lookups are
    aggregated masters, broadcast after a size check.
    """
    per_unit = (
        chest_freezer.filter(F.col("frozen_capacity_in_ltr_for_one_unit").isNotNull())
        .groupBy(F.col("item_name").alias("name"))
        .agg(
            F.min("frozen_capacity_in_ltr_for_one_unit").alias("_lo"),
            F.max("frozen_capacity_in_ltr_for_one_unit").alias("_hi"),
        )
        .filter(F.col("name").isNotNull() & (F.col("_lo") == F.col("_hi")))
        .select("name", F.col("_lo").alias("_litres"))
    )
    capacity = (
        freezer_capacity.filter(F.col("available_space_in_ltr").isNotNull() & F.col("outlet_name").isNotNull())
        .groupBy(F.col("outlet_name").alias("store_name"))
        .agg(F.max("available_space_in_ltr").alias("available_litres"))
    )
    df = bronze_stores.filter(F.col("date").isNotNull()).join(per_unit, "name", "inner")
    daily = df.groupBy("date", "store_name").agg(
        F.sum(F.col("closing_balance") * F.col("_litres")).alias("consumed_litres")
    )
    return (
        daily.join(capacity, "store_name", "inner")
        .withColumn("overflow_litres", F.col("consumed_litres") - F.col("available_litres"))
        .filter(F.col("overflow_litres") > 0)
        .select("date", "store_name", "consumed_litres", "available_litres", "overflow_litres")
    )


def indent_due_stores(bronze_stores: DataFrame, indent_cycle: DataFrame, as_of: dt.date) -> DataFrame:
    """Stores reporting on `as_of` whose next indent date (last indent + cycle) is on or before it."""
    day = F.lit(as_of).cast("date")
    stores = bronze_stores.filter(F.col("date") == day).select("store_name").distinct()
    cycles = indent_cycle.filter(
        F.col("last_indent_date").isNotNull() & F.col("indent_cycle").isNotNull()
    ).withColumn("next_indent", F.date_add("last_indent_date", F.col("indent_cycle")))
    return (
        stores.join(cycles, "store_name", "inner")
        .filter(F.col("next_indent") <= day)
        .select("store_name", "last_indent_date", "indent_cycle", "next_indent")
        .distinct()
        .withColumn("days_overdue", F.datediff(day, F.col("next_indent")).cast("int"))
    )


# Bronze key each master is matched on.
MASTER_BRONZE_KEY = {
    "outlet_category": "store_name",
    "freezer_capacity_data": "store_name",
    "indent_cycle_data": "store_name",
    "store_master_data": "store_name",
    "item_category": "name",
    "chest_freezer_data": "name",
}


def master_coverage(bronze_stores: DataFrame, masters: dict[str, DataFrame]) -> DataFrame:
    """Per master, bronze names it does not cover and how many bronze rows they leave without attributes.

    Bronze rows are first counted per name (a partial aggregate), so the anti
    joins run on distinct names only.
    """
    counts = {
        key: bronze_stores.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("bronze_rows"))
        for key in ("store_name", "name")
    }
    parts = []
    for master, key in MASTER_BRONZE_KEY.items():
        m = masters[master]
        first = MASTER_SCHEMAS[master].fields[0].name
        c = counts[key]
        if master == "store_master_data":
            keys = dedupe_store_master(m).select(F.upper("outlet_name").alias("_k")).distinct()
            cond = F.upper(c["key_value"]) == keys["_k"]
        else:
            keys = m.select(F.col(first).alias("_k")).distinct()
            cond = c["key_value"] == keys["_k"]
        miss = c.join(keys, cond, "left_anti")
        parts.append(miss.select(F.lit(master).alias("master"), "key_value", "bronze_rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def duplicate_master_keys(masters: dict[str, DataFrame]) -> DataFrame:
    """Master keys on more than one row, with the number of distinct full rows (1 = pure repeats)."""
    parts = []
    for master, m in masters.items():
        first = MASTER_SCHEMAS[master].fields[0].name
        key = F.upper(F.trim(first)) if master == "store_master_data" else F.col(first)
        parts.append(
            m.groupBy(key.cast("string").alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct(F.struct(*[F.col(c) for c in m.columns])).alias("distinct_rows"),
            )
            .filter("row_count > 1")
            .select(F.lit(master).alias("master"), "key_value", "row_count", "distinct_rows")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def sku_name_conflicts(bronze: DataFrame) -> DataFrame:
    """Raw item names reported with more than one SKU, with the sorted distinct SKUs."""
    distinct_pairs = bronze.filter(F.col("name").isNotNull() & F.col("sku").isNotNull()).select(
        "name", "sku").distinct()
    return (
        distinct_pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("sku_count"), F.array_sort(F.collect_list("sku")).alias("skus"))
        .filter("sku_count > 1")
    )


def top_sellers_by_region(bronze_stores: DataFrame, outlet_category: DataFrame, top: int = 10) -> DataFrame:
    """Top items by units sold per region and month (rank with gaps, ties at the cut kept)."""
    df = join_region(bronze_stores.filter(F.col("date").isNotNull()), outlet_category)
    units = (
        df.groupBy("store_region", F.trunc("date", "month").alias("month"), "name")
        .agg(F.sum("sales").alias("units"))
        .filter(F.col("units").isNotNull())
    )
    w = Window.partitionBy("store_region", "month").orderBy(F.col("units").desc(), F.col("name").asc_nulls_last())
    return (
        units.withColumn("sales_rank", F.rank().over(w))
        .filter(F.col("sales_rank") <= top)
        .select("store_region", "month", "name", "units", F.col("sales_rank").cast("int"))
    )


def shrinkage_by_store_month(bronze_stores: DataFrame) -> DataFrame:
    """Shrinkage quantity and value per store and month, and its ratio to sales value."""
    return (
        bronze_stores.filter(F.col("date").isNotNull())
        .groupBy("store_name", F.trunc("date", "month").alias("month"))
        .agg(F.sum("shrinkage").alias("shrinkage"), F.sum("shrinkage_cost").alias("shrinkage_cost"),
             F.sum("sales_cost").alias("sales_cost"))
        .withColumn("shrink_ratio", safe_divide("shrinkage_cost", "sales_cost"))
    )


def adc_backtest(adc_rows: DataFrame, horizon: int = 7) -> DataFrame:
    """How well ADC 7 predicts the mean sales of the next `horizon` reported rows, per store.

    Scored rows have a full horizon of later rows in their series and non-NULL
    forecast and outcome.  The forward frame reuses the ADC's series order.
    """
    order = [F.col("date").asc_nulls_last(), F.col("sku").asc_nulls_last()]
    ahead = Window.partitionBy("store_name", "name").orderBy(*order).rowsBetween(1, horizon)
    framed = adc_rows.withColumn("_later", F.count(F.lit(1)).over(ahead)).withColumn(
        "_realized", F.avg("sales").over(ahead))
    scored = (
        framed
        .filter((F.col("_later") == horizon) & F.col("adc_7_days").isNotNull() & F.col("_realized").isNotNull())
        .withColumn("_err", F.col("adc_7_days") - F.col("_realized"))
    )
    return scored.groupBy("store_name").agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.avg(F.abs("_err")).alias("mean_abs_error"),
        F.avg("_err").alias("bias"),
    )


def approx_distinct_items(bronze_stores: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct SKUs per store and month from mergeable HLL sketches.

    The sketch is exact while a group holds few distinct values and within
    about 1% (one standard error) beyond; sketches merge map-side, so no
    (store, month, sku) shuffle is needed.
    """
    df = bronze_stores.filter(F.col("date").isNotNull() & F.col("sku").isNotNull())
    return df.groupBy("store_name", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("sku").cast("string"), lg_k)).alias("estimated_items"),
    )


def approx_cover_percentiles(cover: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days of cover per (date, region), nearest-rank values."""
    df = cover.filter(F.col("cover_days").isNotNull())
    return df.groupBy("date", "store_region").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("cover_days", [0.5, 0.9], accuracy).alias("_p"),
    ).select("date", "store_region", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def product_identity_components(bronze: DataFrame) -> DataFrame:
    """Connected components of the SKU - cleaned-name graph; one row per SKU, labelled by the smallest SKU.

    Each name links its SKUs to the smallest of them, which leaves the
    components as they are; a chain of any length takes few rounds.
    """
    edges = (
        bronze.filter(F.col("sku").isNotNull() & F.col("name").isNotNull())
        .select("sku", clean_item_name(F.col("name")).alias("node_name"))
        .distinct()
        .checkpoint()
    )
    least = edges.groupBy("node_name").agg(F.min("sku").alias("least"))
    labels = connected_components(edges.join(least, "node_name").select("sku", "least")).select(
        F.col("node").alias("sku"), F.col("component").alias("label"))
    sizes = edges.join(labels, "sku").groupBy("label").agg(
        F.count_distinct("sku").alias("component_skus"),
        F.count_distinct("node_name").alias("component_names"),
    )
    return labels.join(sizes, "label").select(
        "sku", F.col("label").alias("component_sku"), "component_skus", "component_names"
    )


def bronze_diff(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Keys (NULL-safe) where two bronze builds differ in any column, or exist on one side only."""
    cols = [c for c in incremental.columns]
    a = incremental.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.struct(*cols).alias("_a"))
    b = full.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.struct(*cols).alias("_b"))
    on = reduce(lambda x, y: x & y, [a[f"a_{k}"].eqNullSafe(b[f"b_{k}"]) for k in BRONZE_KEY])
    j = a.join(b, on, "full_outer")
    differs = F.col("_a").isNull() | F.col("_b").isNull() | ~F.col("_a").eqNullSafe(F.col("_b"))
    return j.filter(differs).select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in BRONZE_KEY],
        F.col("_a").isNotNull().alias("in_incremental"),
        F.col("_b").isNotNull().alias("in_full"),
        F.col("a__ingested_at").alias("incremental_ingested_at"),
        F.col("b__ingested_at").alias("full_ingested_at"),
    )
