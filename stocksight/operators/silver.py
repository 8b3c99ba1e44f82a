"""Silver: enrich bronze with master attributes and rolling consumption.

Masters are spreadsheets keyed on names and are not unique: a repeated key
multiplies the rows it matches, and every combination is kept, as the
warehouse has always done.  Only the store master is deduplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocksight.functions import name_key
from stocksight.schema import MASTER_ATTRIBUTES, RESOLVED_COLUMNS

# The product key of a row's name.  It follows from the name, so a window over both has the same rows.
SERIES = "_series"


def dedupe_store_master(master: DataFrame) -> DataFrame:
    """One row per upper(trim(outlet_name)), preferring a real city.

    Order within a name: a city other than '#ERROR!' (after trimming) first,
    so a NULL city beats '#ERROR!'; then city ascending with NULL last; then
    the other columns ascending, NULL last, to make the choice total.
    """
    w = Window.partitionBy(F.upper(F.trim("outlet_name"))).orderBy(
        F.when(F.trim("city") == "#ERROR!", 1).otherwise(0),
        F.col("city").asc_nulls_last(),
        F.col("outlet_name").asc_nulls_last(),
        F.col("mode").asc_nulls_last(),
        F.col("field_coach").asc_nulls_last(),
        F.col("area_coach").asc_nulls_last(),
        F.col("state").asc_nulls_last(),
    )
    return (
        master.withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("outlet_name", "mode", "field_coach", "area_coach", "city", "state")
    )


def join_region(df: DataFrame, outlet_category: DataFrame) -> DataFrame:
    """Exact store name -> store_region (the master's location)."""
    m = outlet_category.select(F.col("store_name").alias("_k"), F.col("location").alias("store_region"))
    return df.join(m, df["store_name"] == m["_k"], "left").drop("_k")


def join_item_category(df: DataFrame, item_category: DataFrame) -> DataFrame:
    """Exact raw item name -> criticality, frozen_ambient, case_size."""
    m = item_category.select(F.col("name").alias("_k"), "criticality", "frozen_ambient", "case_size")
    return df.join(m, df["name"] == m["_k"], "left").drop("_k")


def join_item_volume(df: DataFrame, chest_freezer: DataFrame) -> DataFrame:
    """Exact raw item name -> litres of freezer space per unit."""
    m = chest_freezer.select(F.col("item_name").alias("_k"), "frozen_capacity_in_ltr_for_one_unit")
    return df.join(m, df["name"] == m["_k"], "left").drop("_k")


def join_freezer_capacity(df: DataFrame, freezer_capacity: DataFrame) -> DataFrame:
    """Exact store name -> available freezer litres."""
    m = freezer_capacity.select(F.col("outlet_name").alias("_k"), "available_space_in_ltr")
    return df.join(m, df["store_name"] == m["_k"], "left").drop("_k")


def join_store_master(df: DataFrame, store_master: DataFrame, deduped: bool = False,
                      trim_keys: bool = False) -> DataFrame:
    """Case-insensitive but untrimmed store name -> outlet type, coaches, city, state.

    The master is deduplicated on the trimmed name but matched untrimmed, so a
    padded winning row matches nothing; each name keeps one row, so no bronze
    row is multiplied.  `trim_keys` matches on the trimmed names instead, so a
    padded winner still matches.
    """
    m = store_master if deduped else dedupe_store_master(store_master)
    norm = (lambda c: F.upper(F.trim(c))) if trim_keys else F.upper
    m = m.select(
        norm(F.col("outlet_name")).alias("_k"),
        F.col("mode").alias("outlet_type"),
        "field_coach", "area_coach", "city", "state",
    )
    return df.join(m, norm(df["store_name"]) == m["_k"], "left").drop("_k")


def dedupe_master(master: DataFrame) -> DataFrame:
    """One row per exact first-column key, the smallest row by all columns (NULLs last): a total, stable pick."""
    key = master.columns[0]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in master.columns])
    return master.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def join_indent_cycle(df: DataFrame, indent_cycle: DataFrame) -> DataFrame:
    """Exact store name -> last indent date and indent cycle length (days)."""
    m = indent_cycle.select(F.col("store_name").alias("_k"), "last_indent_date", "indent_cycle")
    return df.join(m, df["store_name"] == m["_k"], "left").drop("_k")


def adc_window(frame_rows: int, ties: list[str] | None = None) -> Window:
    """Per store and raw item name, by date then SKU (NULLs last), the row and the rows before it.

    `ties` orders rows that share store, item, date and SKU (copies a repeated
    master key fans out), so each copy gets the same averages on every run.
    """
    order = [F.col("date").asc_nulls_last(), F.col("sku").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in ties or []]
    return Window.partitionBy("store_name", "name", SERIES).orderBy(*order).rowsBetween(-(frame_rows - 1), 0)


def by_store(df: DataFrame) -> DataFrame:
    """Rows dealt out by store.

    Averages, and the removal of exact duplicates after them, find their rows
    together and shuffle no more.  Done before the masters are attached, it
    moves neither their attributes nor the copies that they make.  Rows of one
    store share many texts, so they are shuffled in fewer bytes than by item.
    """
    return df.repartition("store_name")


def rolling_adc(df: DataFrame, windows: tuple[int, int] = (7, 28)) -> DataFrame:
    """Average daily consumption: mean non-NULL sales over the last 7 and 28 observed rows.

    Frames count rows, not days, so gaps are skipped and short frames at the
    start are allowed.  Both frames share one ordering, so Spark plans one
    shuffle, one sort and one window operator for the pair.  Master
    attributes present on the rows break ties between fanned-out copies.

    A series is one window partition, i.e. one task; it is bounded by the days
    of history times the SKUs that share its item name.
    """
    short, long_ = windows
    ties = [c for c in MASTER_ATTRIBUTES if c in df.columns]
    return df.withColumn(SERIES, name_key(F.col("name"))).withColumn(
        "adc_7_days", F.avg("sales").over(adc_window(short, ties))).withColumn(
        "adc_28_days", F.avg("sales").over(adc_window(long_, ties))
    ).drop(SERIES)


def attach_masters(df: DataFrame, masters: dict[str, DataFrame], dedupe_masters: bool = False,
                   trim_keys: bool = False) -> DataFrame:
    """The attributes of all six masters; the options are those of `resolve`."""
    if dedupe_masters:
        masters = {n: (m if n == "store_master_data" else dedupe_master(m)) for n, m in masters.items()}
    df = join_region(df, masters["outlet_category"])
    df = join_item_category(df, masters["item_category"])
    df = join_item_volume(df, masters["chest_freezer_data"])
    df = join_freezer_capacity(df, masters["freezer_capacity_data"])
    df = join_store_master(df, masters["store_master_data"], trim_keys=trim_keys)
    return join_indent_cycle(df, masters["indent_cycle_data"])


def resolve(bronze: DataFrame, masters: dict[str, DataFrame], dedupe_masters: bool = False,
            trim_keys: bool = False, together: bool = False) -> DataFrame:
    """Bronze rows with a store name, the six master attributes, then ADC 7 and 28.

    By default repeated master keys multiply rows, as the warehouse always
    did; `dedupe_masters` keeps one row per key of every master first, so no
    row is multiplied.  `trim_keys` matches the store master on trimmed names.
    `together` says that each store's rows are in one task already.
    """
    df = bronze.filter(F.col("store_name").isNotNull())
    df = attach_masters(df if together else by_store(df), masters, dedupe_masters, trim_keys)
    df = rolling_adc(df)
    assert all(c in df.columns for c in MASTER_ATTRIBUTES)
    return df.select(*RESOLVED_COLUMNS)
