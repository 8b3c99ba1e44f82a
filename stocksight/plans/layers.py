"""Layer plans over the input tables, composed lazily.

Each function returns the logical plan of one warehouse layer built from the
tables in `data_dir`; nothing runs until an action.  The writing jobs in
`stocksight.plans.warehouse` materialise the same plans layer by layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.functions import strict_iso_date
from stocksight.operators.bronze import exclude_stores, latest_version, typed_extract
from stocksight.operators.conform import conformed_distinct
from stocksight.operators.gold import inventory_summary
from stocksight.operators.silver import resolve
from stocksight.policy import DEFAULT_POLICY, Policy
from stocksight.schema import EXCLUDED_STORE_NAMES
from stocksight.sources.tables import read_masters, read_stock_raw


def bronze_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record typed, newest version per (date, store_name, sku)."""
    return latest_version(typed_extract(read_stock_raw(spark, data_dir)))


def bronze_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of real stores (placeholders and NULL names dropped)."""
    return exclude_stores(bronze_full(spark, data_dir))


def resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with master attributes and averages; wide rows are shuffled once, by store, for all steps up to `conformed`."""
    bronze = latest_version(typed_extract(read_stock_raw(spark, data_dir)), dealt_by="store_name")
    return resolve(bronze, read_masters(spark, data_dir), together=True)


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformed_distinct(resolved(spark, data_dir))


def default_as_of(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The newest business date of the conformed table, read straight off raw.

    Version selection keeps every key's date, left joins and `distinct` keep
    every row's date, so the newest conformed date is the newest valid date
    among raw rows of real stores: one scan with a partial aggregate instead of
    the whole silver plan.
    """
    raw = read_stock_raw(spark, data_dir)
    real = F.col("Store_Name").isNotNull() & ~F.col("Store_Name").isin(*EXCLUDED_STORE_NAMES)
    return raw.filter(real).agg(F.max(strict_iso_date("Date"))).first()[0]


def mart(spark: SparkSession, data_dir: str, as_of: dt.date | None = None,
         policy: Policy = DEFAULT_POLICY) -> DataFrame:
    as_of = as_of or default_as_of(spark, data_dir)
    return inventory_summary(conformed(spark, data_dir), as_of, policy)
