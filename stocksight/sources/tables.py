"""Readers for the warehouse's input tables, each with a declared schema.

`data_dir` is a folder holding one Parquet dataset per table
(`stock_raw.parquet`, `activity_pages.parquet`, the six masters, ...).
Explicit schemas mean no inference pass over the data and a stable plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocksight.schema import DIRECTORY_SCHEMA, MASTER_SCHEMAS, PAGES_SCHEMA, RAW_SCHEMA
from stocksight.sources.storage import table_path


def read_stock_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only raw layer: 37 landed text columns plus lineage."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "stock_raw"))


def read_activity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded API responses, one row per page fetched."""
    return spark.read.schema(PAGES_SCHEMA).parquet(table_path(data_dir, "activity_pages"))


def read_branch_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store list as the API returned it."""
    return spark.read.schema(DIRECTORY_SCHEMA).parquet(table_path(data_dir, "branch_directory"))


def read_master(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One master spreadsheet read as is, with its declared schema; nothing dropped or trimmed."""
    return spark.read.schema(MASTER_SCHEMAS[name]).format(fmt).load(location)


def read_masters(
    spark: SparkSession,
    data_dir: str | None = None,
    locations: dict[str, str] | None = None,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """The six masters, from `locations` (name -> path) or else `data_dir/<name>.parquet`."""
    out = {}
    for name in MASTER_SCHEMAS:
        loc = (locations or {}).get(name) or table_path(data_dir, name)
        out[name] = read_master(spark, loc, name, fmt)
    return out
