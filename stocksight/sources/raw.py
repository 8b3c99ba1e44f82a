"""Raw layer: landed files packed into a semi-structured payload, append-only.

Each landed record becomes a VARIANT payload, so a field added upstream is
kept instead of failing the load, plus three lineage columns: the source file
(relative to the landing root), the load date parsed from a
`business_date=YYYY-MM-DD` folder in its path (NULL for the early flat
layout), and the ingestion time.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.schema import LANDED_COLUMNS, LINEAGE_COLUMNS
from stocksight.sources.storage import read_parquet_or_none

LOAD_DATE_PATTERN = r"business_date=(\d{4}-\d{2}-\d{2})"


def _strip_scheme(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            return path[len(scheme):]
    return path


def relative_source(file_path: Column, root: str) -> Column:
    """The part of a file URI after the landing root folder."""
    marker = _strip_scheme(root).rstrip("/") + "/"
    pos = F.instr(file_path, marker)
    return F.when(pos > 0, F.substring_index(file_path, marker, -1)).otherwise(file_path)


def load_date(source: Column) -> Column:
    """Load date from a business_date=YYYY-MM-DD folder in the path, else NULL."""
    return F.try_to_date(F.nullif(F.regexp_extract(source, LOAD_DATE_PATTERN, 1), F.lit("")), "yyyy-MM-dd")


def payload_rows(files: DataFrame, root: str, ingested_at: Column) -> DataFrame:
    """Pack every field of landed rows into a payload and stamp lineage.

    `files` must expose `_metadata`, i.e. come straight from a file scan.
    """
    fields = [c for c in files.columns]
    source = relative_source(F.col("_metadata.file_path"), root)
    return files.select(
        F.to_variant_object(F.struct(*[F.col(f"`{c}`") for c in fields])).alias("payload"),
        source.alias("_source_file"),
        load_date(source).alias("_load_dt"),
        ingested_at.alias("_ingested_at"),
    )


def scan_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every Parquet file under `root`, at any depth, with the union of their columns."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("mergeSchema", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(root)
    )


def ingest_raw(spark: SparkSession, root: str, raw_path: str, ingested_at: dt.datetime) -> None:
    """Append every landed file under `root` to the raw table; files seen before are loaded again."""
    rows = payload_rows(scan_landing(spark, root), root, F.lit(str(ingested_at)).cast("timestamp_ntz"))
    rows.write.mode("append").partitionBy("_load_dt").parquet(raw_path)


def load_files(spark: SparkSession, files: list[str], root: str, table: str, load: str, ingested_at: dt.datetime | None = None) -> None:
    """Append landed files to a raw table that bulk loads and streams share, each file once.

    `root` is the landing folder that source paths are relative to.  The table has
    a folder for each load and keeps a list of the files in it.  Files of
    other loads are left out, and a load that is repeated under its name, after a
    failure for example, replaces itself.  Whole records are kept, so fields
    that are new in a file need no change of the table.
    """
    listed = spark.createDataFrame([(f,) for f in files], "path string").select(relative_source(F.col("path"), root).alias("_source_file"), "path")
    known = read_parquet_or_none(spark, f"{table}/files", "_source_file string, load string")
    if known is not None:
        listed = listed.join(known.where(F.col("load") != load), "_source_file", "left_anti")
    new = [r["path"] for r in listed.collect()]  # no more than were passed in
    if not new:
        return
    now = F.lit(str(ingested_at)).cast("timestamp_ntz") if ingested_at else F.localtimestamp()
    rows = payload_rows(spark.read.option("mergeSchema", "true").parquet(*new), root, now)
    rows.write.mode("overwrite").parquet(f"{table}/rows/load={load}")
    listed.select("_source_file").coalesce(1).write.mode("overwrite").parquet(f"{table}/files/load={load}")


def load_folder(spark: SparkSession, root: str, table: str, load: str, ingested_at: dt.datetime | None = None) -> None:
    """Load every Parquet file that lies under a landing folder now."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    load_files(spark, [r["path"] for r in found.select("path").collect()], root, table, load, ingested_at)


def read_raw_table(spark: SparkSession, table: str) -> DataFrame:
    """payload and lineage of every row loaded."""
    return spark.read.parquet(f"{table}/rows").select("payload", *LINEAGE_COLUMNS)


def raw_fields(raw: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The 37 landed fields, and more if named, out of the payload (absent fields are NULL), with lineage."""
    return raw.select(
        *[F.try_variant_get("payload", f"$.{c}", "string").alias(c) for c in (*LANDED_COLUMNS, *more)],
        *LINEAGE_COLUMNS,
    )


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; a column a batch lacks is NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
