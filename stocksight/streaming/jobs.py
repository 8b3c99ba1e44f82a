"""Structured Streaming jobs of the warehouse.

Every job reads a folder as a file stream with a fixed schema and keeps its
progress in a checkpoint, so a restart resumes where it stopped.  Sinks are
either the exactly-once file sink, or `foreachBatch` upserts whose result
does not depend on how often a micro-batch is replayed: each one rewrites
only the partitions its batch touches, from a staged copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocksight.operators.bronze import HAS_HCC, exclude_stores, typed_extract
from stocksight.operators.extract import gate_columns, judged_pages, objects_of, request_outcomes
from stocksight.operators.reports import store_day_totals
from stocksight.plans.warehouse import (
    date_filter,
    read_bronze,
    touched_dates,
    upsert_by_rank,
)
from stocksight.schema import LANDED_COLUMNS, LANDED_SCHEMA, PAGES_SCHEMA, RAW_SCHEMA
from stocksight.sources.raw import load_date, load_files, relative_source
from stocksight.sources.storage import finish_swap, read_parquet_or_none, swap_partitions


#: What Spark tells about a file; only the path is read here.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_raw(
    spark: SparkSession,
    landing_root: str,
    raw_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest landed files into raw as they arrive.

    The file source remembers which files it has seen in the checkpoint, and
    the file sink commits each micro-batch exactly once, so a restart neither
    skips nor repeats a file.  A new file under an existing date folder is a
    new file and is ingested.  `_ingested_at` is the micro-batch's time.
    """
    src = _file_stream(spark, landing_root, LANDED_SCHEMA, max_files_per_trigger)
    source = relative_source(F.col("_metadata.file_path"), landing_root)
    rows = src.select(
        *LANDED_COLUMNS,
        source.alias("_source_file"),
        load_date(source).alias("_load_dt"),
        F.localtimestamp().alias("_ingested_at"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("path", raw_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("_load_dt")
    )
    return _start(writer, available_now)


def stream_raw_table(
    spark: SparkSession,
    landing_root: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Load landed files into the shared raw table as they arrive.

    The stream carries file names only and each batch reads its files with
    whatever fields they have.  A batch that is repeated after a restart replaces
    its own load, and files that a bulk load took are passed over.
    """
    src = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing_root).select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        load_files(batch.sparkSession, [r["path"] for r in batch.collect()], landing_root, table, f"stream-{batch_id}")

    return _start(src.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint), available_now)


def upsert_bronze_batch(spark: SparkSession, batch: DataFrame, bronze_path: str, staging_path: str) -> list:
    """Merge one batch of raw rows into a bronze store that keeps the completeness flag; return touched dates."""
    typed = typed_extract(batch)
    dates = touched_dates(typed)
    if dates:
        finish_swap(spark, bronze_path, "date", staging_path)
        stored = read_bronze(spark, bronze_path, extra=[HAS_HCC])
        stored = None if stored is None else stored.filter(date_filter(dates))
        swap_partitions(upsert_by_rank(stored, typed), bronze_path, "date", staging_path, together=True)
    return dates


def stream_to_bronze(
    spark: SparkSession,
    raw_source: str,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep bronze current from a raw file stream by upserting each micro-batch.

    A stored and an incoming version of one key are compared by the bronze
    winner order, so the final table equals a full build whatever the batch
    split, arrival order or replays after a restart.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_bronze_batch(batch.sparkSession, batch, bronze_path, f"{bronze_path}_staging")

    src = _file_stream(spark, raw_source, RAW_SCHEMA, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def stream_store_day_totals(
    spark: SparkSession,
    raw_source: str,
    bronze_path: str,
    totals_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-store daily totals current as raw loads stream in.

    Each micro-batch upserts bronze (restatements replace earlier versions),
    then recomputes the totals of the dates it touched from bronze and swaps
    those date partitions into the published totals table.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        dates = upsert_bronze_batch(s, batch, bronze_path, f"{bronze_path}_staging")
        if dates:
            bronze = read_bronze(s, bronze_path).filter(date_filter(dates))
            totals = store_day_totals(exclude_stores(bronze))
            swap_partitions(totals, totals_path, "date", f"{totals_path}_staging")

    src = _file_stream(spark, raw_source, RAW_SCHEMA, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def _read_like(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a partitioned table with its declared schema, so an all-NULL partition column keeps its type."""
    return read_parquet_or_none(spark, path, schema)


def _values_filter(column: str, values: list):
    real = [v for v in values if v is not None]
    cond = F.col(column).isin(*real) if real else F.lit(False)
    return cond | F.col(column).isNull() if any(v is None for v in values) else cond


def stream_load_monitor(
    spark: SparkSession,
    raw_source: str,
    monitor_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per load date: rows, loads, first and last ingestion, and the delay of the first load.

    A stateful streaming aggregate keeps one running row count per (load date,
    ingestion time) in the checkpointed state store; update mode emits only
    changed pairs, which are upserted into a pairs table partitioned by load
    date, and the touched load dates are then summarised.
    """
    pairs_path = f"{monitor_path}_pairs"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        s = changed.sparkSession
        changed = changed.persist()
        dates = [r[0] for r in changed.select("load_dt").distinct().collect()]
        if dates:
            finish_swap(s, pairs_path, "load_dt", f"{monitor_path}_staging/pairs")
            stored = _read_like(s, pairs_path, changed.schema)
            merged = changed
            if stored is not None:
                old = stored.filter(_values_filter("load_dt", dates))
                merged = old.join(changed, ["load_dt", "ingested_at"], "left_anti").unionByName(changed)
            swap_partitions(merged, pairs_path, "load_dt", f"{monitor_path}_staging/pairs")
            pairs = _read_like(s, pairs_path, changed.schema).filter(_values_filter("load_dt", dates))
            summary = pairs.groupBy("load_dt").agg(
                F.sum("rows").cast("long").alias("rows"),
                F.count(F.lit(1)).alias("loads"),
                F.min("ingested_at").alias("first_ingested_at"),
                F.max("ingested_at").alias("last_ingested_at"),
            ).withColumn(
                "first_delay_hours",
                F.timestamp_diff("MICROSECOND", F.col("load_dt").cast("timestamp_ntz"),
                                 F.col("first_ingested_at")) / F.lit(3.6e9),
            )
            swap_partitions(summary, monitor_path, "load_dt", f"{monitor_path}_staging/summary")
        changed.unpersist()

    src = _file_stream(spark, raw_source, RAW_SCHEMA, max_files_per_trigger)
    counts = (
        src.filter(F.col("_load_dt").isNotNull())
        .groupBy(F.col("_load_dt").alias("load_dt"), F.col("_ingested_at").alias("ingested_at"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def stream_fetch_gate(
    spark: SparkSession,
    pages_source: str,
    gate_path: str,
    checkpoint: str,
    max_failure_percent: float = 10.0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Judge each extract run's fetch quality as pages stream in, in any order.

    Each batch adds the outcomes of its pages to a table partitioned by run date,
    where a page that comes again replaces itself, and judges the runs it touches
    anew.  The stream keeps no state, so it can run for years.
    """
    pages_path = f"{gate_path}_pages"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        fresh = judged_pages(batch).select("page_id", "run_date", "day", "request_id", "ok", objects_of("_v").alias("objects")).dropDuplicates(["page_id"]).persist()
        runs = [r[0] for r in fresh.select("run_date").distinct().collect()]
        if runs:
            finish_swap(s, pages_path, "run_date", f"{gate_path}_staging/pages")
            stored, merged = _read_like(s, pages_path, fresh.schema), fresh
            if stored is not None:
                kept = stored.filter(_values_filter("run_date", runs)).join(fresh.select("page_id"), "page_id", "left_anti")
                merged = kept.unionByName(fresh)
            swap_partitions(merged, pages_path, "run_date", f"{gate_path}_staging/pages")
            outcomes = request_outcomes(_read_like(s, pages_path, fresh.schema).filter(_values_filter("run_date", runs)))
            tot = outcomes.groupBy("run_date").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.count_if("failed").alias("failures"),
                F.sum("rows").cast("long").alias("rows"),
            )
            g = gate_columns(F.col("attempts"), F.col("failures"), F.col("rows"), max_failure_percent)
            gate = tot.select("run_date", "attempts", "failures", "rows",
                              *[v.alias(k) for k, v in g.items()])
            swap_partitions(gate, gate_path, "run_date", f"{gate_path}_staging/gate")
        fresh.unpersist()

    src = _file_stream(spark, pages_source, PAGES_SCHEMA, max_files_per_trigger)
    writer = src.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
