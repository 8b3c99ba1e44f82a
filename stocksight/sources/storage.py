"""Where jobs put the tables they write, and small file-system helpers.

Jobs that materialise layers (bronze, silver, gold, landing) write under the
shared folder the cluster names in `spark.checkpoint.dir`, which every
executor can reach.  Only when it is unset, as in a local session, a fresh
local folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set to a fresh local one only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf = tempfile.mkdtemp(prefix="stocksight-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_parquet_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet folder, or None when it does not exist yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the path eagerly
        return df
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise  # a table that exists but cannot be read is not a missing one


def _write_staged(spark: SparkSession, path: str, column: str, staging: str) -> None:
    staged = spark.read.parquet(f"{staging}/rows")
    staged.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    _mark(spark, staging, pending=False)


def _mark(spark: SparkSession, staging: str, pending: bool) -> None:
    spark.range(1, numPartitions=1).select(F.lit(pending).alias("pending")).write.mode("overwrite").parquet(f"{staging}/state")


def finish_swap(spark: SparkSession, path: str, column: str, staging: str) -> None:
    """Complete a swap that stopped half-way; call it before reading a table to merge into it.

    Replaced partitions are deleted before the new ones are in place, so after a
    crash only the staged copy is whole.  It is written again in full.
    """
    state = read_parquet_or_none(spark, f"{staging}/state", "pending boolean")
    if state is not None and not is_empty(state.where("pending")):
        _write_staged(spark, path, column, staging)


def swap_partitions(rows: DataFrame, path: str, column: str, staging: str, check: Callable[[DataFrame], None] | None = None,
                    together: bool = False) -> None:
    """Replace the partitions of `column` that `rows` has, from a staged copy that the next swap overwrites.

    The target is never read and overwritten by the same plan, and `finish_swap`
    completes the swap if it is interrupted.  `check` is given the staged copy and
    keeps the target as it is by raising an error.

    The staged files hold few values of `column` each, so that the target gets few
    files; `together` says that `rows` come in that way.
    """
    spark = rows.sparkSession
    (rows if together else rows.hint("rebalance", column)).write.mode("overwrite").option("compression", "zstd").parquet(f"{staging}/rows")
    if check is not None:
        check(spark.read.schema(rows.schema).parquet(f"{staging}/rows"))
    _mark(spark, staging, pending=True)
    _write_staged(spark, path, column, staging)


def is_empty(df: DataFrame | None) -> bool:
    return df is None or df.limit(1).count() == 0


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
