"""Removes passages of three lines or more that came before.

Every three consecutive lines of a text are hashed.  A window that occurs again
anywhere later, in the order of key and line, is removed there; windows overlap,
so what they cover is merged and a longer passage goes as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from stocksight.llm.texts import add_columns, cut

WINDOW = 3


def windows(text: str) -> list[tuple[bytes, int, int]]:
    """Hash, first and last line of each window; blank lines do not count, nor do blanks around a line."""
    lines = [(k, own) for k, line in enumerate(text.split("\n")) if (own := line.strip())]
    return [(blake2b("\n".join([t for _, t in lines[k : k + WINDOW]]).encode(), digest_size=16).digest(), lines[k][0], lines[k + WINDOW - 1][0]) for k in range(len(lines) - WINDOW + 1)]


def without(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The text without the lines of the spans, and how many those are."""
    gone = {k for a, b in spans for k in range(a, b + 1)}
    lines = text.split("\n")
    return "\n".join([line for k, line in enumerate(lines) if k not in gone]), len(gone)


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with what is left of their texts in place, and `n_lines`, `n_removed`.

    The first occurrence stays whole, even where a later one overlaps it.  Rows of
    one key and text are the same text and get the same result; null keys come
    first; null texts stay null and have no lines.
    """
    place = StructType([StructField("hash", BinaryType()), StructField("first", IntegerType()), StructField("last", IntegerType())])

    def find(batches: Iterator[pa.RecordBatch]):
        kind = pa.list_(pa.struct([("hash", pa.binary()), ("first", pa.int32()), ("last", pa.int32())]))
        for batch in cut(batches, "text"):
            yield batch, [pa.array([[{"hash": h, "first": a, "last": b} for h, a, b in windows(t or "")] for t in batch.column("text").to_pylist()], kind)]

    # The text's own hash tells rows apart that share a key.
    version = F.xxhash64(text)
    found = add_columns(docs.select(F.col(key).alias("key"), version.alias("version"), F.col(text).alias("text")), [StructField("windows", ArrayType(place))], find)
    every = found.select("key", "version", F.inline("windows"))
    earliest = every.groupBy("hash").agg(F.min(F.struct("key", "version", "first", "last")).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = F.col("kept.key").eqNullSafe(F.col("key")) & (F.col("kept.version") == F.col("version"))
    later = every.join(earliest, "hash").withColumn("first", F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))).where(F.col("first") <= F.col("last"))
    later = later.where(~same | (F.col("last") > F.col("kept.last")))
    spans = later.groupBy(F.col("key").alias("_key"), F.col("version").alias("_version")).agg(F.collect_set(F.struct("first", "last")).alias("_spans"))

    def remove(batches: Iterator[pa.RecordBatch]):
        for batch in cut(batches, "_text"):
            left = [(None, 0, 0) if t is None else (*without(t, [(s["first"], s["last"]) for s in spans or ()]), t.count("\n") + 1) for t, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist())]
            yield batch, [pa.array([x[0] for x in left], pa.string()), pa.array([x[2] for x in left], pa.int64()), pa.array([x[1] for x in left], pa.int64())]

    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    joined = docs.select(*(F.col(f"`{c}`") for c in own if c != text), F.col(text).alias("_text"), version.alias("_own")).join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_own") == F.col("_version")), "left")
    fields = [StructField(text, StringType()), StructField("n_lines", LongType()), StructField("n_removed", LongType())]
    return add_columns(joined, fields, remove).select(*(F.col(f"`{c}`") for c in own), "n_lines", "n_removed")
