"""Labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, n: int) -> Column:
    """crc32 of the key as text, modulo n: the fold of a document; null keys have none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, most: int, key: str = "doc_id", text: str = "text") -> tuple[pa.Array, pa.Array]:
    """Texts and 0/1 labels of at most `most` labelled rows, picked by a hash of their key among those that `use` admits.

    Rows with a null key, text or label, or another label than 0 and 1, teach nothing.
    """
    picked = labels.where(use & F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    picked = picked.orderBy(F.xxhash64(key), key, "label").limit(most)
    rows = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(picked), key).select(key, "text", "label")
    table = rows.toArrow().sort_by([(key, "ascending"), ("label", "ascending")]).combine_chunks()
    return (pa.concat_arrays(table.column(c).chunks) if table.num_rows else pa.array([], t) for c, t in (("text", pa.string()), ("label", pa.int32())))
