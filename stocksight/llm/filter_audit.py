"""What each filter of a corpus removes, alone and after the others, in every order.

For each part of the corpus and each range of rows, every filter has a sorted list
of the ids that fail it.  One merge walks all lists of a range together and gallops
over stretches that a single list holds, which gives the sizes of the disjoint
sets that unions and differences of the lists are made of.  These sizes are summed
over the ranges; every order of the filters is then read off the sums.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField

from stocksight.llm.texts import add_columns, cut, stored

#: Rows whose ids make up one range.
RANGE = 1 << 14

_CAPITALS = bytes(range(0x41, 0x5B))
_MARKS = re.compile(rb"[#$%&*|]")


class Text:
    """A text, and what filters ask about it."""

    def __init__(self, text: str):
        self.text, self.data = text, text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """Runs without ASCII white space."""
        return self.data.split()

    @property
    def capitals(self) -> int:
        return len(self.data) - len(self.data.translate(None, _CAPITALS))


#: Each filter is true for a text that it removes.
FILTERS: dict[str, Callable[[Text], bool]] = {
    "A": lambda t: len(t.words) < 50,
    "B": lambda t: 100 * len(set(t.words)) < 65 * len(t.words),
    "C": lambda t: 100 * t.capitals > 5 * len(t.text),
    "D": lambda t: _MARKS.search(t.data) is not None,
}


def merged_sizes(lists: list[list[int]]) -> Counter:
    """How many ids are in exactly these lists and no others; bit k of a key stands for list k.

    Lists are sorted and hold no id twice.  While one list alone has the least
    id, the merge gallops to the next id of any other list.
    """
    sizes: Counter = Counter()
    at = [0] * len(lists)
    left = [k for k, ids in enumerate(lists) if ids]
    while len(left) > 1:
        least, after, holders = None, None, []
        for k in left:
            head = lists[k][at[k]]
            if least is None or head < least:
                least, after, holders = head, least, [k]
            elif head == least:
                holders.append(k)
            elif after is None or head < after:
                after = head
        if len(holders) == 1:
            k, = holders
            ids, begun, step = lists[k], at[k], 1
            while begun + step < len(ids) and ids[begun + step] < after:
                step *= 2
            at[k] = bisect_left(ids, after, begun + step // 2, min(begun + step, len(ids)))
            sizes[1 << k] += at[k] - begun
        else:
            sizes[sum(1 << k for k in holders)] += 1
            for k in holders:
                at[k] += 1
        left = [k for k in left if at[k] < len(lists[k])]
    for k in left:
        sizes[1 << k] += len(lists[k]) - at[k]
    return sizes


def failing_rows(docs: DataFrame, filters: dict[str, Callable[[Text], bool]], copies: str, key: str, text: str) -> DataFrame:
    """docs without their texts, with a number for each row (`id`) and a column for each filter, true where it fails.

    `copies` names the filter that a text fails if a row of a smaller key has the same.
    """
    def judge(batches: Iterator[pa.RecordBatch]):
        row = TaskContext.get().partitionId() << 40
        for batch in cut(batches, text, 4 << 20):
            texts = [Text(t or "") for t in batch.column(text).to_pylist()]
            failed = [sum(1 << k for k, fails in enumerate(filters.values()) if fails(t)) for t in texts]
            yield batch, [pa.array(range(row, row + len(texts)), pa.int64()), pa.array([sha256(t.data).digest() for t in texts], pa.binary()), pa.array(failed, pa.int32())]
            row += len(texts)

    fields = [StructField("id", LongType()), StructField("digest", BinaryType()), StructField("failed", IntegerType())]
    judged = stored(add_columns(docs, fields, judge).drop(text))
    first = judged.groupBy("digest").agg(F.min(F.struct(key)).alias("first"), F.count("*").alias("rows")).where("rows > 1").select("digest", "first")
    return judged.join(first, "digest", "left").select(
        *(F.col(c) for c in judged.columns if c not in ("digest", "failed")),
        *(F.col("failed").bitwiseAND(1 << k).cast("boolean").alias(name) for k, name in enumerate(filters)),
        F.coalesce(F.struct(key) > F.col("first"), F.lit(False)).alias(copies))


def audit_filters(docs: DataFrame, part: str, filters: dict[str, Callable[[Text], bool]] = FILTERS, copies: str = "E",
                  labels: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each part, order of the filters (`filter_order`, their names joined) and `step` from 1.

    `kept` rows are left after the step, whose filter removed `removed` of them;
    `redundant` rows fail it but were gone, `unique_fails` fail no other filter, and
    `<label>_lost` counts the removed rows whose key has a true value in that boolean
    column of `labels`, a table of key and labels.  `shapley` sums what the filter removes over all orders.

    A null part counts as '', a null text as empty.  Null keys are the least, and
    rows that share a key are no copies of each other.  Every row counts,
    repeated ones too; an empty table has no parts.
    """
    names = [*filters, copies]
    marks = [c for c in labels.columns if c != key] if labels else []
    own = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(text).alias("text"))
    rows = failing_rows(own, {f"fails_{n}": fails for n, fails in filters.items()}, f"fails_{copies}", "key", "text")
    if marks:  # joined to rows that are rid of their texts
        rows = rows.join(labels.groupBy(F.col(key).alias("key")).agg(*(F.max(m).alias(f"mark_{m}") for m in marks)), "key", "left")
    lists = [*(f"fails_{n}" for n in names), *(f"mark_{m}" for m in marks)]
    posted = rows.groupBy("part", F.expr(f"id div {RANGE}").alias("range")).agg(
        F.count("*").alias("rows"), *(F.sort_array(F.collect_list(F.when(F.col(c), F.col("id")))).alias(c) for c in lists))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = merged_sizes([batch.column(c)[row].as_py() for c in lists])
                sizes[0] = batch.column("rows")[row].as_py() - sizes.total()
                yield pa.RecordBatch.from_arrays([pa.array([batch.column("part")[row].as_py()] * len(sizes), pa.string()), pa.array(list(sizes), pa.int32()), pa.array(list(sizes.values()), pa.int64())], ["part", "within", "rows"])

    sizes = posted.mapInArrow(merge, "part string, within int, rows long").groupBy("part", "within").agg(F.sum("rows").alias("rows"))
    sizes = sizes.groupBy("part").agg(F.collect_list("within").alias("within"), F.collect_list("rows").alias("rows"))  # at most one for each set of lists
    counts = ["kept", "removed", "redundant", "unique_fails", *(f"{m}_lost" for m in marks), "shapley"]

    def read_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, within, rows in zip(*(batch.column(c).to_pylist() for c in ("part", "within", "rows"))):
                table = orders(dict(zip(within, rows)), names, len(marks))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(table)), *(pa.array(c) for c in zip(*table))], ["part", "filter_order", "step", *counts])

    return sizes.mapInArrow(read_off, "part string, filter_order string, step long, " + ", ".join(f"`{c}` long" for c in counts)).withColumn("step", F.col("step").cast("int"))


def orders(sizes: dict[int, int], names: list[str], marks: int) -> list[tuple]:
    """Rows (order, step, counts as in audit_filters) from the sizes of the disjoint sets of a part."""
    every = (1 << len(names)) - 1

    def outside(f: int, gone: int, mark: int = 0) -> int:
        """Rows that fail f and none of the filters in gone."""
        return sum(n for s, n in sizes.items() if s >> f & 1 and not s & gone and s & mark == mark)

    known = {(f, gone): [outside(f, gone), *(outside(f, gone, 1 << len(names) + m) for m in range(marks))] for f in range(len(names)) for gone in range(every + 1) if not gone >> f & 1}
    shares, out = [0] * len(names), []
    for order in permutations(range(len(names))):
        gone, kept = 0, sum(sizes.values())
        for step, f in enumerate(order, 1):
            removed, *lost = known[f, gone]
            kept -= removed
            shares[f] += removed
            out.append((f, ("".join(names[k] for k in order), step, kept, removed, known[f, 0][0] - removed, known[f, every & ~(1 << f)][0], *lost)))
            gone |= 1 << f
    return [(*row, shares[f]) for f, row in out]
