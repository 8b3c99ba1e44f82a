"""Finds documents that hold passages of a benchmark, by winnowed fingerprints.

A window is `window` consecutive words of an item.  Of the hashes of all k words
in a row that a window holds, the least is kept; texts that share the window keep
the same one, so no shared passage is missed.  Fingerprints that a document has in
common with the benchmark are then extended: every window around them is compared
word by word.  Items shorter than a window are looked for as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from stocksight.llm.texts import add_columns, runs, slices, words

#: Words in a fingerprint; a window of ten words holds six of them.
K = 5
#: Bytes of benchmark text that are sent to every task at a time.
ITEM_BYTES = 16 << 20
LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 256))
_TOP = np.uint64(2**64 - 1)


def winnow(hashes: np.ndarray, rows: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints that the windows of each row keep."""
    grams, whole = runs(hashes, rows, K)
    grams = np.where(whole, grams, _TOP)
    span = window - K + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = np.min([grams[k : len(grams) - span + 1 + k] for k in range(span)], axis=0)
    kept = np.zeros(len(grams), bool)
    for k in range(span):
        kept[k : k + len(least)] |= grams[k : k + len(least)] == least
    at = np.flatnonzero(kept & whole)
    return at, grams[at]


class Passages:
    """The windows of some benchmark items, and the fingerprints that lead to them."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.items: dict[bytes, set[str]] = {}
        self.short: dict[int, np.ndarray] = {}
        prints, short = [], {}
        for lo, hi, data, at in slices(pa.array([t for _, t in items], pa.string())):
            raw = data.tobytes().translate(LOWER)
            starts, ends, hashes, rows = words(data, at)
            prints.append(winnow(hashes, rows, window)[1])
            for row in range(hi - lo):
                first, last = np.searchsorted(rows, [row, row + 1])
                size = min(window, last - first)
                for k in range(first, last - size + 1) if size else ():
                    self.items.setdefault(self.key(raw, starts, ends, k, size), set()).add(items[lo + row][0])
                if 0 < size < window:
                    short.setdefault(int(size), []).append(runs(hashes[first:last], rows[first:last], size)[0])
        self.prints = self.table(prints)
        self.short = {size: self.table(found) for size, found in short.items()}

    @staticmethod
    def key(raw: bytes, starts: np.ndarray, ends: np.ndarray, k: int, size: int) -> bytes:
        return b" ".join([raw[a:b] for a, b in zip(starts[k : k + size].tolist(), ends[k : k + size].tolist())])

    @staticmethod
    def table(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes, and by their low 20 bits whether there is any."""
        known = np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
        bits = np.zeros(1 << 20, bool)
        bits[known & np.uint64(0xFFFFF)] = True
        return known, bits

    @staticmethod
    def among(hashes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        known, bits = table
        maybe = np.flatnonzero(bits[hashes & np.uint64(0xFFFFF)])
        return maybe[np.isin(hashes[maybe], known)]

    def find(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[list[int], set[str]]]]:
        """Words of each row; for rows with hits, the words hit and the items found."""
        starts, ends, hashes, rows = words(data, at)
        counts = np.bincount(rows, minlength=len(at) - 1)
        places, prints = winnow(hashes, rows, self.window)
        hit = places[self.among(prints, self.prints)]
        span = self.window - K
        near = np.unique((hit[:, None] - np.arange(span + 1)).ravel())
        near = near[(near >= 0) & (near + self.window <= len(rows))]
        tries = [(self.window, near[rows[near] == rows[near + self.window - 1]])]
        for size, table in self.short.items():
            grams, whole = runs(hashes, rows, size)
            found = self.among(grams, table)
            tries.append((size, found[whole[found]]))
        out: dict[int, tuple[set[int], set[str]]] = {}
        raw = data.tobytes().translate(LOWER) if any(len(t) for _, t in tries) else b""
        first = np.cumsum(counts) - counts
        for size, places in tries:
            for k in places.tolist():
                if items := self.items.get(self.key(raw, starts, ends, k, size)):
                    row = int(rows[k])
                    hits, names = out.setdefault(row, (set(), set()))
                    hits.update(range(k - int(first[row]), k - int(first[row]) + size))
                    names |= items
        return counts, {row: (sorted(hits), names) for row, (hits, names) in out.items()}


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Adds `n_words long`, `hit_words array<int>` (places of the words in shared windows, from 0) and `hit_items array<string>`.

    Null and wordless texts have no words and no hits; nor have items without
    words.  Rows are judged one by one, so repeated rows get equal results, and
    an empty benchmark hits nothing.  Items go to the tasks in groups of bounded
    size; a benchmark beyond one group takes one more pass for each.
    """
    groups = (benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // ITEM_BYTES + 1
    group = F.pmod(F.xxhash64(F.col(item).cast("string")), F.lit(groups))
    named = benchmark.where(F.col(item_text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")), item_text, group)
    found = docs
    for k in range(groups):
        items = [(name, own) for name, own, _ in named.where(F.col(named.columns[2]) == k).collect()]
        found = _search(found, docs.sparkSession.sparkContext.broadcast((items, window)), text, f"_{k}")
    every = {c: F.array_sort(F.array_distinct(F.concat(*(f"{c}_{k}" for k in range(groups))))) for c in ("hit_words", "hit_items")}
    own = [c for c in docs.columns if c not in (*every, "n_words")]
    return found.select(*(F.col(f"`{c}`") for c in own), "n_words", *(v.alias(c) for c, v in every.items()))


def _search(docs: DataFrame, shared, text: str, mark: str) -> DataFrame:
    fields = [StructField("n_words", LongType()), StructField(f"hit_words{mark}", ArrayType(IntegerType())), StructField(f"hit_items{mark}", ArrayType(StringType()))]

    def work(batches: Iterator[pa.RecordBatch]):
        passages = Passages(*shared.value)
        for batch in batches:
            for lo, hi, data, at in slices(batch.column(text)):
                counts, found = passages.find(data, at)
                places, items = ([found.get(k, ((), ()))[j] for k in range(hi - lo)] for j in (0, 1))
                yield batch.slice(lo, hi - lo), [pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array([list(x) for x in items], pa.list_(pa.string()))]

    return add_columns(docs, fields, work)
