"""Helpers shared by the text operators: Arrow batches in, result columns out, words found on whole byte arrays.

Every operator here reads a table with a text column, leaves the other columns
alone and adds its own; a column of the input that has a result's name gives way.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stocksight.sources.storage import new_work_dir

#: Bytes of text that one step works on; longer texts are taken whole, one at a time.
SLICE_BYTES = 2 << 20

#: Odd multipliers of the word hash and of the hash over neighbouring words.
BYTE_STEP, WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

_LETTER = np.zeros(256, np.uint8)
_LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]
_LETTER[0x41:0x5B] = np.arange(0x61, 0x7B)

#: Every byte but blanks, as it is.
NOT_BLANK = np.arange(256, dtype=np.uint8)
NOT_BLANK[[0x09, 0x0A, 0x0D, 0x20]] = 0


_C = ctypes.CDLL(None)


class Memo(dict):
    """Results by key for words that come again.

    It starts anew when full and does not keep text keys of over `LONG` characters, so its memory is bounded.
    """

    LONG = 64

    def __init__(self, compute: Callable, most: int = 400_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self.compute(key)
        if type(key) is not str or len(key) <= self.LONG:
            self[key] = value
        return value


def give_back() -> None:
    """Return freed memory to the system at the end of a task, for Spark keeps idle Python workers."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C, "malloc_trim"):
        _C.malloc_trim(0)


def add_columns(df: DataFrame, fields: list[StructField], work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list]]]) -> DataFrame:
    """df with the columns of fields, which work yields as arrays beside each batch that it was given."""
    names = [f.name for f in fields]
    kept = df.select([F.col(f"`{c}`") for c in df.columns if c not in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, arrays in work(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*batch.schema.names, *names])
            del batch, arrays
        give_back()

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *fields]))


def stored(df: DataFrame) -> DataFrame:
    """df as a table written to the shared folder, so that lost executors never cost more than their own tasks."""
    path = new_work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most so many bytes of text or list items in a column, but one row at least."""
    for batch in batches:
        values = batch.column(column)
        size = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(values):
            end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
            yield batch.slice(row, end - row)
            row = end


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, UTF-8 bytes, offsets of the rows in them); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(BYTE_STEP)
    return h ^ (h >> np.uint64(29))


class Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, as many as have been asked for."""

    def __init__(self, step: int):
        self.step, self.up, self.down = step, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (self.powers(step, max(n, SLICE_BYTES + 1)) for step in (self.step, pow(self.step, -1, 1 << 64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def powers(step: int, n: int) -> np.ndarray:
        factors = np.full(n, step, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_POWERS = Powers(BYTE_STEP)


def words(data: np.ndarray, at: np.ndarray, letters: np.ndarray = _LETTER) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, 64-bit hash and row of each word.

    A word is a run of digits, letters a to z (A to Z count as these) and
    characters beyond ASCII; it never crosses rows.  Another table of letters
    gives each byte's value, or 0 where a word ends.
    """
    low = letters[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = low != 0
    before = np.concatenate([[False], inside[:-1]])
    before[at[:-1]] = False  # a row begins
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[at[1:]] = False  # a row has ended
    ends = np.flatnonzero(~after[1:] & inside[:-1]) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(low * up[:-1], out=sums[1:])
    return starts, ends, mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(at, starts, "right") - 1


def beginnings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first so many bytes of the words that begin at starts."""
    total = np.full(len(starts), size, np.uint64)
    for k in range(size):
        total = total * np.uint64(WORD_STEP) + _LETTER[data[starts + k]]
    return mixed(total)


def runs(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the n words from each word on, and whether one row holds them all."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = total * np.uint64(WORD_STEP) + hashes[k : k + size]
    return mixed(total), rows[:size] == rows[n - 1 : n - 1 + size]
