"""Removes every byte string of a given length that an earlier document has too.

Equal strings must meet to be compared, yet most strings occur once.  So each
window of `length` bytes goes by its anchor, the 20 bytes in it of least hash, and
equal windows have equal anchors.  Three steps follow:

1. Anchors of different documents are brought together by hash; those that only
   one document has cannot lie in a shared window.
2. Around shared anchors, the bytes of all windows go to the anchor's shard, equal
   stretches once.  Each shard sorts their suffixes by induced sorting, and common
   prefixes of neighbours tell which windows are equal and which document owns them.
3. Documents remove the windows that an earlier document owns.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from stocksight.llm.suffixes import prefixes_shared, suffix_array
from stocksight.llm.texts import BYTE_STEP, Powers, mixed, slices

#: Bytes of an anchor, and of text that are worked on together.
ANCHOR, BLOCK_BYTES = 20, 2 << 20
#: Bytes whose suffixes are sorted at a time, unless one anchor has more.
SORTED_BYTES = 1 << 20
_POWERS = Powers(BYTE_STEP)
_PACKED = StructType([StructField("shard", LongType()), StructField("block", LongType()), StructField("packed", BinaryType())])


class Stretches:
    """The runs of windows that have one anchor, for the texts of a block."""

    def __init__(self, table: pa.Table, length: int):
        self.keys = table.column("key").combine_chunks()
        texts = table.column("text").combine_chunks()
        (_, _, self.data, self.at), = slices(pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts, 1 << 50)
        self.keys = (pa.concat_arrays(self.keys.chunks) if isinstance(self.keys, pa.ChunkedArray) else self.keys).fill_null(np.iinfo(np.int64).min).to_numpy()
        n, size = len(self.data), length - ANCHOR + 1
        powers, self.inverse = _POWERS.upto(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])
        self.first = self.last = self.row = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        if n < length:
            return
        least = self.hashes(np.arange(n - ANCHOR + 1), ANCHOR)
        where, span, grams = np.arange(len(least)), 1, least
        while span < size:  # the leftmost least anchor from each place on, over ever longer spans
            step = min(span, size - span)
            right = least[step:] < least[:-step]
            where = np.where(right, where[step:], where[:-step])
            least = np.where(right, least[step:], least[:-step])
            span += step
        row = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))
        whole = row[: len(where)] == row[length - 1 :]
        new = np.append(True, (where[1:] != where[:-1]) | (row[1 : len(where)] != row[: len(where) - 1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(where)) - 1
        kept = whole[first]
        self.first, self.last = first[kept], last[kept]
        self.row, self.anchor = row[self.first], grams[where[self.first]]
        self.length = length

    def hashes(self, first: np.ndarray, size) -> np.ndarray:
        return mixed((self.sums[first + size] - self.sums[first]) * self.inverse[first])

    def names(self) -> np.ndarray:
        """A hash of each stretch's bytes and length."""
        size = self.last - self.first + self.length
        return mixed(self.hashes(self.first, size) + size.astype(np.uint64)) if len(size) else np.zeros(0, np.uint64)


def packed(shard: np.ndarray, block: int, columns: list[np.ndarray], extra: np.ndarray | None = None, sizes: np.ndarray | None = None) -> pa.Table:
    """One row for each shard: its number of entries, then its part of each column and of the bytes that the entries have."""
    order = np.argsort(shard, kind="stable")
    shards, starts = np.unique(shard[order], return_index=True)
    ends = np.append(starts[1:], len(order))
    out = []
    for a, b in zip(starts, ends):
        mine = order[a:b]
        parts = [np.array([b - a], np.int64).tobytes(), *(c[mine].tobytes() for c in columns)]
        if extra is not None:
            parts.append(extra[spread(sizes[0][mine], sizes[1][mine])].tobytes())
        out.append(b"".join(parts))
    return pa.table({"shard": pa.array(shards.astype(np.int64)), "block": pa.array(np.full(len(shards), block, np.int64)), "packed": pa.array(out, pa.binary())})


def spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for so many places, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(first - before, size) + np.arange(int(size.sum()))


def unpacked(cell: bytes, kinds: list) -> list[np.ndarray]:
    """The columns that packed was given, then the bytes."""
    n, at, out = int(np.frombuffer(cell, np.int64, 1)[0]), 8, []
    for kind in kinds:
        out.append(np.frombuffer(cell, kind, n, at))
        at += out[-1].nbytes
    return [*out, np.frombuffer(cell, np.uint8, offset=at)]


def joined(table: pa.Table, kinds: list) -> tuple[np.ndarray, list[np.ndarray]]:
    """Place of each entry's row in the table, and the columns of all rows together."""
    cells = [unpacked(c, kinds) for c in table.column("packed").to_pylist()]
    if not cells:
        return np.zeros(0, np.int64), [np.zeros(0, k) for k in (*kinds, np.uint8)]
    return np.repeat(np.arange(len(cells)), [len(c[0]) for c in cells]), [np.concatenate(c) for c in zip(*cells)]


def owners(anchor: np.ndarray, names: np.ndarray, keys: np.ndarray, sizes: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """For each entry, a stretch of a document, which of its windows no document before that one has, as bits."""
    _, one, which = np.unique(names, return_index=True, return_inverse=True)
    least = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(least, which, keys)
    begin, size, anchor = (np.cumsum(sizes) - sizes)[one], sizes[one], anchor[one]
    # Where all documents have the same bytes around an anchor, the first of them owns all windows.
    bits = np.where(keys == least[which], (np.uint64(1) << (sizes - length + 1).astype(np.uint64)) - np.uint64(1), np.uint64(0))
    order = np.argsort(anchor, kind="stable")
    new = np.append(True, anchor[order][1:] != anchor[order][:-1])[: len(order)]
    group = np.cumsum(new) - 1
    order = order[np.bincount(group)[group] > 1] if len(order) else order
    ends = np.cumsum(size[order])
    # Equal windows have one anchor, so parts between anchors can be sorted on their own.
    changes = np.flatnonzero(np.append(True, anchor[order][1:] != anchor[order][:-1])[: len(order)])
    cuts = changes[np.unique(ends[changes] // SORTED_BYTES, return_index=True)[1]]
    by_stretch = np.argsort(which, kind="stable")
    entries = np.searchsorted(which[by_stretch], np.arange(len(one) + 1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        part = order[a:b]
        owner, first = window_owners(data[spread(begin[part], size[part])], size[part], least[part], length)
        count = entries[part + 1] - entries[part]
        mine, of = by_stretch[spread(entries[part], count)], np.repeat(np.arange(len(part)), count)
        windows = sizes[mine] - length + 1
        own = owner[spread(first[of], windows)] == np.repeat(keys[mine], windows)
        bits[mine] = np.bincount(np.repeat(np.arange(len(mine)), windows), own * np.exp2(spread(np.zeros(len(mine), np.int64), windows)), len(mine)).astype(np.uint64)
    return bits


def window_owners(text: np.ndarray, sizes: np.ndarray, least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The least key of all stretches that have the window at each place of the text, and where each stretch begins."""
    begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
    stretch = np.full(len(text), -1)
    stretch[spread(begin, windows)] = np.repeat(np.arange(len(sizes)), windows)
    suffixes = suffix_array(text, length)
    suffixes = suffixes[stretch[suffixes] >= 0]
    same = prefixes_shared(text, suffixes, length)
    out = np.zeros(len(text), np.int64)
    out[suffixes] = np.minimum.reduceat(least[stretch[suffixes]], np.flatnonzero(~same))[np.cumsum(~same) - 1]
    return out, begin


def remove_repeated_bytes(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, `n_bytes`, `n_removed`, `n_spans` and `kept`, the remaining bytes of each text.

    A byte goes if it is in a string of `length` bytes (21 to 70) that also starts in a
    document of a smaller integer key.  Null is the least key, a null text is empty,
    and rows of one key keep what only they have.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    spark = docs.sparkSession
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    shards = np.uint64(int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)))

    # An anchor is known by its shard and 31 more bits; the few that are taken for another cost a comparison.
    brief = lambda anchor: (anchor // shards & np.uint64(2**31 - 1)) * shards + anchor % shards

    def anchors(group: tuple, table: pa.Table) -> pa.Table:
        found = Stretches(table, length)
        order = np.lexsort((found.keys[found.row], code := brief(found.anchor)))
        code, keys = code[order], found.keys[found.row][order]
        new = np.append(True, code[1:] != code[:-1])[: len(code)]
        starts = np.flatnonzero(new)
        several = keys[np.append(starts[1:], len(keys)) - 1] > keys[starts]  # documents of the block have it
        return packed(code[new] % shards, group[0].as_py(), [(code[new] // shards << np.uint64(1) | several).astype(np.uint32)])

    def shared(group: tuple, table: pa.Table) -> pa.Table:
        row, (marked, _) = joined(table, [np.uint32])
        anchor = marked >> np.uint32(1)
        _, which, times = np.unique(anchor, return_inverse=True, return_counts=True)
        several = np.bincount(which, marked & np.uint32(1)) + times > 1
        kept = several[which]
        return regrouped(table, row[kept], [anchor[kept]])

    def regrouped(table: pa.Table, row: np.ndarray, columns: list[np.ndarray]) -> pa.Table:
        """Rows for the blocks that the entries came from."""
        out = packed(row, 0, columns)
        own = out.column("shard").to_numpy()
        return pa.table({"shard": table.column("shard").take(own), "block": table.column("block").take(own), "packed": out.column("packed")})

    def stretches(group: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        found = Stretches(table, length)
        code = brief(found.anchor)
        row, (rest, _) = joined(known, [np.uint32])
        kept = np.flatnonzero(np.isin(code, rest * shards + known.column("shard").to_numpy()[row].astype(np.uint64)))
        names, keys = found.names()[kept], found.keys[found.row[kept]]
        order = np.lexsort((keys, names))
        one = kept[order[np.append(True, names[order][1:] != names[order][:-1])]] if len(order) else kept
        size = found.last[one] - found.first[one] + length
        columns = [(code[one] // shards).astype(np.uint32), found.names()[one], found.keys[found.row[one]], size.astype(np.uint8)]
        return packed(code[one] % shards, group[0].as_py(), columns, found.data, (found.first[one], size))

    def decide(group: tuple, table: pa.Table) -> pa.Table:
        row, (anchor, names, keys, sizes, data) = joined(table, [np.uint32, np.uint64, np.int64, np.uint8])
        return regrouped(table, row, [names, owners(anchor, names, keys, sizes.astype(np.int64), data, length)])

    result = StructType([StructField(key, LongType()), StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept", BinaryType())])

    def remove(group: tuple, table: pa.Table, decided: pa.Table) -> pa.Table:
        found = Stretches(table, length)
        _, (names, bits, _) = joined(decided, [np.uint64, np.uint64])
        order = np.argsort(names)
        names, bits = names[order], bits[order]
        own = found.names()
        place = np.minimum(np.searchsorted(names, own), max(len(names) - 1, 0))
        kept = np.flatnonzero(names[place] == own) if len(names) else np.zeros(0, np.int64)
        keys, place = found.keys[found.row[kept]], place[kept]
        least = np.full(len(names), np.iinfo(np.int64).max)
        np.minimum.at(least, place, keys)
        count = found.last[kept] - found.first[kept] + 1
        which, offset = np.repeat(np.arange(len(kept)), count), spread(np.zeros(len(kept), np.int64), count)
        free = (bits[place[which]] >> offset.astype(np.uint64) & np.uint64(1) == 1) & (keys == least[place])[which]
        gone = (found.first[kept][which] + offset)[~free]
        depth = np.zeros(len(found.data) + 1, np.int64)
        np.add.at(depth, gone, 1)
        np.add.at(depth, gone + length, -1)
        removed = np.cumsum(depth[:-1]) > 0
        row = np.repeat(np.arange(len(found.at) - 1), np.diff(found.at))
        begins = removed & np.append(True, ~removed[:-1] | (row[1:] != row[:-1]))[: len(removed)]
        n = len(found.at) - 1
        lost = np.bincount(row[removed], minlength=n)
        left, ends = found.data[~removed].tobytes(), np.cumsum(np.diff(found.at) - lost)
        return pa.table([table.column("key"), pa.array(np.diff(found.at)), pa.array(lost), pa.array(np.bincount(row[begins], minlength=n)),
                         pa.array([left[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())], names=result.names)

    by_block = docs.groupBy("block")
    known = by_block.applyInArrow(anchors, _PACKED).groupBy("shard").applyInArrow(shared, _PACKED)
    decided = by_block.cogroup(known.groupBy("block")).applyInArrow(stretches, _PACKED).groupBy("shard").applyInArrow(decide, _PACKED)
    return by_block.cogroup(decided.groupBy("block")).applyInArrow(remove, result)
