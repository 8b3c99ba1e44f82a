"""Groups near copies of documents by weighted samples of their shingles.

A shingle is five words in a row.  Its weight is how often the text has it, times
the mean inverse document frequency of its words.  Consistent weighted sampling
draws shingles so that two texts draw the same one with the probability of their
weighted Jaccard similarity; three draws in a row make a band.  Texts that share a
band are compared on their full shingles, and those of 0.8 or more are linked.  Two
texts that are alike by 0.8 share no band, or too few draws, once in about 10,000
times; then only a third text can bring them together.

Equal texts are taken once.  Texts that share a band are first compared with one
of them each, so a group of any size costs about one comparison a text.  Where a
band still holds several groups, its texts then meet in blocks, each pair in the
first band that it shares.  A block compares texts until their groups are joined
and gives back only the links that joined two groups, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import blake2b
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from stocksight.llm.texts import BYTE_STEP, WORD_STEP, add_columns, mixed, runs, slices, words
from stocksight.operators.components import connected_components
from stocksight.sources.storage import new_work_dir

SHINGLE, SIMILAR = 5, 0.8
BANDS, DRAWS = 13, 3
#: Share of equal draws below which two texts cannot be similar: over four deviations under the threshold.
LEAST_EQUAL = 0.5

#: Texts of a band on either side of the pairs that one task looks at together.
BLOCK = 1024
#: Words in fewer than one of so many documents all weigh the same.
COMMON = 10_000


def word_weights(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words in order, and their inverse document frequencies; last, that of all rarer words.

    Words count as rare in one document, or in fewer than one of COMMON.  So the
    table holds at most COMMON times the words of an average document, 12 bytes
    each, however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in slices(batch.column(0)):
                _, _, hashes, rows = words(data, at)
                found, place = np.unique(hashes, return_inverse=True)
                once = np.unique(rows * max(1, len(found)) + place)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(once % max(1, len(found)), minlength=len(found)))], ["word", "docs"])

    parts = docs.select("text").mapInArrow(count, "word long, docs long")
    every = docs.count()
    rare = max(1, every // COMMON)
    several = parts.groupBy("word").agg(F.sum("docs").alias("docs")).where(F.col("docs") > rare).toArrow()
    known, held = several["word"].to_numpy().view(np.uint64), several["docs"].to_numpy()
    order = np.argsort(known)
    return known[order], np.log1p(every / (1 + np.append(held[order], rare))).astype(np.float32)


def shingles(data: np.ndarray, at: np.ndarray, idf: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each different shingle, in order of row; a text of fewer words is one shingle."""
    _, _, hashes, rows = words(data, at)
    counts = np.bincount(rows, minlength=len(at) - 1)
    known, weights = idf
    place = np.searchsorted(known, hashes)
    weight = np.where(np.append(known, np.uint64(0))[place] == hashes, weights[place], weights[-1])
    found, whole = runs(hashes, rows, SHINGLE)
    sums = np.concatenate([[0], np.cumsum(weight, dtype=np.float64)])
    parts = [(rows[: len(found)][whole], found[whole], (sums[SHINGLE:] - sums[:-SHINGLE])[: len(found)][whole] / SHINGLE)]
    first = np.cumsum(counts) - counts
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            parts.append((short, runs(hashes, rows, size)[0][first[short]], (sums[first[short] + size] - sums[first[short]]) / size))
    row, own, weight = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((own, row))
    row, own, weight = row[order], own[order], weight[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (own[1:] != own[:-1])
    starts = np.flatnonzero(new)
    return row[new], own[new], (weight[new] * np.diff(np.append(starts, len(row)))).astype(np.float32)


def draws(row: np.ndarray, own: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """BANDS * DRAWS consistent weighted samples of each of n texts; rows without shingles stay 0."""
    out = np.zeros((n, BANDS * DRAWS), np.uint64)
    held, starts = np.unique(row, return_index=True)
    if not len(held):
        return out
    place, unit = np.repeat(np.arange(len(held)), np.diff(np.append(starts, len(row)))), np.float32(2**-21)
    level, low = np.log(weight), np.uint64((1 << 21) - 1)
    for k in range(BANDS * DRAWS):
        a, b = (mixed(own + np.uint64((2 * k + j) * WORD_STEP % 2**64)) for j in (1, 2))
        part = lambda x, shift: ((x >> np.uint64(shift)) & low).astype(np.float32) * unit + unit / 2
        rate = -np.log(part(a, 0) * part(a, 21))  # two gamma variates and a uniform one by shingle and draw
        other = np.log(-np.log(part(b, 0) * part(b, 21)))
        shift = part(a, 42)
        step = np.floor(level / rate + shift)
        value = other - rate * (step - shift + 1)
        least = np.minimum.reduceat(value, starts)
        hits = np.flatnonzero(value == least[place])
        first = hits[np.searchsorted(hits, starts)]
        out[held, k] = mixed(own[first] + step[first].astype(np.int64).astype(np.uint64) * np.uint64(BYTE_STEP))
    return out


def similarity(left: tuple, right: tuple, n: int) -> np.ndarray:
    """Weighted Jaccard similarity of n pairs of texts, each side given by its shingles."""
    row, own, weight = (np.concatenate(x) for x in zip(left, right))
    order = np.lexsort((own, row))
    row, own, weight = row[order], own[order], weight[order].astype(np.float64)
    same = np.flatnonzero((row[1:] == row[:-1]) & (own[1:] == own[:-1]))
    common = np.bincount(row[same], np.minimum(weight[same], weight[same + 1]), n)
    return common / np.maximum(np.bincount(row, weight, n) - common, 1e-30)


def code(drawn: np.ndarray, bands: np.ndarray) -> bytes:
    """What stands for a text in comparisons: a byte of each draw, then four of each band."""
    return drawn.astype(np.uint8).tobytes() + bands.astype("<u4").tobytes()


def decoded(codes: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the draws and the numbers of the bands, a row for each text."""
    parts = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(-1, BANDS * (DRAWS + 4))
    return parts[:, : BANDS * DRAWS], parts[:, BANDS * DRAWS :].copy().view("<u4")


def text_keys(data: np.ndarray, at: np.ndarray) -> list[bytes | None]:
    """128 bits of each text's words in order, or None without words."""
    starts, ends, hashes, rows = words(data, at)
    cuts = np.searchsorted(rows, np.arange(len(at)))
    other = mixed(hashes ^ np.uint64(WORD_STEP)) + (ends - starts).astype(np.uint64)
    both = np.stack([hashes, other], axis=1)
    return [blake2b(both[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(cuts, cuts[1:])]


def group_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key, `group_id` (the least key among a document's near copies and their near copies), `copies` (rows in it).

    Texts whose words are the same are copies, whatever stands between the words.
    Texts without words, null ones too, are copies of nothing.  Rows with a null
    key take part; null is the least key.  Long texts are compared whole.  An empty
    table has no groups.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spark = docs.sparkSession
    if docs.isEmpty():
        return docs.select(F.col("key").alias(key), F.col("key").alias("group_id"), F.lit(0).cast("long").alias("copies"))
    idf = spark.sparkContext.broadcast(word_weights(docs))

    def name(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lo, hi, data, at in slices(batch.column("text")):
                yield batch.slice(lo, hi - lo), [pa.array(text_keys(data, at), pa.binary())]

    def sign(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for lo, hi, data, at in slices(batch.column("text")):
                drawn = draws(*shingles(data, at, idf.value), hi - lo)
                bands = [runs(row, np.zeros(len(row)), DRAWS)[0][::DRAWS] + np.arange(BANDS, dtype=np.uint64) for row in drawn]
                yield batch.slice(lo, hi - lo), [pa.array([b.view(np.int64) for b in bands], pa.list_(pa.int64())), pa.array([code(d, b) for d, b in zip(drawn, bands)], pa.binary())]

    named = add_columns(docs, [StructField("node", BinaryType())], name)
    nodes = named.select("key", "node").checkpoint()
    # One text of each node; the least row is the same in every attempt of a task.
    chosen = named.where("node is not null").groupBy("node").agg(F.min("text").alias("text"))
    signed = add_columns(chosen, [StructField("bands", ArrayType(LongType())), StructField("code", BinaryType())], sign)
    with stored_by(signed, "node") as texts:
        member = texts.select("node", F.posexplode("bands").alias("number", "band"))
        shared = member.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre != last")
        met = member.join(shared, "band").select("node", "number", "band", "centre").checkpoint()
        first = met.groupBy(F.col("node").alias("a")).agg(F.min("centre").alias("b")).where("a != b")
        links = _similar(first, texts, idf).checkpoint()
        links = links.union(_links_between_groups(met.drop("centre"), texts, connected_components(links), idf)).checkpoint()
    groups = connected_components(links)
    found = nodes.join(groups, "node", "left").withColumn("class", F.coalesce("component", "node"))
    sizes = found.where("class is not null").groupBy("class").agg(F.min(F.struct("key")).alias("least"), F.count("*").alias("copies"))
    alone = F.col("class").isNull()
    return found.join(sizes, "class", "left").select(
        F.col("key").alias(key), F.when(alone, F.col("key")).otherwise(F.col("least.key")).alias("group_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("copies"))


@contextmanager
def stored_by(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """df as a table in the shared folder that joins on key need not shuffle again; its name goes afterwards, its files stay."""
    spark, name = df.sparkSession, f"by_{key}_{uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", new_work_dir(spark, "texts")).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"drop table {name}")


def _similar(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """The pairs (a, b) of nodes that are similar; only texts with enough draws in common are moved."""
    side = lambda x, *columns: texts.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in columns))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (decoded(batch.column(c))[0] for c in ("code_a", "code_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= LEAST_EQUAL * BANDS * DRAWS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, at in slices(batch.column("text_a"), 1 << 20):
                left = shingles(data, at, idf.value)
                right = [shingles(d, a, idf.value) for _, _, d, a in slices(batch.column("text_b").slice(lo, hi - lo), 1 << 40)][0]
                yield batch.slice(lo, hi - lo).select(["a", "b"]).filter(pa.array(similarity(left, right, hi - lo) >= SIMILAR))

    near = pairs.join(side("a", "code"), "a").join(side("b", "code"), "b").select("a", "b", "code_a", "code_b").mapInArrow(alike, "a binary, b binary")
    return near.join(side("a", "text"), "a").join(side("b", "text"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary")


def _links_between_groups(met: DataFrame, texts: DataFrame, groups: DataFrame, idf) -> DataFrame:
    """Links (a, b) that join the groups of all similar texts which share a band.

    In each band, the texts outside its largest group meet all others, in blocks.
    First only their draws meet, to find which texts have one to be compared with.
    """
    placed = met.join(groups.withColumnRenamed("component", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    sizes = placed.groupBy("band", "group").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups"))
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.where("groups > 1").select("band", F.col("main.group").alias("main"), parts(F.col("n") - F.col("main.n")).alias("rows"), parts(F.col("n")).alias("columns"))
    member = placed.join(sizes, "band").join(texts.select("node", "code"), "node").withColumn("outside", F.expr("group != main"))
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    fields = lambda side: (F.lit(side).alias("side"), "number", "outside", "node", "group", "code")
    rows = member.where("outside").select("band", own("rows").alias("row"), every("columns").alias("column"), *fields(0))
    columns = member.select("band", every("rows").alias("row"), own("columns").alias("column"), *fields(1))
    both = rows.union(columns)
    tile = ["band", "row", "column"]

    def wanted(block: pa.Table) -> pa.Table:
        row, column, _ = _to_compare(block)
        return block.take(pa.array(np.union1d(row, column)))

    def join(block: pa.Table) -> pa.Table:
        a, b = _joining(block.combine_chunks(), idf.value)
        return pa.table({"a": block["node"].take(pa.array(a, pa.int64())), "b": block["node"].take(pa.array(b, pa.int64()))})

    meeting = both.groupBy(*tile).applyInArrow(wanted, both.schema)
    return meeting.join(texts.select("node", "text"), "node").groupBy(*tile).applyInArrow(join, "a binary, b binary")


def _to_compare(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a block in different groups that may be similar and share no earlier band, with their equal draws."""
    side, outside = block["side"].to_numpy(), block["outside"].to_numpy()
    drawn, bands = decoded(block["code"])
    group = block["group"].combine_chunks().dictionary_encode().indices.to_numpy()
    node = np.frombuffer(b"".join(block["node"].to_pylist()), ">u8")[::2]  # in the same order in every block
    rows, columns = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    equal, earlier = np.zeros((len(rows), len(columns)), np.uint8), np.zeros((len(rows), len(columns)), bool)
    for x, y in zip(drawn[rows].T.copy(), drawn[columns].T.copy()):
        equal += x[:, None] == y
    for k in range(block["number"][0].as_py()):
        earlier |= bands[rows, k][:, None] == bands[columns, k]
    # Two texts outside the largest group would meet twice, once on either side.
    twice = outside[columns] & (node[rows][:, None] > node[columns])
    a, b = np.nonzero((equal >= LEAST_EQUAL * BANDS * DRAWS) & ~earlier & ~twice & (group[rows][:, None] != group[columns]))
    return rows[a], columns[b], equal[a, b]


def _joining(block: pa.Table, idf: tuple[np.ndarray, np.ndarray]) -> tuple[list[int], list[int]]:
    """Rows of a block that are similar and join two groups, compared from the most equal draws down until all are joined or compared."""
    row, column, equal = _to_compare(block)
    order = np.lexsort((column, -equal.astype(np.int64), row))
    row, column = row[order], column[order]
    found, at = [], 0
    for lo, hi, data, ends in slices(block["text"].combine_chunks()):
        part = shingles(data, ends, idf)
        found.append((part[0] + lo, *part[1:]))
    own, shingle, weight = (np.concatenate(x) for x in zip(*found))
    shingle = np.unique(shingle, return_inverse=True)[1]
    starts, total = np.searchsorted(own, np.arange(len(block) + 1)), np.bincount(own, weight, len(block))
    root = block["group"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    mine = np.zeros(shingle.max(initial=0) + 1, np.float32)
    links: tuple[list[int], list[int]] = ([], [])
    while at < len(row):
        x, end = row[at], int(np.searchsorted(row, row[at], "right"))
        held = slice(starts[x], starts[x + 1])
        mine[shingle[held]] = weight[held]
        others, step = column[at:end], 8
        while len(others := others[root[others] != root[x]]):
            now, others, step = others[:step], others[step:], min(step * 4, 256)
            sizes = starts[now + 1] - starts[now]
            begin = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) + np.repeat(starts[now] - begin, sizes)
            common = np.add.reduceat(np.minimum(mine[shingle[place]], weight[place]), begin, dtype=np.float64)
            for y in now[common >= SIMILAR * (total[x] + total[now] - common)]:
                if root[y] != root[x]:
                    root[root == root[y]] = root[x]
                    links[0].append(x)
                    links[1].append(y)
        mine[shingle[held]] = 0
        at = end
    return links
