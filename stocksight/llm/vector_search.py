"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every row is then put into its leaf.  A
query walks the tree best bin first: a priority queue holds the branches passed
by, and the one whose centre has the largest inner product is opened next.  How
many leaves it opens is measured: for a sample of queries the true neighbours are
found among all rows, and visits are widened until the share found is reached.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from stocksight.llm.texts import add_columns

#: Vectors that the tree is fitted on and queries that visits are measured with, at most.
TREE_ROWS, TRIAL_QUERIES = 20_000, 200
#: Branches of a node, and sampled vectors of a leaf.
BRANCHES, LEAF_ROWS = 8, 64
#: Rows that meet in one group: a share of all rows by task, within these bounds.
GROUP_ROWS = (256, 32_768)


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    below: list[Node] = field(default_factory=list)


class ClusterTree:
    def __init__(self, rows: np.ndarray, seed: int = 1):
        self.rng, self.leaves = np.random.default_rng(seed), 0
        self.top = self.split(rows)

    def split(self, rows: np.ndarray) -> Node:
        node = Node(rows.mean(0) if len(rows) else np.zeros(rows.shape[1]))
        groups = self.cluster(rows) if len(rows) > LEAF_ROWS else []
        if len(groups) > 1:
            node.below = [self.split(g) for g in groups]
        else:
            node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    def cluster(self, rows: np.ndarray) -> list[np.ndarray]:
        centres = self.rng.permutation(np.unique(rows, axis=0))[:BRANCHES]
        for _ in range(12):
            near = nearest(rows, centres)
            centres = np.array([rows[near == k].mean(0) for k in np.unique(near)])
        near = nearest(rows, centres)
        return [rows[near == k] for k in np.unique(near)]

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        out = np.zeros(len(rows), np.int32)
        todo = [(self.top, np.arange(len(rows)))]
        while todo:
            node, mine = todo.pop()
            if node.leaf >= 0:
                out[mine] = node.leaf
            elif len(mine):
                near = nearest(rows[mine], np.array([b.centre for b in node.below]))
                todo += [(b, mine[near == k]) for k, b in enumerate(node.below)]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue, made = [(0.0, 0, self.top)], 0
        while queue:
            node = heapq.heappop(queue)[2]
            if node.leaf >= 0:
                yield node.leaf
            for b in node.below:
                made += 1
                heapq.heappush(queue, (-float(query @ b.centre), made, b))


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(np.square(centres).sum(1) - 2 * rows @ centres.T, axis=1)


def best(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, rough: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact scores of the k rows with the largest inner product, ties to the smaller id."""
    if len(rough) > k:
        least = np.partition(rough, len(rough) - k)[len(rough) - k]
        kept = np.flatnonzero(rough >= least - 1e-9 * (np.abs(query).sum() * np.abs(rows).max() + 1e-300))
        rows, ids = rows[kept], ids[kept]
    scores = (rows * query).sum(1)
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


_FOUND = StructType([StructField("query_id", LongType()), StructField("vec_id", LongType()), StructField("score", DoubleType())])


def exact_neighbours(rows: DataFrame, queries: tuple[np.ndarray, np.ndarray], k: int) -> DataFrame:
    """query_id, vec_id, score, leaf of the true neighbours of a few queries among all rows (vec_id, vector, leaf)."""
    shared = rows.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, vectors = shared.value
        for batch in batches:
            ids, values, leaves = batch.column("vec_id").to_numpy(), matrix(batch.column("vector")), batch.column("leaf").to_numpy()
            for query, vector in zip(own, vectors) if len(ids) else ():
                others = np.flatnonzero(ids != query)
                found, scores = best(vector, values[others], others, (values @ vector)[others], k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), query)), pa.array(ids[found]), pa.array(scores), pa.array(leaves[found])], ["query_id", "vec_id", "score", "leaf"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, StructType([*_FOUND.fields, StructField("leaf", IntegerType())]))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.97, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest of every row that is_query admits, among all others.

    Null keys, and vectors that are null, zero, of another length than most or
    hold null or non-finite parts take no part.  Rows of one key are one row, with
    the least of their vectors.  `recall` is the share of true neighbours that
    visits are widened for.
    """
    spark = vectors.sparkSession
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.where(F.col(key).isNotNull() & sound).groupBy(F.col(key).cast("long").alias("vec_id")).agg(F.min(x).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], StructType([_FOUND.fields[0], StructField("rank", IntegerType()), *_FOUND.fields[1:]]))
    rows = rows.where(F.size("vector") == sizes.n)
    pick = lambda df, n: df.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n).toArrow().combine_chunks()
    tree = ClusterTree(matrix(pa.concat_arrays(pick(rows, TREE_ROWS).column("vector").chunks)))
    shared = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch, [pa.array(shared.value.assign(matrix(batch.column("vector"))), pa.int32())]

    rows = add_columns(rows, [StructField("leaf", IntegerType())], place)
    queries = rows.where(is_query(F.col("vec_id"))).drop("leaf")
    sizes_of = {r.leaf: r["count"] for r in rows.groupBy("leaf").count().collect()}
    total = sum(sizes_of.values())

    # Widen the visits until the true neighbours of the trial queries are among the leaves.
    trial = pick(queries, TRIAL_QUERIES)
    visits = 1
    if trial.num_rows:
        own = trial.column("vec_id").to_numpy(), matrix(pa.concat_arrays(trial.column("vector").chunks))
        turn = {q: {leaf: n for n, leaf in enumerate(tree.visit(v), 1)} for q, v in zip(own[0].tolist(), own[1])}
        needed = sorted(turn[r.query_id][r.leaf] for r in exact_neighbours(rows, own, k).collect())
        visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1

    def leaves_of(query: np.ndarray) -> list[int]:
        out, seen = [], 0
        for leaf in shared.value.visit(query):
            if len(out) >= visits and seen > k:
                break
            out.append(leaf)
            seen += sizes_of.get(leaf, 0)
        return out

    def walk(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield batch, [pa.array([leaves_of(v) for v in matrix(batch.column("vector"))], pa.list_(pa.int32()))]

    asked = add_columns(queries, [StructField("leaves", ArrayType(IntegerType()))], walk).select("vec_id", "vector", F.explode("leaves").alias("leaf"))
    asked_of = {r.leaf: r["count"] for r in asked.groupBy("leaf").count().collect()}
    # Large leaves are dealt out: their rows to several groups, and so are the queries that visit them.
    share = min(max(total // (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), GROUP_ROWS[0]), GROUP_ROWS[1])
    parts = lambda counts: F.element_at(F.create_map(*(F.lit(int(v)) for leaf in range(tree.leaves) for v in (leaf, counts.get(leaf, 0) // share + 1))), F.col("leaf"))
    own_part = lambda counts: F.pmod(F.xxhash64("vec_id"), parts(counts))
    all_parts = lambda counts: F.explode(F.sequence(F.lit(0).cast("long"), (parts(counts) - 1).cast("long")))
    left = rows.withColumn("row_part", own_part(sizes_of)).withColumn("query_part", all_parts(asked_of))
    right = asked.withColumn("query_part", own_part(asked_of)).withColumn("row_part", all_parts(sizes_of))

    def compare(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        values, ids, wanted = np.stack(own["vector"]).astype(np.float64), own["vec_id"].to_numpy(), np.stack(queries["vector"]).astype(np.float64)
        out = []
        for n, query in enumerate(queries["vec_id"]):
            others = ids != query
            found, scores = best(wanted[n], values[others], ids[others], values[others] @ wanted[n], k)
            out.append((np.full(len(found), query), found, scores))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    group = ["leaf", "row_part", "query_part"]
    found = left.groupBy(*group).cogroup(right.groupBy(*group)).applyInPandas(compare, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
