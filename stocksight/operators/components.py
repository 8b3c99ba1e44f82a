"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (its least node) for every node of links, a table of two columns of one orderable type.

    Each round links all larger neighbours of a node to its least one, then all
    smaller ones, until every node hangs from the least of its component.  The
    number of rounds grows with the logarithm of the longest chain.  Links with a
    NULL end are left out; a link from a node to itself names a node.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    given = links.where(a.isNotNull() & b.isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    edges, before = given.where("node != root"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined = edges.join(least, "node")
        edges = joined.select("node", F.col("least").alias("root")).union(joined.where("root != least").select("root", "least")).distinct().checkpoint()
    alone = given.select(F.col("root").alias("node")).union(given.select("node")).distinct().join(edges.select("node"), "node", "left_anti")
    return edges.select("node", F.col("root").alias("component")).union(alone.select("node", F.col("node").alias("component")))
