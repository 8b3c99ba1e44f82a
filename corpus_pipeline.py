"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns what it keeps; `run` writes
the result of each as Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm import decontaminate, line_dedup, near_dedup, piece_tokens, queries, toxicity
from stocksight.llm.texts import stored
from stocksight.sources.storage import table_path


def set_aside(docs: DataFrame, *results: str) -> tuple[DataFrame, list[Column]]:
    """docs with columns that are called like a stage's results renamed, and its own columns to select afterwards."""
    names = {c: f"own_{c}_" if c in results else c for c in docs.columns}
    return docs.withColumnsRenamed(names), [F.col(f"`{now}`").alias(c) for c, now in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = queries.toxicity_model(docs.select("doc_id", "text"), spark.read.parquet(table_path(data_dir, "labels")))
    docs, own = set_aside(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, to="toxicity").where("toxicity < 0.5").select(own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of three lines that came before; one that has nothing else is left out."""
    docs, own = set_aside(docs, "n_lines", "n_removed")
    left = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(own)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least doc_id of each group of near copies, once if its row is repeated."""
    groups = near_dedup.group_near_copies(docs).withColumnRenamed("doc_id", "id").groupBy("id").agg(
        F.max((F.col("id").eqNullSafe(F.col("group_id"))).cast("int")).alias("kept"), F.count("*").alias("rows"))
    groups = stored(groups)
    same = docs["doc_id"].eqNullSafe(groups["id"])
    single = docs.join(groups.where("kept = 0 or rows > 1"), same, "left_anti")
    repeated = docs.join(groups.where("kept = 1 and rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    docs, own = set_aside(docs, "n_words", "hit_words", "hit_items")
    return decontaminate.find_benchmark_passages(docs, benchmark).where(F.size("hit_words") == 0).select(own)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, the piece ids of the text with an end id, and the text that they decode to."""
    model = queries.tokenizer_file("piece_bpe_32k.model")
    return piece_tokens.encode_pieces(docs.select("doc_id", "text"), model, end_id=queries.PIECE_END_ID, decoded="text").select("doc_id", "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("benchmark passages", drop_benchmark_passages),
    ("piece ids", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
