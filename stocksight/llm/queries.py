"""Text and vector queries over a folder of tables, each through its operator with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocksight.llm import decontaminate, filter_audit, labelled, line_dedup, near_dedup, packing, piece_tokens, quality, substring_dedup, token_counts, token_files, toxicity, vector_search
from stocksight.sources.storage import new_work_dir, table_path

#: Id after each document in token files, and the end piece of the SentencePiece model.
FILE_END_ID, PIECE_END_ID = 1, 2

#: Labelled rows that a classifier is fitted on, at most.
TRAINING_ROWS = 6000


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the best unigram segmentation: doc_id, n_tokens."""
    pieces = token_counts.scored_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_documents(spark, data_dir), pieces).select("doc_id", "n_tokens")


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids as token files and reports each document as read back: doc_id, start, n_tokens, ids_crc32."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json").decode(), path, FILE_END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every document with an end id and decodes it again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    model = tokenizer_file("piece_bpe_32k.model")
    return piece_tokens.encode_pieces(read_documents(spark, data_dir), model, end_id=PIECE_END_ID, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside a window of ten words that a benchmark item has too: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")
    return decontaminate.find_benchmark_passages(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fitted to labelled rows outside the held-out fold."""
    return toxicity.fit_toxicity(*labelled.sample(docs, labels, "toxic", labelled.remainder("doc_id", 5) != 0, TRAINING_ROWS))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, data_dir)
    model = toxicity_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return _judged(toxicity.score_toxicity(docs, model), labelled.remainder("doc_id", 5) == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, data_dir)
    texts, marks = labelled.sample(docs, spark.read.parquet(table_path(data_dir, "labels")), "quality", labelled.remainder("doc_id", 3) != 1, TRAINING_ROWS)
    return _judged(quality.score_quality(docs, quality.fit_quality(texts, marks)), labelled.remainder("doc_id", 3) == 1)


def _judged(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of three lines or more that came before: doc_id, n_lines, n_removed, text."""
    return line_dedup.remove_repeated_lines(read_documents(spark, data_dir)).select("doc_id", "n_lines", "n_removed", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every twentieth embedding among all others: query_id, rank, vec_id, score."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    return vector_search.search_nearest(vectors, lambda key: key % 20 == 0)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document is in: doc_id, group_id, copies."""
    return near_dedup.group_near_copies(read_documents(spark, data_dir))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier ones: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    return substring_dedup.remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def neighbour_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of 2048 tokens at most, documents beside their lexical neighbours: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = packing.pack_documents(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json").decode(), FILE_END_ID)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", F.col("offset").cast("long"))


def filters_in_every_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, for all orders of them, and how many good and toxic documents go."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(docs, "source", labels=labels)
