"""Token operators against the libraries whose results they must equal, and exact round trips."""

from __future__ import annotations

import os
import random
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from stocksight.llm import piece_tokens, token_counts, token_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])
PIECES = (FOLDER / "piece_bpe_32k.model").read_bytes()
WORDS = (FOLDER / "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up: odd characters, runs of blanks, names of special tokens, joined pieces, and one long text."""
    rng = random.Random(5)
    letters = "ab the\n  ▁ éü日本語🙂thinger.,0's<|endoftext|></s>\x00\t\x85İΣß"
    pieces = [p for p, _ in token_counts.scored_pieces(PIECES)]
    out = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)]
    out += ["".join(rng.choices(pieces, k=rng.randint(1, 8))).replace("▁", " ") for _ in range(1500)]
    return out + [None, "", " ", "   a", "the " * 30_000, "same", "same"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_pieces_equal_the_library_and_decode_back(spark, texts):
    ids = piece_tokens.encode_pieces(table(spark, texts), PIECES, end_id=2)
    got = {r.doc_id: r for r in piece_tokens.decode_pieces(ids, PIECES).collect()}
    library = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    for k, text in enumerate(texts):
        assert got[k].ids == [*library.encode(text or ""), 2]
        assert got[k].decoded == library.decode([*library.encode(text or ""), 2])


def test_long_texts_without_spaces_take_seconds(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=PIECES)
    rng = random.Random(1)
    texts = ["".join(rng.choices("etaoinshrdlu", k=1_000_000)), "\U0001f9ff" * 100_000, "x" * 100_000]
    table = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    begun = time.monotonic()
    got = piece_tokens.encode_pieces(table, PIECES, decoded="text").orderBy("doc_id").collect()
    assert time.monotonic() - begun < 90
    assert [r.ids for r in got] == [library.encode(t) for t in texts] and [r.text for r in got] == texts and got[0].decoded == "own"


def test_unigram_counts_equal_the_library(spark, texts):
    vocabulary = token_counts.scored_pieces(PIECES)
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, texts), vocabulary, byte_fallback=False).collect()}
    for k, text in enumerate(texts):
        assert got[k] == (len(library.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**30, 2**62, 2**64 - 1])
@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
def test_packing_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    ids[: n // 3] = 0
    assert token_files.unpack(*token_files.pack(ids), n).tolist() == ids.tolist()


def test_files_hold_the_library_ids_in_key_order(spark, texts, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(table(spark, texts), WORDS, path, end_id=1)
    rows = token_files.read_token_files(spark, path).withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
    library, start = Tokenizer.from_str(WORDS), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens, row.crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_tokens.encode_pieces(none, PIECES).count() == 0
    token_files.write_token_files(none, WORDS, str(tmp_path / "none"), end_id=1)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
