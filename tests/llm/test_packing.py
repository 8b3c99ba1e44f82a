"""Packed sequences: ids equal to the library's, every token once, and little padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from stocksight.llm import packing
from stocksight.llm.packing import ByteLevelIds, Index, Piece, fill, pack_documents

FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up: odd characters, runs of white space, contractions, names of special tokens, and one long text."""
    rng = random.Random(9)
    letters = "ab the\n  \t éü日本²½🙂thinger.,0's't'LL<|endoftext|>\x00\x1c\x85\xa0 İΣ"
    parts = ["<|endoftext|>", "  ", " ", "\n", "don't", "we'll", "word", ", ", "\n\n", "\x1c ", "\xa0 \n"]
    out = ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(1500)]
    out += ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(1500)]
    return [*out, None, "", " ", "  ", "one line\nand the next", "the " * 30_000, "same", "same"]


def test_ids_equal_the_library(texts):
    library, own = Tokenizer.from_str(FILE), ByteLevelIds(FILE)
    assert own.pieces
    for text in texts:
        assert np.frombuffer(own(text or ""), np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("size, shard", [(64, 1 << 20), (64, 700), (2048, 5000)])
def test_every_token_is_in_one_place(spark, monkeypatch, texts, size, shard):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard)
    rows = [(k, t, 1, "x") for k, t in enumerate(texts)] + [(None, "no key", 1, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(3)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(table, FILE, 1, size).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    library = Tokenizer.from_str(FILE)
    for key, text, *_ in rows:
        pieces = sorted(docs[key], key=lambda r: r.start)
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(len(p.ids) // 4 for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    partial = 0
    for pieces in sequences.values():
        end = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == end
            end += len(p.ids) // 4
        assert 0 < end <= size
        partial += end < size
    assert partial <= 1  # one partition, so one sequence that is not full


def test_neighbours_share_the_rare_words():
    rng = np.random.default_rng(3)
    pieces = [Piece(k, 0, 0, np.concatenate([rng.integers(0, 50, 60), np.full(4, 1000 + k % 10)]).astype(np.uint32)) for k in range(200)]
    index, unused = Index(pieces), np.ones(200, bool)
    unused[[0, 10]] = False
    found = index.neighbours(0, unused)
    assert set(found[:18]) == {k for k in range(20, 200, 10)} and not {0, 10} & set(found)
    together = [len({p.key % 10 for p in s}) for s in fill(pieces, 640)]
    assert np.mean(together) < 3


def test_repeated_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(1, "twice the same")] * 2, "doc_id long, text string")
    got = pack_documents(rows, FILE, 1).collect()
    assert len(got) == 2 and len({r.sequence_id for r in got}) == 1 and sorted(r.offset for r in got) == [0, got[0].doc_tokens]
    assert pack_documents(rows.where("false"), FILE, 1).count() == 0
