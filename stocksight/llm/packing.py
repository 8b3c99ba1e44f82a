"""Packs documents into training sequences of one size, each with its lexical neighbours.

Documents are sorted by what they are about and cut into shards, and each shard has
an inverted index of its token ids with BM25 weights.  A sequence begins with an
unused document, the seed.  The index returns the seed's unused neighbours, best
first, which fill the sequence as long as they fit; the best one left is cut at its
end, and its rest is the next seed.  So all sequences are full but the last of each
partition, and every token is in exactly one of them.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from stocksight.llm.texts import cut, stored

#: Tokens that one index covers, and that one partition packs.
SHARD_TOKENS, PARTITION_TOKENS = 1 << 20, 1 << 22
#: The usual constants of BM25: how soon repeats stop counting, and how much long documents are discounted.
REPEATS, LENGTH = 1.2, 0.75
#: Terms of a seed that are looked up, the weightiest, and neighbours that are tried for a sequence.
TERMS, NEIGHBOURS = 24, 48


class ByteLevelIds:
    """Ids of texts from the file of a byte-level tokenizer.

    Where the file's merges are in the order of their ids, tiktoken gives the same
    ids as the tokenizers library in a fraction of the time.  Texts without two
    white spaces in a row need no look-ahead, which takes half of what is left.
    """

    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
    WIDE = re.compile(r"\s\s")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        config = json.loads(tokenizer)
        kind = config["pre_tokenizer"] or {}
        self.library = Tokenizer.from_str(tokenizer)
        self.added = [t["content"] for t in config["added_tokens"]]
        self.pieces = None
        if config["normalizer"] is None and kind.get("type") == "ByteLevel" and kind["use_regex"] and not kind["add_prefix_space"]:
            self.pieces = self.by_rank(config["model"])
        if self.pieces:
            import tiktoken

            self.plain, self.any = (tiktoken.Encoding("byte level", pat_str=self.PARTS + end, mergeable_ranks=self.pieces, special_tokens={}) for end in (r"\s+", r"\s+(?!\S)|\s+"))

    def by_rank(self, model: dict) -> dict[bytes, int] | None:
        """The bytes of each piece, or None unless pieces merge in the order of their ids."""
        merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ranks = [model["vocab"].get(m) for m in merges]
        if model.get("ignore_merges") or None in ranks or any(a >= b for a, b in zip(ranks, ranks[1:])):
            return None
        printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}  # bytes that stand for themselves in the file; the others follow U+0100
        letters = {chr(b): b for b in printed} | {chr(0x100 + k): b for k, b in enumerate(sorted({*range(256)} - printed))}
        return {bytes(letters[c] for c in piece): k for piece, k in model["vocab"].items() if piece not in self.added}

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if self.pieces and not any(t in text for t in self.added):
            return array("I", (self.any if self.WIDE.search(text) else self.plain).encode_ordinary(text)).tobytes()
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()


@cache
def _loaded(tokenizer: str) -> ByteLevelIds:
    return ByteLevelIds(tokenizer)


@dataclass
class Piece:
    """A stretch of a document that is to go into one sequence, or several."""

    key: object
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.key, self.start, self.doc_tokens, self.ids[:at]), Piece(self.key, self.start + at, self.doc_tokens, self.ids[at:])


class Index:
    """An inverted index of pieces by token id, with the BM25 weight of each posting."""

    def __init__(self, pieces: list[Piece]):
        self.size = len(pieces)
        lengths = np.array([len(p.ids) for p in pieces])
        ids = np.concatenate([p.ids for p in pieces]).astype(np.int64)
        width = int(ids.max()) + 1
        pairs, times = np.unique(np.repeat(np.arange(self.size), lengths) * width + ids, return_counts=True)
        row, term = np.divmod(pairs, width)
        held = np.bincount(term, minlength=width)
        rare = np.log1p((self.size - held + 0.5) / (held + 0.5))
        weight = rare[term] * times * (REPEATS + 1) / (times + REPEATS * (1 - LENGTH + LENGTH * lengths[row] / lengths.mean()))
        self.own = np.searchsorted(row, np.arange(self.size + 1))
        self.terms, self.weights = term, weight
        order = np.argsort(term, kind="stable")
        self.rows, self.scores = row[order], weight[order]
        self.ends = np.append(0, np.cumsum(held))

    def neighbours(self, piece: int, unused: np.ndarray) -> np.ndarray:
        """Unused pieces that share the weightiest terms of a piece, best first."""
        lo, hi = self.own[piece], self.own[piece + 1]
        terms = self.terms[lo:hi]
        if len(terms) > TERMS:
            terms = terms[np.argpartition(self.weights[lo:hi], -TERMS)[-TERMS:]]
        lists = [slice(self.ends[t], self.ends[t + 1]) for t in terms]
        scores = np.bincount(np.concatenate([self.rows[x] for x in lists]), np.concatenate([self.scores[x] for x in lists]), self.size) * unused
        best = np.argpartition(scores, -NEIGHBOURS)[-NEIGHBOURS:] if self.size > NEIGHBOURS else np.arange(self.size)
        best = best[scores[best] > 0]
        return best[np.lexsort((best, -scores[best]))]


def fill(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Sequences of pieces, each of `size` tokens but the last."""
    index, unused = Index(pieces), np.ones(len(pieces), bool)
    seed, ahead = None, 0
    sequence: list[Piece] = []
    while True:
        if seed is None:
            while ahead < len(pieces) and not unused[ahead]:
                ahead += 1
            if ahead == len(pieces):
                break
            seed, unused[ahead] = ahead, False
        sequence.append(pieces[seed])
        room, too_long = size - len(pieces[seed].ids), None
        for k in index.neighbours(seed, unused) if room else ():
            if len(pieces[k].ids) <= room:
                sequence.append(pieces[k])
                unused[k] = False
                room -= len(pieces[k].ids)
                if not room:
                    break
            elif too_long is None:
                too_long = k
        seed = None
        while room:  # the best neighbour left is cut, or what comes next in the shard
            if too_long is None:
                too_long = next((k for k in range(ahead, len(pieces)) if unused[k]), None)
                if too_long is None:
                    break
            unused[too_long] = False
            head, rest = pieces[too_long].split(room)
            sequence.append(head)
            room -= len(head.ids)
            if len(rest.ids):
                pieces[too_long], seed = rest, too_long
            too_long = None
        if room:
            break
        yield sequence
        sequence = []
    if sequence:
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each piece: key, start, doc_tokens, sequence_id, offset, and `ids` as little-endian unsigned 32-bit integers.

    `start` counts the document's ids before the piece and doc_tokens all of them,
    end_id included; `offset` is the piece's place in its sequence.  Null and empty
    texts have end_id alone.  A document longer than a sequence fills whole ones by
    itself, and only its rest is packed with others.  Repeated rows and keys are
    documents of their own, null keys too; an empty table has no pieces.
    """
    kind = docs.schema[key].dataType
    fields = [StructField("key", kind), StructField("start", LongType()), StructField("doc_tokens", LongType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = _loaded(tokenizer), array("I", [end_id]).tobytes()
        for batch in cut(batches, "text"):
            row, start, tokens, subject, parts = [], [], [], [], []
            for k, t in enumerate(batch.column("text").to_pylist()):
                ids = ids_of(t or "") + end
                for at in range(0, len(ids), 4 * size):
                    row.append(k)
                    start.append(at // 4)
                    tokens.append(len(ids) // 4)
                    parts.append(ids[at : at + 4 * size])
                    subject.append(about(np.frombuffer(parts[-1], np.uint32)))
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), pa.array(start, pa.int64()), pa.array(tokens, pa.int64()), pa.array(subject, pa.int32()), pa.array(parts, pa.binary())], ["key", "start", "doc_tokens", "subject", "ids"])

    pieces = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, StructType([*fields, StructField("subject", IntegerType()), StructField("ids", BinaryType())])))
    whole = F.length("ids") == 4 * size
    alone = pieces.where(whole).select("key", "start", "doc_tokens", (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id"), F.lit(0).alias("offset"), "ids")
    rest = pieces.where(~whole)
    partitions = 1 + (rest.agg(F.sum(F.length("ids"))).first()[0] or 0) // (4 * PARTITION_TOKENS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, tokens = TaskContext.get().partitionId() << 33, [], 0

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    out.append((p.key, p.start, p.doc_tokens, 2 * number, offset, p.ids.tobytes()))
                    offset += len(p.ids)
                number += 1
            columns = list(zip(*out)) or [()] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        types, names = None, ["key", "start", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            types = types or [batch.schema.field("key").type, pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            for k, start, n, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "start", "doc_tokens", "ids"))):
                held.append(Piece(k, start, n, np.frombuffer(ids, "<u4")))
                tokens += len(held[-1].ids)
                if tokens >= SHARD_TOKENS:
                    full = list(fill(held, size))
                    held = full.pop() if sum(len(p.ids) for p in full[-1]) < size else []  # goes on in the next shard
                    tokens = sum(len(p.ids) for p in held)
                    yield table(full)
        if held:
            yield table(list(fill(held, size)))

    # The hash splits a subject that very many documents share, and sets the order within it.
    order = ["subject", F.xxhash64("key", "start", "ids")]
    packed = rest.repartitionByRange(partitions, *order).sortWithinPartitions(*order, "key").select("key", "start", "doc_tokens", "ids")
    packed = packed.mapInArrow(pack, StructType([*fields, StructField("sequence_id", LongType()), StructField("offset", IntegerType()), StructField("ids", BinaryType())]))
    return alone.unionByName(packed).withColumnRenamed("key", key)


def about(ids: np.ndarray) -> int:
    """The largest id that a piece has more than once, else its largest: tokenizers number pieces by how common they are, so it tells most."""
    ids = np.sort(ids)
    repeated = ids[1:][ids[1:] == ids[:-1]]
    return int(repeated[-1] if len(repeated) else ids[-1])
