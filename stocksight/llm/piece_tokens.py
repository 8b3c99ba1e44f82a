"""SentencePiece encoding of merge-type models by backtracking, and decoding.

A merge-type model joins the neighbouring pieces of best rank until none can be
joined.  The same result follows from left to right: take the longest piece that
matches, keep it if merging would leave it and the piece before it apart, else
try its shorter prefixes, and step back where none fits.  Positions from which no
encoding is left are marked in a bit field, so none is tried twice.
"""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from stocksight.llm.texts import Memo, add_columns, cut

SPACE = "▁"
NORMAL, USER_DEFINED = 1, 4


class PieceEncoder:
    """Encodes words with the pieces, ranks and byte pieces of a model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces or any(p.type == USER_DEFINED for p in spec.pieces):
            raise ValueError("only merge-type models that leave the text as it is are encoded here")
        self.prefix = SPACE if norm.add_dummy_prefix else ""
        self.ids = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): k for k, p in enumerate(spec.pieces) if p.type == 6}
        self.unknown = next(k for k, p in enumerate(spec.pieces) if p.type == 2)
        #: When a piece comes about: single characters at the start, the others by falling score.
        ranked = sorted((p for p in self.ids if len(p) > 1), key=lambda p: (-spec.pieces[self.ids[p]].score, self.ids[p]))
        rank_of: dict[float, int] = {}
        self.rank = {p: rank_of.setdefault(spec.pieces[self.ids[p]].score, k) for k, p in enumerate(ranked)}
        self.parts: dict[str, tuple[str, str]] = {}
        self.matches = ahocorasick.Automaton()
        for p in self.ids:
            if len(p) > 1:
                merged = self.merge(p)
                if len(merged) != 2:
                    continue  # merging never makes this piece
                self.parts[p] = merged
            self.matches.add_word(p, p)
        self.matches.make_automaton()
        self.widest = max(map(len, self.ids))
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.matches), None) for p in self.matches}
        self.apart = Memo(lambda pair: self.stay_apart(*pair), 150_000)
        self.split = re.compile(self.seams())

    def seams(self) -> str:
        """A pattern of the parts of a text that no piece joins.

        A part begins at spaces and line ends, and where a letter or digit meets
        one of the marks that no piece has beside these.
        """
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids) or any("\n" in p for p in self.ids):
            return "(?s).+"
        beside = {c for p in self.ids for a, b in zip(p, p[1:]) if a.isalnum() != b.isalnum() for c in (a, b)}
        marks, end = re.escape("".join(sorted(set(string.punctuation) - beside))), f"{SPACE}\n]|\\Z)"
        if not marks:
            return f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        seam = f"(?<=[^\\W_])(?=[{marks}])|(?<=[{marks}])(?=[^\\W_])|(?=[{end}"
        return f"{SPACE}*[^\\W_]+(?=[{marks}{end}|{SPACE}*[{marks}]+(?=[^\\W_]|[{end}|\n|{SPACE}*[^{SPACE}\n]+?(?:{seam})|{SPACE}+"

    def merge(self, piece: str) -> tuple[str, ...]:
        """The parts of a piece before its last merge, by merging its characters."""
        parts = list(piece)
        while len(parts) > 2:
            best = min((self.rank.get(a + b, 1 << 60), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == 1 << 60:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return tuple(parts)

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives these two pieces: undoes their merges, the last first, and looks for an earlier one across the seam."""
        until = 1 << 60
        while True:
            across = left + right
            if across in self.parts and self.parts[across] == (left, right) and self.rank[across] < until:
                return False
            a, b = self.rank.get(left, -1) if left in self.parts else -1, self.rank.get(right, -1) if right in self.parts else -1
            if a < 0 and b < 0:
                return True
            if a > b:
                until, left = a, self.parts[left][1]
            else:  # of equal merges the left one comes first, and so does one across the seam
                until, right = b + 1, self.parts[right][0]

    def encode(self, word: str) -> tuple[int, ...]:
        """Ids of one part of a text."""
        out: list[int] = []
        at, failed = 0, bytearray(len(word) // 8 + 1)
        while at < len(word):
            found, at = self.backtrack(word, at, failed)
            out += [self.ids[p] for p in found]
            if at < len(word):  # no piece holds this character
                out += [self.bytes[b] for b in word[at].encode()] if self.bytes else [self.unknown]
                at += 1
        return tuple(out)

    def backtrack(self, word: str, at: int, failed: bytearray) -> tuple[list[str], int]:
        """Pieces from a position up to the end or the first unknown character, and where that is; failed has a bit for each position."""
        found: list[str] = []
        longest, apart, shorter, widest = self.matches.iter_long, self.apart, self.shorter, self.widest
        ahead = True
        while True:
            if at == len(word):
                return found, at
            if ahead:  # the next piece to try is the longest that matches here
                end, piece = next(longest(word[at : at + widest]), (0, None))
                if piece is None or end + 1 > len(piece):
                    return found, at
            while piece is not None and (failed[at + len(piece) >> 3] >> (at + len(piece) & 7) & 1 or found and not apart[found[-1], piece]):
                piece = shorter[piece]
            ahead = piece is not None
            if ahead:
                found.append(piece)
                at += len(piece)
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                piece = shorter[piece]

    def parts_of(self, text: str) -> list[str]:
        return self.split.findall(self.prefix + text.replace(" ", SPACE)) if text else []


@cache
def _loaded(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", end_id: int | None = None, decoded: str | None = None) -> DataFrame:
    """Adds `ids array<int>`, each text's piece ids, with end_id after them if given.

    With `decoded`, a column of that name gets the text that the ids decode to, in
    the same pass.  Null and empty texts have no ids but the end id.  Rows are
    independent, so repeated rows have equal ids, and an empty table gives an
    empty table.  The time taken grows with a text's length, with spaces or without.
    """
    def work(batches: Iterator[pa.RecordBatch]):
        encoder = _loaded(model)
        known = Memo(lambda part: array("i", encoder.encode(part)).tobytes())
        last = b"" if end_id is None else array("i", [end_id]).tobytes()
        for batch in cut(batches, text):
            ids = [np.frombuffer(b"".join(map(known.__getitem__, encoder.parts_of(t or ""))) + last, np.int32) for t in batch.column(text).to_pylist()]
            back = [pa.array([_decoder(model).decode(x.tolist()) for x in ids], pa.string())] if decoded else []
            yield batch, [pa.array(ids, pa.list_(pa.int32())), *back]

    fields = [StructField("ids", ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]
    if decoded == text:  # the result takes the place of the text that it is made from
        kept = [c for c in docs.columns if c not in (text, "ids")]
        return encode_pieces(docs.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("_text")), model, "_text", end_id, decoded).drop("_text")
    return add_columns(docs, fields, work)


def decode_pieces(tokens: DataFrame, model: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Adds the text of each id list; control ids have none, null lists give null."""
    def work(batches: Iterator[pa.RecordBatch]):
        decoder = _decoder(model)
        for batch in cut(batches, ids):
            yield batch, [pa.array([None if x is None else decoder.decode(x) for x in batch.column(ids).to_pylist()], pa.string())]

    return add_columns(tokens, [StructField(to, StringType())], work)


@cache
def _decoder(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)
