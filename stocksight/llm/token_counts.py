"""Token counts of a unigram vocabulary, without building the tokens.

The best segmentation of a text has the highest sum of piece scores.  For each
end of a piece, all vocabulary matches that end there come from one pass of an
Aho-Corasick automaton; the best score and the number of pieces are carried on.
Of equal scores the piece that starts first stays, as in the tokenizers library,
and characters without a piece cost ten less than the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from stocksight.llm.texts import Memo, add_columns, cut

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the pieces of best segmentations; unknown characters count their bytes with byte_fallback, else once per run."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...], byte_fallback: bool):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.by_bytes = byte_fallback
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        crossing = SPACE not in self.single or any(re.search(f"[^{SPACE}]{SPACE}", p) for p, _ in vocabulary)
        #: Parts of a text that no piece joins.
        self.split = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def count(self, part: str) -> int:
        n = len(part)
        score, pieces, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        done = 0  # ends up to here are settled

        def settle(end: int, found: list[tuple[int, float]]) -> None:
            best, start, known = None, end - 1, True
            for size, own in found:  # the longest first
                if best is None or score[end - size] + own > best:
                    best, start = score[end - size] + own, end - size
            if part[end - 1] not in self.single and (best is None or score[end - 1] + self.unknown > best):
                best, start, known = score[end - 1] + self.unknown, end - 1, False
            more = 1 if known else len(part[start].encode()) if self.by_bytes else 0 if unknown[start] else 1
            score[end], pieces[end], unknown[end] = best, pieces[start] + more, not known

        found: list[tuple[int, float]] = []
        for at, match in self.matches.iter(part):
            while done < at:
                done += 1
                settle(done, found)
                found = []
            found.append(match)
        while done < n:
            done += 1
            settle(done, found)
            found = []
        return pieces[n]


@cache
def _loaded(vocabulary: tuple[tuple[str, float], ...], byte_fallback: bool) -> UnigramCounter:
    return UnigramCounter(vocabulary, byte_fallback)


def scored_pieces(model: bytes) -> tuple[tuple[str, float], ...]:
    """The ordinary pieces of a SentencePiece model file and their scores."""
    from sentencepiece import sentencepiece_model_pb2

    return tuple((p.piece, p.score) for p in sentencepiece_model_pb2.ModelProto.FromString(model).pieces if p.type == 1)


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...], byte_fallback: bool = True, text: str = "text") -> DataFrame:
    """Adds `n_tokens long`; null and empty texts have none.

    A text gets a space in front, and spaces are matched as pieces write them.
    """
    def work(batches: Iterator[pa.RecordBatch]):
        counter = _loaded(vocabulary, byte_fallback)
        known = Memo(counter.count)
        for batch in cut(batches, text):
            counts = [sum(map(known.__getitem__, counter.split.findall(SPACE + t.replace(" ", SPACE)))) if t else 0 for t in batch.column(text).to_pylist()]
            yield batch, [pa.array(counts, pa.int64())]

    return add_columns(docs, [StructField("n_tokens", LongType())], work)
