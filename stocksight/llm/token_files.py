"""Token-id files: ids packed into 64-bit words, read back without a loop over ids.

A word holds a selector in its low 4 bits and as many ids as fit into the other
60 at one of 14 widths.  Ids of over 60 bits are escaped: selector 0, and the id
whole in the next word.  Ids are packed in blocks of 1,024; each block's first
word is kept beside the words, so every block decodes on its own.  One Parquet
row holds the ids of some consecutive documents, whole ones, with their lengths.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from stocksight.llm.texts import Memo, cut

BLOCK = 1024
#: Ids in a word by selector; the width of each is 60 bits divided by it.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
#: Ids in a row, unless one document has more.
ROW_IDS = 1 << 17


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold ids (unsigned 64-bit), and the first word of each block."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[-1], np.uint64)
    padded[:n] = ids
    high = padded >> np.uint64(32)
    bits = np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], np.frexp((padded & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]).astype(np.uint8)
    bits[n:] = 255
    # The selector of a word that begins at each id: the most ids of its block that all fit.
    selector = (bits[: blocks * BLOCK] <= 60).astype(np.uint8)
    going = np.flatnonzero(selector)  # where the next selector may still do
    widest, room = bits[going], BLOCK - going % BLOCK
    for s in range(2, len(COUNTS)):
        for k in range(COUNTS[s - 1], COUNTS[s]):
            widest = np.maximum(widest, np.where(room > k, bits[going + k], 255))
        fits = widest <= WIDTHS[s]
        going, widest, room = going[fits], widest[fits], room[fits]
        selector[going] = s
    # All blocks step from word to word together.
    starts, at = [], np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, n)
    while len(at):
        starts.append(at)
        at = at + COUNTS[selector[at]]
        more = at < end
        at, end = at[more], end[more]
    start = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    chosen = selector[start]
    size = np.where(chosen == 0, 2, 1)
    place = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint64)
    for s in np.unique(chosen):
        first, to = start[chosen == s], place[chosen == s]
        if s == 0:
            out[to + 1] = padded[first]
            continue
        word = np.full(len(first), s, np.uint64)
        for k in range(COUNTS[s]):
            word |= padded[first + k] << np.uint64(4 + k * WIDTHS[s])
        out[to] = word
    return out, place[np.searchsorted(start, np.arange(blocks) * BLOCK)].astype(np.uint32)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The n ids that pack was given."""
    chosen = (words & np.uint64(15)).astype(np.int64)
    whole = np.zeros(len(words) + 1, bool)  # the word after an escape is an id, whatever its low bits say
    for k in np.flatnonzero(chosen == 0):
        whole[k + 1] = not whole[k]
    whole = whole[:-1]
    chosen[whole] = 0
    count = np.where(whole, 0, COUNTS[chosen])
    before = np.cumsum(count) - count
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    start = block * BLOCK + before - before[offsets[block]]
    out = np.zeros(len(offsets) * BLOCK, np.uint64)
    for s in np.unique(chosen[~whole]):
        mine = ~whole & (chosen == s)
        first, word = start[mine], words[mine]
        if s == 0:
            out[first] = words[np.flatnonzero(mine) + 1]
            continue
        for k in range(COUNTS[s]):
            out[first + k] = (word >> np.uint64(4 + k * WIDTHS[s])) & np.uint64((1 << int(WIDTHS[s])) - 1)
    return out[:n]


class WordIds:
    """Ids of texts from a tokenizer file.

    Where the tokenizer drops white space, no token crosses a blank or a line
    end, so texts are split there and each word's ids are looked up once known.
    """

    #: Letters that stay single when normalised, then marks that never join them.
    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|]*)")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer, pre_tokenizers

        config = json.loads(tokenizer)
        self.whole = Tokenizer.from_str(tokenizer)
        self.level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        split = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        steps = [x["type"] for x in (config["normalizer"] or {}).get("normalizers", [])]
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and bool(split.get("invert")) and split.get("behavior") == "Removed"
        self.letters, self.marks = Memo(self.model_ids), Memo(self.library_ids, 10_000)
        self.known = Memo(self.word_ids)

    def library_ids(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()

    def model_ids(self, word: str) -> bytes:
        return array("I", [x.id for x in self.whole.model.tokenize(word if word.isascii() else self.level.pre_tokenize_str(word)[0][0])]).tobytes()

    def word_ids(self, word: str) -> bytes:
        plain = self.PLAIN.fullmatch(word)
        if not plain:
            return self.library_ids(word) if word else b""
        return self.letters[plain[1].lower()] + (self.marks[plain[2]] if plain[2] else b"")

    def __call__(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers."""
        if not self.by_word:
            return self.library_ids(text)
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _loaded(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes each text's ids and end_id in ascending order of key, NULL keys first.

    Null and empty texts have the end id alone; equal keys keep no set order among
    themselves; an empty table gives files without rows.
    """
    kind = docs.schema[key].dataType
    schema = StructType([
        StructField("part", IntegerType()), StructField("first", LongType()), StructField("n_ids", LongType()),
        StructField("keys", ArrayType(kind)), StructField("lengths", ArrayType(LongType())),
        StructField("offsets", BinaryType()), StructField("words", BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part, first = _loaded(tokenizer), TaskContext.get().partitionId(), 0
        end = array("I", [end_id]).tobytes()
        for batch in cut(batches, text, 4 << 20):
            keys, texts, row = batch.column(0), batch.column(1).to_pylist(), 0
            while row < len(texts):
                parts, lengths, begun, size = [], [], row, 0
                while row < len(texts) and size < ROW_IDS:
                    parts += ids_of(texts[row] or ""), end
                    lengths.append(len(parts[-2]) // 4 + 1)
                    size += lengths[-1]
                    row += 1
                words, offsets = pack(np.frombuffer(b"".join(parts), np.uint32).astype(np.uint64))
                values = [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([size], pa.int64()),
                          pa.ListArray.from_arrays(pa.array([0, row - begun], pa.int32()), keys.slice(begun, row - begun)),
                          pa.array([lengths], pa.list_(pa.int64())), pa.array([offsets.tobytes()]), pa.array([words.tobytes()])]
                yield pa.RecordBatch.from_arrays(values, schema.names)
                first += size

    docs.select(key, text).orderBy(key).mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document: key, `start` (ids of all documents before it), `n_tokens`, and `ids` as little-endian unsigned 32-bit integers."""
    files = spark.read.parquet(path)
    # One row for each file written, so a single window over them stays small.
    begins = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begin"))
    schema = StructType([StructField(key, files.schema["keys"].dataType.elementType), StructField("start", LongType()), StructField("n_tokens", LongType()), StructField("ids", BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                begin, n, offsets, words = (batch.column(c)[row].as_py() for c in ("begin", "n_ids", "offsets", "words"))
                ids = unpack(np.frombuffer(words, np.uint64), np.frombuffer(offsets, np.uint32), n).astype("<u4")
                lengths = batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                at = np.concatenate([[0], ends * 4]).astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(at), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("keys")[row].values, pa.array(begin + ends - lengths), pa.array(lengths), binary], schema.names)

    return files.join(begins, "part").select((F.col("begin") + F.col("first")).alias("begin"), "n_ids", "offsets", "words", "keys", "lengths").mapInArrow(decode, schema)
