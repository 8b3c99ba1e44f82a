"""Groups the spellings of a word: which frequent word each rarer one is a slip of.

Two words are near if one letter put in, left out or exchanged turns one into the
other.  Such words differ by at most one letter too many and one too few, whatever
their order, so words are arranged in a trie by how often they have each letter in
turn.  A depth-first search follows every branch within that budget of one surplus
and one deficit; the words at the leaves it reaches are compared letter by letter.

The upper levels of the trie are the key that Spark groups by: a word lies in one
branch and is looked up in each branch within the budget.  More levels are taken
the more words there are, so branches stay small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocksight.llm.texts import cut, stored

#: The letters whose counts are the levels of the trie, the most telling ones first; letters beyond ASCII count in turn as one of these.
LETTERS = "etaoinrslhdcumpfgybwvkxjqz"
_LEVEL = np.zeros(256, np.int64)
_LEVEL[[ord(c) for c in LETTERS]] = np.arange(len(LETTERS))
_LEVEL[0xC0:] = np.arange(0x40) % len(LETTERS)

#: Letters of one kind that are told apart in a word; more count as so many.
MOST = 15
#: Pairs that one step of the search holds.
STEP = 1 << 20
#: Letters of a word that are compared all at once; longer words are compared one by one.
WIDE = 48
#: Twice as many words as this times a power of two give one more level of branches.
BRANCH_WORDS = 20_000

LOWER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


def runs_of(least: int) -> re.Pattern:
    """Runs of at least so many letters a to z and U+00C0 to U+00FF, in lower-cased UTF-8."""
    return re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % least)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """word, n: the runs of Latin letters in whole texts, A to Z lower-cased, that are long and frequent enough.

    Null and empty texts have no words; repeated rows count each time.
    """
    found = runs_of(least_letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        table = lambda: pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for part in cut([batch], "text"):
                for t in part.column("text").to_pylist():
                    counts.update(found.findall(t.encode().translate(LOWER)) if t else ())
                if len(counts) > 500_000:
                    yield table()
                    counts.clear()
        yield table()

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words one after the other, where each word begins and ends, and its count of each of LETTERS."""
    data = "".join(words.to_pylist()).encode("latin-1")
    ends = np.cumsum(np.array([0, *map(len, words.to_pylist())]))
    data = np.frombuffer(data, np.uint8)
    cells = np.repeat(np.arange(len(words)) * len(LETTERS), np.diff(ends)) + _LEVEL[data]
    counts = np.bincount(cells, minlength=len(words) * len(LETTERS)).reshape(-1, len(LETTERS))
    return data, ends, np.minimum(counts, MOST)  # counts that differ by one still differ by no more


class CountTrie:
    """Vectors of counts; each level leads from a node and a count to the node below, or to -1."""

    def __init__(self, vectors: np.ndarray):
        self.words = np.lexsort(vectors.T[::-1])
        rows = vectors[self.words]
        new, parent = np.arange(len(rows)) == 0, np.zeros(len(rows), np.int64)
        self.levels = []
        for column in rows.T:
            new = new.copy()
            new[1:] |= column[1:] != column[:-1]
            below = np.full((parent[-1] + 1 if len(rows) else 1, MOST + 3), -1, np.int32)  # counts from -1 to MOST + 1
            node = np.cumsum(new) - 1
            below[parent[new], column[new] + 1] = node[new]
            self.levels.append(below)
            parent = node
        self.starts = np.append(np.flatnonzero(new), len(rows))
        self.vectors = rows[self.starts[:-1]]

    def search(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of wanted and leaves whose counts are theirs but for one letter more, one less, or both.

        The search is depth first, over many rows at a time.
        """
        start = np.arange(len(wanted))
        stack = [(0, start, np.zeros(len(start), np.int32), np.zeros(len(start), np.uint8))]
        while stack:
            level, row, node, spent = stack.pop()
            if len(row) > STEP:
                half = len(row) // 2
                stack += [(level, row[half:], node[half:], spent[half:]), (level, row[:half], node[:half], spent[:half])]
            elif level == len(self.levels):
                yield row, node
            else:
                below, count, parts = self.levels[level], wanted[row, level] + 1, []
                for more, price in ((0, 0), (1, 1), (-1, 2)):  # as many, a surplus, a deficit
                    able = np.flatnonzero(spent & price == 0) if price else slice(None)
                    child = below[node[able], count[able] + more]
                    hit = np.flatnonzero(child >= 0)
                    own = able[hit] if price else hit
                    parts.append((row[own], child[hit], spent[own] | price))
                stack.append((level + 1, *(np.concatenate(x) for x in zip(*parts))))


class Spellings:
    """Words as rows of letters, from the front and from the back."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends, self.sizes = data, ends, np.diff(ends)
        row, place = np.repeat(np.arange(len(self.sizes)), self.sizes), np.arange(len(data)) - np.repeat(ends[:-1], self.sizes)
        back = np.repeat(self.sizes, self.sizes) - 1 - place
        width = min(WIDE, int(self.sizes.max(initial=1)))
        self.front, self.rear = np.zeros((len(self.sizes), width), np.uint8), np.zeros((len(self.sizes), width), np.uint8)
        for side, at in ((self.front, place), (self.rear, back)):
            side[row[at < width], at[at < width]] = data[at < width]
        half = max(1, int(self.sizes.min(initial=2)) // 2)  # one change leaves the first or the last half of a word whole
        self.halves = [np.unique(np.ascontiguousarray(side[:, :half]).view(f"V{min(half, width)}").ravel(), return_inverse=True)[1] for side in (self.front, self.rear)]

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which of the pairs (a, b) of different words are one change apart."""
        maybe = np.flatnonzero((self.halves[0][a] == self.halves[0][b]) | (self.halves[1][a] == self.halves[1][b]))
        a, b = a[maybe], b[maybe]
        longer = np.maximum(self.sizes[a], self.sizes[b])
        same = np.zeros(len(a), np.int64)
        for side in (self.front, self.rear):
            differs = side[a] != side[b]
            same += np.where(differs.any(1), differs.argmax(1), side.shape[1])
        found = same >= longer - 1
        for k in np.flatnonzero(longer > self.front.shape[1]):
            x, y = (self.data[self.ends[i] : self.ends[i + 1]].tobytes() for i in (a[k], b[k]))
            x, y = sorted((x, y), key=len)
            at = next((j for j in range(len(x)) if x[j] != y[j]), len(x))
            found[k] = x[at:] == y[at + 1 :] or x[at + 1 :] == y[at + 1 :]
        return maybe[found]


def _search_branch(branch: pa.Table) -> pa.Table:
    """How many near words each word has in a branch of the trie, and the most frequent of them."""
    branch = branch.combine_chunks()
    branch = branch.sort_by([("inside", "descending"), ("word", "ascending")])
    inside = int(np.sum(branch["inside"].to_numpy()))
    words, n = branch["word"].combine_chunks(), branch["n"].to_numpy()
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if inside:
        data, ends, counts = letter_counts(words)
        trie, every, spelt = CountTrie(counts[:inside]), CountTrie(counts), Spellings(data, ends)
        for group, leaf in trie.search(every.vectors):
            # All words with the counts of the group against all words at the leaf, some pairs at a time.
            wide = np.diff(trie.starts)[leaf]
            upto = np.cumsum(np.diff(every.starts)[group] * wide)
            for lo in range(0, int(upto[-1]) if len(upto) else 0, STEP):
                pair = np.arange(lo, min(lo + STEP, upto[-1]))
                k = np.searchsorted(upto, pair, "right")
                i, j = np.divmod(pair - np.append(0, upto)[k], wide[k])
                a, b = every.words[every.starts[group[k]] + i], trie.words[trie.starts[leaf[k]] + j]
                once = np.flatnonzero((a >= inside) | (a < b))  # words of one branch meet twice
                a, b = a[once], b[once]
                hit = spelt.near(a, b)
                found.append((a[hit], b[hit]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((pc.rank(words, tiebreaker="first").to_numpy()[b], -n[b], a))
    a, b = a[order], b[order]
    word, first, times = np.unique(a, return_index=True, return_counts=True)
    return pa.table({"word": words.take(pa.array(word)), "near": pa.array(times, pa.int64()), "form": words.take(pa.array(b[first])), "form_n": pa.array(n[b[first]], pa.int64())})


def branches(words: DataFrame, levels: int) -> DataFrame:
    """Each word in its own branch (`inside`), and in every lower one within the budget to be looked up there."""
    one = np.eye(levels + 1, dtype=np.int64)[:, :levels]  # the last row changes nothing
    steps = np.unique([more - less for more in one for less in one], axis=0)
    steps = steps[[tuple(s) <= (0,) * levels for s in steps]]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                part = batch.slice(start, 10_000)
                counts = letter_counts(part.column("word"))[2][:, :levels]
                row, step = np.divmod(np.arange(len(counts) * len(steps)), len(steps))
                goal = counts[row] + steps[step]
                fits = (goal >= 0).all(1)
                names = [b.tobytes() for b in goal[fits].astype("<u4")]
                inside = (steps[step[fits]] == 0).all(1)
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), *(part.column(c).take(pa.array(row[fits])) for c in ("word", "n")), pa.array(inside)], ["branch", "word", "n", "inside"])

    return words.select("word", "n").mapInArrow(place, "branch binary, word string, n long, inside boolean")


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """word, n, `n_near`, `form`, `form_n`, `root` for a table of different words of Latin letters and their counts.

    A word's form is its most frequent near word, the first in code point order
    among equals, if that is at least so many times as frequent; else null.  Its root is the
    last of the forms that follow from it, or itself.  Words without letters or
    with others than a to z and U+00C0 to U+00FF raise an error; null words are left out.
    """
    words = stored(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    levels = min(len(LETTERS), max(1, (words.count() // BRANCH_WORDS).bit_length()))
    parts = branches(words, levels).groupBy("branch").applyInArrow(_search_branch, "word string, near long, form string, form_n long")
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    near = parts.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    formed = words.join(near, "word", "left").withColumn("best", F.when(F.col("best.form_n") >= times * F.col("n"), F.col("best")))
    formed = stored(formed.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), F.col("best.form_n").alias("form_n")))
    roots = last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def last_forms(links: DataFrame) -> DataFrame:
    """word, root: where each chain of links (word, root) ends; each round doubles the steps taken."""
    links = links.checkpoint()
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links
