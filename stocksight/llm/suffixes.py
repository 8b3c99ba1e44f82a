"""Suffix arrays by induced sorting, a bucket of suffixes at a time."""

from __future__ import annotations

import numpy as np

from stocksight.llm.texts import Powers, WORD_STEP, mixed

_POWERS = Powers(WORD_STEP)


def rising(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last is not."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)  # of runs of one byte
    up = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(up, np.diff(np.append(-1, ends)))


def induced(text: np.ndarray, up: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost rising ones in order.

    Going up through the buckets of first bytes, each suffix places the falling one
    before it; going down, each places the rising one before it.
    """
    seed_byte = text[seeds]
    cuts = np.searchsorted(seed_byte, np.arange(257))
    n, none = len(text), np.zeros(0, np.int64)
    falling: list[np.ndarray] = [none] * 256
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place(found: np.ndarray, byte: np.ndarray, bucket: int) -> np.ndarray:
        """Hands suffixes to the buckets of their first bytes, in order; those of this bucket come back."""
        order = np.argsort(byte, kind="stable")
        found, byte = found[order], byte[order]
        starts = np.flatnonzero(np.append(True, byte[1:] != byte[:-1])) if len(byte) else []
        own = none
        for a, b in zip(starts, [*starts[1:], len(byte)]):
            if byte[a] == bucket:
                own = found[a:b]
            else:
                waiting[byte[a]].append(found[a:b])
        return own

    def before(found: np.ndarray, kind: bool, bucket: int) -> np.ndarray:
        ahead = found[found > 0] - 1
        ahead = ahead[up[ahead] == kind]
        return place(ahead, text[ahead], bucket)

    waiting[text[-1]].append(np.array([n - 1]))
    for c in range(256):
        if not waiting[c] and cuts[c] == cuts[c + 1]:
            continue
        new = np.concatenate([none, *waiting[c]])
        waiting[c], parts = [], []
        while len(new):
            parts.append(new)
            new = before(new, False, c)
        falling[c] = np.concatenate([none, *parts])
        before(seeds[cuts[c] : cuts[c + 1]], False, c)
    out: list[np.ndarray] = []
    for c in range(255, -1, -1):
        if not waiting[c] and not len(falling[c]):
            continue
        new = np.concatenate([none, *waiting[c]])
        waiting[c] = []
        while len(new):
            out.append(new)
            new = before(new, True, c)
        before(falling[c][::-1], True, c)
        out.append(falling[c][::-1])
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of a byte array, ordered by at least the first `depth` bytes."""
    if len(text) < 2:
        return np.arange(len(text))
    up = rising(text)
    leftmost = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    if not len(leftmost):
        return induced(text, up, leftmost)
    # Any order within a byte sorts the pieces between leftmost rising suffixes.
    first = induced(text, up, leftmost[np.argsort(text[leftmost], kind="stable")])
    is_left = np.zeros(len(text), bool)
    is_left[leftmost] = True
    pieces = first[is_left[first]]
    place = np.searchsorted(leftmost, pieces)
    ends = np.append(leftmost[1:], len(text) - 1)
    powers, inverse = _POWERS.upto(len(text) + 1)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    print_of = mixed((sums[ends + 1] - sums[leftmost]) * inverse[leftmost]) + (ends - leftmost).astype(np.uint64)
    rank = np.zeros(len(leftmost), np.int64)
    rank[place] = np.cumsum(np.append(False, print_of[place][1:] != print_of[place][:-1]))
    # The pieces' names are a shorter text, whose suffixes are sorted by ever more names.
    span = 1
    while rank.max() < len(rank) - 1 and span * 2 <= depth + 2:
        ahead = np.append(rank[span:] + 1, np.zeros(min(span, len(rank)), np.int64))
        both = rank * (len(rank) + 1) + ahead
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.append(False, both[order][1:] != both[order][:-1]))
        span *= 2
    return induced(text, up, leftmost[np.argsort(rank, kind="stable")])


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        wide = wide[: len(wide) - step] | wide[step:] << np.uint64(8 * step)
    return wide[: len(text)]


def prefixes_shared(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix has its first `length` bytes in common with the one before it in the given order.

    The comparison goes through the text in its own order, so that reads are close together.
    """
    eight = words_at(text)
    follow = np.argsort(suffixes[1:]) if len(suffixes) > 1 else np.zeros(0, np.int64)
    a, b = suffixes[1:][follow], suffixes[:-1][follow]
    alive = np.flatnonzero(np.maximum(a, b) + length <= len(text))
    for offset in [*range(0, length - 8, 8), length - 8]:
        alive = alive[eight[a[alive] + offset] == eight[b[alive] + offset]]
    out = np.zeros(len(suffixes), bool)
    out[follow[alive] + 1] = True
    return out
