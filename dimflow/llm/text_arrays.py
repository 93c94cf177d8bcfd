"""Whole columns of text as numpy arrays of bytes, words, lines and their hashes.

An Arrow string column already holds its texts as one byte buffer with offsets.
Working on that buffer splits and hashes millions of words without making a
Python string for each. A NULL text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit code for each byte; capital letters share those of the small ones.
_CODES = mix((LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash's base, and of its inverse modulo 2**64; those for very long texts aren't kept."""
    if len(_POWERS[0]) >= n:
        return _POWERS
    size = 3 << 17 if n <= 3 << 17 else max(n, 3 << 19)
    powers = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps))
    if n <= 3 << 19:
        _POWERS[:] = powers
    return powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text i is bytes[offsets[i]:offsets[i + 1]]."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_letters(data: np.ndarray) -> np.ndarray:
    """The bytes with capital letters of Latin alphabets, such as É, made small; A-Z stay, as hashes ignore their case."""
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data = data.copy()
    data[1:][capital] += 0x20
    return data


def slices(offsets: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Row ranges of at most so many bytes each (a longer text has one to itself)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def hash_segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[starts[i]:ends[i]], equal for texts that differ in A-Z and a-z only."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts) of the runs of other bytes than white space; text i has words firsts[i] to firsts[i + 1]."""
    ink = ~WHITE_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = ink[:-1]
    starts = np.flatnonzero(ink & (~before | breaks[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = ink[1:]
    ends = np.flatnonzero(ink & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts) of the lines between line feeds; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 0x0A)
    firsts = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    starts = np.empty(firsts[-1], np.int64)
    ends = np.empty(firsts[-1], np.int64)
    is_first = np.zeros(firsts[-1], bool)
    is_first[firsts[:-1]] = True
    starts[is_first], starts[~is_first] = offsets[:-1], feeds + 1
    is_last = np.zeros(firsts[-1], bool)
    is_last[firsts[1:] - 1] = True
    ends[is_last], ends[~is_last] = offsets[1:], feeds
    return starts, ends, firsts


def strip(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines without white space at either end; one of white space alone becomes empty."""
    word_starts, word_ends, _ = words(data, offsets)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = high > low
    stripped_starts, stripped_ends = starts.copy(), starts.copy()
    stripped_starts[full], stripped_ends[full] = word_starts[low[full]], word_ends[high[full] - 1]
    return stripped_starts, stripped_ends


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, firsts, hashes) of all words, found slice by slice to save memory."""
    parts, firsts, count = [], [np.zeros(1, np.int64)], 0
    for a, b in slices(offsets):
        low = offsets[a]
        part = data[low : offsets[b]]
        starts, ends, own = words(part, offsets[a : b + 1] - low)
        parts.append((starts + low, ends + low, hash_segments(part, starts, ends)))
        firsts.append(own[1:] + count)
        count += len(starts)
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), firsts[0], np.zeros(0, np.uint64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    return starts, ends, np.concatenate(firsts), hashes


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The segments one after the other, with a space after each."""
    sizes = ends - starts + 1
    firsts = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) + np.repeat(starts - firsts, sizes)
    out = np.append(data, np.uint8(0x20))[np.minimum(at, len(data))]
    out[firsts + sizes - 1] = 0x20
    return out
