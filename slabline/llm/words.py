"""Words of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a run of bytes other than ASCII white space (U+0020, U+0009 to
U+000D). Hashing works on the UTF-8 bytes of many texts at once, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table))
        _powers = tuple(tables)
    return _powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null texts
    are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), starts


def blocks(starts: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts [i, j) of about ``size`` bytes each; a
    longer text is a run of its own."""
    i, n = 0, len(starts) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def span_hashes(part: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch part[begin:end] of bytes, or of hashes of
    words, the same wherever it stands."""
    values = _BYTE[part] if part.dtype == np.uint8 else part
    power, inverse = _power_tables(len(part) + 1)
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(values * power[: len(part)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * inverse[begins] + (ends - begins).astype(np.uint64))


def hashed_words(data: np.ndarray, starts: np.ndarray, lower: bool = False, apart: np.ndarray = SPACE):
    """Hashes of all words of consecutive texts, with the first word of each
    text (one entry more than texts) and the byte range of each word. Words
    are what stands between the bytes marked in ``apart``."""
    low, high = int(starts[0]), int(starts[-1])
    part = data[low:high]
    edges = starts - low
    first = np.zeros(len(starts), np.int64)
    if not len(part):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), first, none, none
    if lower:
        part = LOWER[part]
    space = apart[part]
    before = np.empty(len(part) + 1, bool)
    before[0] = True
    before[1:] = space
    before[edges] = True  # a word ends with its text
    begins = np.flatnonzero(before[:-1] & ~space)
    after = np.empty(len(part) + 1, bool)
    after[:-1] = space
    after[-1] = True
    after[edges] = True
    ends = np.flatnonzero(after[1:] & ~space) + 1
    return span_hashes(part, begins, ends), np.searchsorted(begins, edges), begins + low, ends + low


def shingles(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each k consecutive words of one text, and the first shingle
    of each text. A text of fewer words gives its whole sequence as one."""
    counts = np.diff(first)
    many = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], many)
    left = np.repeat(first[1:], many) - at
    out = np.full(len(at), k, np.uint64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    for i in range(k):
        out = mix(out * _GOLDEN + np.where(left > i, padded[at + i], np.uint64(i)))
    return out, begin


def hashed_lines(data: np.ndarray, starts: np.ndarray):
    """The lines of consecutive texts, split at U+000A: a hash of each line
    without white space at its ends and in lower case, the code points that
    leaves, the first line of each text, and each line's byte range. A text
    always has a line, if an empty one."""
    low, high = int(starts[0]), int(starts[-1])
    part, edges = data[low:high], starts - low
    breaks = np.flatnonzero(part == 10)
    # a text's lines begin at its start and after each break
    texts = np.searchsorted(edges[1:], breaks, "right")
    first = np.arange(len(edges)) + np.searchsorted(breaks, edges)
    begin = np.empty(len(breaks) + len(edges) - 1, np.int64)
    begin[first[:-1]] = edges[:-1]
    begin[np.arange(len(breaks)) + texts + 1] = breaks + 1
    end = np.empty_like(begin)
    end[first[1:] - 1] = edges[1:]
    end[np.arange(len(breaks)) + texts] = breaks
    solid = np.flatnonzero(~SPACE[part])
    i, j = np.searchsorted(solid, begin), np.searchsorted(solid, end)
    some = j > i
    solid = np.append(solid, 0)
    inner_begin = np.where(some, solid[i], begin)
    inner_end = np.where(some, solid[j - 1] + 1, begin)
    points = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
    hashes = span_hashes(LOWER[part], inner_begin, inner_end)
    return hashes, points[inner_end] - points[inner_begin], first, begin + low, end + low
