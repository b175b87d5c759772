"""Whole Arrow columns of text as NumPy arrays: word bounds and word hashes without a loop over words.

Words are runs of bytes of one class; upper-case A-Z counts as lower-case.
Texts are handled in slices of bounded size, one text at least, so memory
follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

BLANKS = bytes([32, *range(9, 14)])

_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[int(base)] = np.multiply.accumulate(steps)
    return have


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]


class Words(NamedTuple):
    """Words of several texts in order: ``hashes`` of all, and text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the first text, bytes, offsets) for slices of a text column; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8) if n else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = BLANKS, prefix: int | None = None) -> Words:
    """64-bit hashes of the words of each text, words being runs of bytes outside ``separators``.

    With ``prefix``, only that many bytes of each word count.
    """
    outside = np.zeros(256, dtype=bool)
    outside[list(separators)] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~outside[data]
    edges = inside[1:] != inside[:-1]
    edges[offsets] = inside[offsets] | inside[offsets + 1]  # a text's end also ends a word
    at = np.flatnonzero(edges)
    starts = at[inside[at + 1]]
    ends = at[inside[at]]
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table(_BASE, len(data))[: len(data)], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * _power_table(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> Words:
    """Hashes of every ``size`` consecutive words of each text; a shorter text counts as one shingle, an empty one as none."""
    counts = np.diff(words.bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], n)
    left = np.repeat(words.bounds[1:], n) - starts
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(starts), dtype=np.uint64)
    for k in range(size):
        out = mixed(out * _BASE + np.where(k < left, padded[starts + k], np.uint64(0)))
    return Words(out, bounds)
