"""Find and hash the words of many texts at once with numpy.

Texts come as Arrow binary arrays.  Word borders, word hashes and the hashes of
runs of consecutive words are computed by array operations on the raw bytes, so
the cost per byte does not depend on the number or the length of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Texts are handled in slices of about this size, which bounds the work memory."""

_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fold_table() -> np.ndarray:
    """Byte values with A-Z in lower case and all others unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def space_separated() -> np.ndarray:
    """Which bytes belong to a word when only ASCII white space separates words."""
    word = np.ones(256, dtype=bool)
    word[[0x20, *range(0x09, 0x0E)]] = False
    return word


def alphanumeric() -> np.ndarray:
    """Which bytes belong to a word made of ASCII letters, digits and non-ASCII characters."""
    word = np.zeros(256, dtype=bool)
    word[0x30:0x3A] = word[0x41:0x5B] = word[0x61:0x7B] = word[0x80:] = True
    return word


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(step: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0..n of an odd number modulo 2**64, and their inverses."""
    have = _POWERS.get(int(step))
    if have is None or len(have[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        up = np.full(size, step, dtype=np.uint64)
        down = np.full(size, pow(int(step), -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        have = np.cumprod(up), np.cumprod(down)
        if size <= 4 * SLICE_BYTES:
            _POWERS[int(step)] = have
    return have


@dataclass
class Words:
    """The words of consecutive texts.

    ``first[d]`` is the index of the first word of text ``d``; ``first`` has one
    entry more than there are texts.  ``start`` and ``end`` are byte positions
    in ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def window_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` words that lies within one text."""
        return window_hashes(self.hashes, self.first, length)


def window_hashes(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    up, down = _powers(_WORD_STEP, n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=total[1:])
    value = mix((total[length:] - total[:-length]) * down[: n - length + 1])
    last = np.repeat(first[1:], np.diff(first))[: n - length + 1]
    at = np.flatnonzero(last - np.arange(n - length + 1) >= length)
    return at, value[at]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array, and where each text starts; a null text is empty."""
    wide = pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), at.astype(np.int64)


def _words(data: np.ndarray, at: np.ndarray, is_word: np.ndarray, values: np.ndarray) -> Words:
    """Words of the texts that start at ``at`` in ``data``, which begins with the first of them."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    cut = at[1:-1]
    begins[cut] = inside[cut]
    joined = cut[cut > 0]
    ends[joined] = inside[joined - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _powers(_BYTE_STEP, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(data, start, end, np.searchsorted(start, at), hashes)


def each_slice(texts: pa.Array, is_word: np.ndarray, fold: bool = False) -> Iterator[Words]:
    """Words of all texts in order, for a few texts at a time; ``fold`` ignores the case of A-Z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BYTE_STEP)
    if fold:
        values = values[fold_table()]
    data, at = text_buffers(texts)
    row = 0
    while row < len(texts):
        upto = int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1
        upto = min(max(upto, row + 1), len(texts))
        part = data[at[row] : at[upto]]
        yield _words(part, at[row : upto + 1] - at[row], is_word, values)
        row = upto
