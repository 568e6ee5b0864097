"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  All of them are ASCII, so words
can be found byte by byte whatever the language.  Word hashes are 64-bit
polynomial hashes over the bytes, mixed at the end; they do not depend on the
position, the batch or the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: A slice's arrays take about fifty times its size, so slices stay small.
SLICE_BYTES = 1 << 20

_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = {"up": _powers(_BASE, 1), "down": _powers(_BASE_INVERSE, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        _POWERS.update(up=_powers(_BASE, size), down=_powers(_BASE_INVERSE, size))
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Words:
    """Words of texts ``first`` to ``first + n_texts - 1`` of a column."""

    first: int
    data: np.ndarray        # the texts' bytes, one after the other
    text_start: np.ndarray  # n_texts + 1 offsets into data
    start: np.ndarray       # each word's first byte
    end: np.ndarray         # one past each word's last byte
    bounds: np.ndarray      # n_texts + 1 offsets into start: the words of each text

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.start):
            return np.empty(0, dtype=np.uint64)
        up, down = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[:len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES,
           word_byte: np.ndarray = _WORD_BYTE) -> Iterator[Words]:
    """Scan a string column in slices of about ``limit`` bytes; a longer text is a slice by itself.

    Missing texts have no words.  ``lower`` turns A-Z into a-z first.  ``word_byte`` tells
    for each of the 256 bytes whether it belongs to words; only ASCII ones may not.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    everything = np.frombuffer(body, dtype=np.uint8) if body is not None else np.empty(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        data = everything[offsets[i]:offsets[j]]
        if lower:
            data = _LOWER[data]
        text_start = offsets[i:j + 1] - offsets[i]
        inside = np.zeros(len(data) + 1, dtype=bool)
        inside[:-1] = word_byte[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside[:-1]
        before[text_start] = False      # a text's first word starts there, also without a blank
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = inside[1:]
        after[text_start[text_start > 0] - 1] = False
        end = np.flatnonzero(inside & ~after) + 1
        yield Words(i, data, text_start, start, end, np.searchsorted(start, text_start))
        i = j


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that begin at each position (``len(words) - n + 1`` of them)."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return mix(out)
