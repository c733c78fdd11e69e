"""Words of whole batches of texts and their hashes, computed with numpy.

Words are runs of bytes other than ASCII white space.  Texts are handled in
blocks of a megabyte, so that memory stays bounded whatever the size of a
batch; one text is never divided.  All hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Hashing takes some fifty times a block's bytes, in every Python worker of a machine.
BLOCK_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

_space = np.zeros(256, bool)
_space[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits, without collisions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_byte_values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.multiply.accumulate(
        np.concatenate([[np.uint64(1)], np.full((1 << bits) - 1, base, np.uint64)])
    )


def _sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of the terms of a polynomial in ``BASE`` with these coefficients."""
    powers = _powers(BASE, max(20, len(values).bit_length()))
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=out[1:])
    return out


def _runs(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hashes of the runs ``[start, stop)`` of the coefficients behind ``sums``."""
    inverse = _powers(pow(BASE, -1, 1 << 64), max(20, len(sums).bit_length()))
    return mix((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64))


@dataclass
class Block:
    """Some rows of a batch with their words, one text after another.

    Text ``i`` (row ``first + i`` of the batch) has the words
    ``bounds[i]:bounds[i + 1]``; word ``j`` has the bytes
    ``data[start[j]:stop[j]]`` and the hash ``words[j]``.  ``raw`` holds the
    bytes before lower-casing.
    """

    first: int
    raw: np.ndarray
    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    def grams(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on; shorter at the end of the block."""
        at = np.arange(len(self.words))
        return _runs(_sums(self.words), at, np.minimum(at + size, len(at)))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``size`` words within a text, and each one's text number.

        A text of fewer words gives one shingle, the whole text; one without
        words gives none.
        """
        at = np.arange(len(self.words))
        text = np.searchsorted(self.bounds, at, "right") - 1
        end = self.bounds[text + 1]
        whole = (at + size <= end) | (at == self.bounds[text])
        at, text, end = at[whole], text[whole], end[whole]
        return _runs(_sums(self.words), at, np.minimum(at + size, end)), text

    def texts(self) -> Iterator[tuple[int, int, int]]:
        """The row in the batch and the first and last word bound of each text."""
        bounds = self.bounds.tolist()
        return zip(range(self.first, self.first + len(bounds) - 1), bounds, bounds[1:])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


class ByteRuns:
    """Hashes of any runs of some bytes."""

    def __init__(self, data: np.ndarray):
        self._sums = _sums(_byte_values[data])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _runs(self._sums, start, stop)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of a string column in blocks: the first one's row, their bytes, and the bounds in those."""
    everything, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _not_space(data: np.ndarray) -> np.ndarray:
    return ~_space[data]


def blocks(
    column: pa.Array,
    lower: bool = False,
    in_word: Callable[[np.ndarray], np.ndarray] = _not_space,
) -> Iterator[Block]:
    """The texts of a string column in blocks; null counts as empty.

    ``lower`` lower-cases A-Z, and ``in_word`` tells which bytes belong to words.
    """
    everything, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        raw = everything[offsets[first] : offsets[last]]
        data = _lower[raw] if lower else raw
        edges = offsets[first : last + 1] - offsets[first]
        inside = in_word(data)
        cut = np.zeros(len(data) + 1, bool)
        cut[edges] = True
        before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
        after = np.concatenate([inside[1:], [False]]) if len(data) else inside
        start = np.flatnonzero(inside & (cut[:-1] | ~before))
        stop = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
        words = _runs(_sums(_byte_values[data]), start, stop)
        yield Block(first, raw, data, start, stop, words, np.searchsorted(start, edges))
        first = last
