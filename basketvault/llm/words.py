"""White-space separated words of many texts at once, as numpy arrays.

Texts arrive as one Arrow buffer of UTF-8 bytes. It is cut at word boundaries into pieces of
bounded length, so memory does not follow the longest text, and each word gets a 64-bit hash
from prefix sums instead of a Python string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """Words of one piece: their text's row in the batch, and byte positions in ``data``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray  # ASCII letters in their original case

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A hash of each word with A-Z lower-cased; of its first ``max_bytes`` bytes if given."""
        powers, inverses = _powers(1 << int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER[self.data].astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        end = self.end if max_bytes is None else np.minimum(self.end, self.start + max_bytes)
        return (sums[end] - sums[self.start]) * inverses[self.start]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(factor: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_FACTOR), powers(pow(_FACTOR, -1, 2**64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none) and the offset at which each begins, plus the end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[Words]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of the texts in order, piece by piece."""
    data, offsets = text_buffer(texts)
    space = _SPACE[data]
    # A word ends where white space or the next text begins.
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    at = 0
    while at < len(data):
        stop = min(at + piece_bytes, len(data))
        while stop < len(data) and not (space[stop] or begins[stop]):
            stop += 1
        blank = space[at:stop]
        fresh = begins[at:stop] | np.concatenate([[True], blank[:-1]])
        start = np.flatnonzero(~blank & fresh)
        last = begins[at + 1 : stop + 1] | np.concatenate([blank[1:], [True]])
        end = np.flatnonzero(~blank & last) + 1
        if len(start):
            row = np.searchsorted(offsets, at + start, side="right") - 1
            yield Words(row, start, end, data[at:stop])
        at = stop
