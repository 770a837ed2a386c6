"""Words of many texts at once, as numpy arrays over an Arrow batch.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D), taken
from the UTF-8 form of a text. Working on the bytes of a whole batch keeps the cost per
word at a few nanoseconds and the memory at a few arrays per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass
class Block:
    """Consecutive texts of a batch: rows first..first+n-1, their bytes and their words."""

    first: int
    bounds: np.ndarray  # n + 1 byte positions of the texts in ``data``
    data: np.ndarray  # bytes of the texts, followed by 8 zero bytes
    starts: np.ndarray  # byte position of each word
    lengths: np.ndarray  # bytes of each word
    of_text: np.ndarray  # n + 1 positions of the texts' words in ``starts``

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.of_text))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; one to one, so it never merges two values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column; nulls count as empty."""
    if column.null_count:
        column = column.fill_null(b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return at, np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def blocks(column: pa.Array, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a binary column into blocks with the words of their texts.

    ``lower`` turns A-Z into a-z first and leaves every other character as it is.
    """
    if not len(column):
        return
    at, every = byte_view(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        bounds = at[first:last + 1] - at[first]
        data = np.zeros(int(bounds[-1]) + 8, np.uint8)
        part = every[at[first]:at[last]]
        data[:-8] = _LOWER[part] if lower else part
        inside = ~_IS_SPACE[data[:-8]]
        edge = inside.copy()
        edge[1:] &= ~inside[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        edge[heads] = inside[heads]
        starts = np.flatnonzero(edge)
        stop = inside
        stop[:-1] &= ~inside[1:] | edge[1:]
        lengths = np.flatnonzero(stop) + 1 - starts
        yield Block(first, bounds, data, starts, lengths, np.searchsorted(starts, bounds))
        first = last


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one little-endian integer, without a copy."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def word_hashes(block: Block) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    view = eight_bytes(block.data)
    out = mix(block.lengths.astype(np.uint64))
    live, at, left = np.arange(len(out)), block.starts, block.lengths
    while len(live):
        short = np.minimum(left, 8).astype(np.uint64)
        load = view[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short))
        out[live] = mix(out[live] * _MIX_B + load)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


class HashIndex:
    """Positions of 64-bit keys, looked up for whole arrays at once (open addressing)."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 1)
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slots = self._slot(keys)
        while len(left):
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            self.keys[slots[free]] = keys[left[free]]
            lost = self.places[slots] != left
            left, slots = left[lost], (slots[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _MIX_A >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key in the array given at first, or -1."""
        out = np.full(len(keys), -1, np.int32)
        left, slots = np.arange(len(keys)), self._slot(keys)
        while len(left):
            places = self.places[slots]
            same = (self.keys[slots] == keys[left]) & (places >= 0)
            out[left[same]] = places[same]
            more = ~same & (places >= 0)
            left, slots = left[more], (slots[more] + 1) & ((1 << self.bits) - 1)
        return out
