"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(7)
#: A random value for each byte; a word's hash is a polynomial over them, modulo 2 ** 64.
BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
LOWERED = BYTE_VALUES.copy()
LOWERED[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes and rows worked on at once; one longer text makes a slice of its own.
SLICE_BYTES, SLICE_ROWS = 1_000_000, 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _power_table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return _power_table(int(base), max(n, 1 << 16).bit_length())[:n]


@dataclass
class Texts:
    """Consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``row + i``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        blank = np.ones(len(self.data) + 2, bool)
        blank[1:-1] = IS_SPACE[self.data]
        first = np.zeros(len(self.data) + 1, bool)
        first[self.offsets] = True  # words end with their text
        word = ~blank[1:-1]
        self.starts = np.flatnonzero(word & (blank[:-2] | first[:-1]))
        self.ends = np.flatnonzero(word & (blank[2:] | first[1:])) + 1
        #: Index of each text's first word, and the number of all words.
        self.word_offsets = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def word_text(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        """A 64-bit hash of each span of bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * powers(BASE, len(self.data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * powers(UNBASE, len(self.data) + 1)[starts])

    def windows(self, words: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each word on, or of those up to the text's end."""
        last = np.repeat(self.word_offsets[1:], np.diff(self.word_offsets))
        at = np.arange(len(words))
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
        return mix((sums[np.minimum(at + length, last)] - sums[:-1]) * powers(UNBASE, len(words)))


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    """The texts of an Arrow string column, NULL as empty, in slices of bounded size."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = max(at + 1, min(to, at + SLICE_ROWS, len(column)))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
