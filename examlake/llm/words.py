"""Words and word windows of many texts at once, as NumPy arrays over Arrow buffers.

A word is a maximal run of characters other than ASCII white space (space and
U+0009 to U+000D). Texts are read straight from the UTF-8 buffer of an Arrow
string column, so no Python object is made per word.

Hashes are 64-bit. A run of bytes ``b[s:e]`` hashes to a polynomial in an odd
base modulo 2**64 over scrambled byte values, from prefix sums: every word,
line or window of a slice is hashed with a few array operations, whatever its
length. Equal content gives equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The arrays over a slice take up to a hundred times its size, in every worker.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True

#: Byte table that lowers ASCII letters and turns other ASCII signs into spaces.
PLAIN_WORDS = np.array(
    [b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], dtype=np.uint8
)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = np.asarray(x).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse, grown when a longer slice comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            up = np.full(size, _BASE, dtype=np.uint64)
            down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


class RangeHasher:
    """Hashes of any ranges of one sequence of 64-bit values."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], dtype=np.uint64, out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per range ``[start, end)``; ranges of other lengths differ too."""
        raw = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(raw + mix((end - start).astype(np.uint64)))


@dataclass
class TextSlice:
    """Consecutive texts and their words.

    ``data`` holds the UTF-8 bytes and ``bounds`` the n + 1 text offsets in it;
    ``start`` and ``end`` are the byte ranges of the words and ``first`` the
    n + 1 offsets of each text's words among them.
    """

    rows: slice
    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def word_text(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(self.n_texts), np.diff(self.first))

    def word_hashes(self) -> np.ndarray:
        return RangeHasher(_BYTE_VALUES[self.data]).hash(self.start, self.end)

    def windows(self, size: int) -> np.ndarray:
        """Numbers of the words that start a window of ``size`` words within one text."""
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        index = np.arange(len(self.start))
        return index[index <= last]


def text_slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES, table: np.ndarray | None = None
) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole texts of about ``slice_bytes`` each.

    ``table`` replaces every byte before the words are found.

    A NULL counts as an empty text. A longer text makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        part = data[offsets[row] : offsets[stop]]
        yield _words(
            slice(row, stop),
            part if table is None else table[part],
            offsets[row : stop + 1] - offsets[row],
        )
        row = stop


def _words(rows: slice, data: np.ndarray, bounds: np.ndarray) -> TextSlice:
    inside = ~_WHITE[data]
    starts, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    starts[1:] &= ~inside[:-1]
    ends[1:-1] = inside[:-1] & ~inside[1:]
    if len(data):
        ends[-1] = inside[-1]
        cuts = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends where its text does
        joined = cuts[inside[cuts - 1] & inside[cuts]]
        starts[joined] = ends[joined] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return TextSlice(rows, data, bounds, start, end, np.searchsorted(start, bounds))


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words at one of ``starts``."""
    change = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the consecutive ranges that ``bounds`` delimit."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
