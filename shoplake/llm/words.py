"""Words of many texts at once, as numpy arrays over the UTF-8 bytes.

Texts arrive as Arrow columns. A slice of rows is treated as one byte array:
a table lookup marks word bytes, differences give word boundaries, and prefix
sums of a polynomial give a word's 64-bit hash without a loop over all words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Rows are taken together up to this many bytes, which bounds the temporary
# arrays. A longer text is handled whole, on its own.
SLICE_BYTES = 1 << 18

# Longer stretches get a cryptographic hash: there are long texts that a
# polynomial modulo a power of two can't tell apart, whatever its base.
_LONG = 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256).astype(np.uint64)

#: Lower case for the 26 ASCII letters, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Runs of anything but ASCII white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[9:14] = NON_SPACE[32] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a text needs more."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            self.up = np.full(size, _BASE, np.uint64)
            self.down = np.full(size, _INVERSE, np.uint64)
            self.up[0] = self.down[0] = 1
            np.cumprod(self.up, out=self.up)
            np.cumprod(self.down, out=self.down)
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """Words of a slice of rows.

    ``hashes`` has one value per word; words of the slice's row ``i`` are at
    ``rows[i]`` to ``rows[i + 1]``.
    """

    first_row: int
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of a text column.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    column = column.fill_null(b"" if "binary" in str(column.type) else "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def iter_words(column: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Hashed, lower-cased words of every row; ``word_bytes`` says which bytes form words."""
    for first, data, offsets in text_slices(column):
        inside = word_bytes[data]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[inner] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[inner - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Words(first, slice_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, rows not told apart."""
    n = max(0, len(words) - size + 1)
    total = np.full(n, size, np.uint64)
    for j in range(size):
        total = (total + words[j:j + n]) * np.uint64(_BASE)
    return mix(total)


def gram_starts(words: Words, size: int) -> np.ndarray:
    """True for each word at which a run of ``size`` words of one row begins."""
    ends = np.repeat(words.rows[1:], words.counts)
    return np.arange(len(words.hashes)) + size <= ends
