"""Rolling hashes of words and bytes, for whole Arrow columns of texts at once.

A run of values v[i..j) hashes to the sum of v[k] * B^(k-i) modulo 2^64, taken from one running sum and then
mixed, so every window of a text costs a few array operations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers after which every bit depends on every other."""
    shifted = x >> np.uint64(30)
    shifted ^= x
    shifted *= np.uint64(0xBF58476D1CE4E5B9)
    x = shifted >> np.uint64(27)
    x ^= shifted
    x *= np.uint64(0x94D049BB133111EB)
    np.right_shift(x, np.uint64(31), out=shifted)
    shifted ^= x
    return shifted


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    if base not in _powers or len(_powers[base][0]) <= n:
        size = 1 << max(16, n.bit_length())
        inverse = pow(base, -1, 1 << 64)
        _powers[base] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, dtype=np.uint64)]) for b in (base, inverse))
    return _powers[base]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hashes of the runs ``values[starts[i]:ends[i]]``."""
    power, inverse = _power(base, len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def rolling_hashes(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """What :func:`run_hashes` gives for every run of ``width`` values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power(base, len(values))
    total = np.cumsum(values * power[:len(values)])
    sums = total[width - 1:].copy()
    sums[1:] -= total[:n - 1]
    return mix(sums * inverse[:n])


@dataclass
class Texts:
    """Texts one after another in one buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_binary())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return Texts(np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0])


def as_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary values from one buffer; the reverse of :func:`as_texts`."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))])


def slices(column: pa.ChunkedArray, most_bytes: int = 1 << 18) -> Iterator[tuple[int, pa.Array]]:
    """``column`` in runs of about ``most_bytes``, each with the number of its first row; a longer text is a run of its own."""
    at = 0
    for part in column.chunks:
        ends = as_texts(part).offsets
        start = 0
        while start < len(part):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
            yield at + start, part.slice(start, stop - start)
            start = stop
        at += len(part)


@dataclass
class Words:
    """The words of some texts: where each lies in the buffer, the text that holds it, and its hash."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # number of the first word of each text, and of all words

    def windows(self, width: int) -> np.ndarray:
        """Numbers of the words at which ``width`` words of one text start."""
        n = len(self.starts) - width + 1
        return np.flatnonzero(self.owner[:n] == self.owner[width - 1:]) if n > 0 else np.zeros(0, np.int64)

    def window_hashes(self, at: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
        return run_hashes(self.hashes, at, at + width, base)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """The words of each text, split at blanks and the controls from tab to carriage return."""
    texts = as_texts(column)
    data = _LOWER[texts.data] if lower else texts.data
    inside = np.r_[False, ~_BLANK[data], False]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))]
    opens[edge] = inside[edge + 1]
    closes[edge - 1] = inside[edge]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    owner = texts.owner(starts)
    return Words(texts, starts, ends, owner, run_hashes(_BYTES[data], starts, ends), np.searchsorted(owner, np.arange(len(texts.offsets))))


def byte_values(texts: Texts) -> np.ndarray:
    """A random-looking 64-bit value for each byte, to be hashed in runs."""
    return _BYTES[texts.data]
