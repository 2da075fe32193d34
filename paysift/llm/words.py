"""Words, word windows and hashes of whole Arrow text columns, as NumPy arrays.

Texts stay UTF-8 bytes: separators are ASCII, so word borders can be found
byte-wise for all rows of a slice at once. NULL counts as an empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of words that end at white space: all but \x20 and \x09-\x0D.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

_BLOCK = 1 << 15  # bytes hashed at once; longer words are hashed one by one


def mix64(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))
_POWERS = np.cumprod(np.full(2 * _BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(2 * _BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more entry than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each; a longer text stands alone."""
    row = 0
    while row < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        stop = max(stop, row + 1)
        yield row, stop
        row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, ...]:
    """Byte positions where words start and end, and each row's first word.

    ``inside`` tells for each byte value whether it belongs to words.
    """
    inner = inside[data]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    start = inner.copy()
    start[1:] &= ~inner[:-1]
    start[borders] = inner[borders]
    end = inner.copy()
    end[:-1] &= ~inner[1:]
    end[borders - 1] = inner[borders - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word, equal for equal words anywhere."""
    out, at = np.zeros(len(starts), np.uint64), 0
    long = np.flatnonzero(ends - starts > _BLOCK)
    stops = iter([*long.tolist(), len(starts)])
    for stop in stops:
        while at < stop:
            low = starts[at]
            upto = min(int(np.searchsorted(starts, low + _BLOCK)), stop)
            s, e = starts[at:upto] - low, ends[at:upto] - low
            sums = np.zeros(int(e[-1]) + 1, np.uint64)
            np.cumsum(_VALUES[data[low : low + e[-1]]] * _POWERS[: e[-1]], out=sums[1:])
            out[at:upto] = (sums[e] - sums[s]) * _INVERSES[s]
            at = upto
        if stop < len(starts):
            word = data[starts[stop] : ends[stop]].tobytes()
            out[stop] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at = stop + 1
    return mix64(out)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; entry i covers words i to i + size - 1."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, have, part = _BASE, 1, words
    total, covered = None, 0
    left = size
    while left:
        if left & 1:  # append this power-of-two part behind what is covered so far
            if total is None:
                total, covered = part, have
            else:
                n = len(words) - covered - have + 1
                total = total[:n] * np.uint64(power) + part[covered : covered + n]
                covered += have
        left >>= 1
        if left:
            n = len(part) - have
            part = part[:n] * np.uint64(power) + part[have : have + n]
            power, have = power * power % (1 << 64), have * 2
    return mix64(total)


def rows_of(first: np.ndarray) -> np.ndarray:
    """The row of each word, from each row's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
