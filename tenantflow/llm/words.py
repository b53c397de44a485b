"""Words of many texts at once, as 64-bit hashes, with numpy.

A word is a run of bytes that are not separators. Texts are UTF-8 and every
separator is ASCII, so words never cut a character. Hashes depend on the
bytes of the word alone and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one go; small enough for the processor's caches.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def separators(pattern_bytes: bytes) -> np.ndarray:
    """A table that marks which byte values belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(pattern_bytes)] = False
    return table


#: Words are everything but blanks: space and the control characters 9 to 13.
BLANK_SEPARATED = separators(b" \t\n\v\f\r")

#: Words are letters, digits and non-ASCII characters.
ALPHANUMERIC = separators(bytes(b for b in range(128) if not chr(b).isalnum()))

#: Lower-cases A-Z and leaves every other byte.
FOLD_CASE = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _powers_of(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _grow_powers(size: int) -> None:
    """Hold the base's powers, and their inverses modulo 2**64, up to ``size``."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, CHUNK_BYTES * 5 // 4)
        _powers = _powers_of(_BASE, size)
        _inverses = _powers_of(pow(_BASE, -1, 1 << 64), size)


@dataclass
class Words:
    """The words of consecutive texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``; word ``w``
    is ``data[starts[w]:ends[w]]``. Text ``first + i`` begins at ``offsets[i]``.
    """

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def owner(self) -> np.ndarray:
        """The text, counted from ``first``, that each word belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.bounds))


def _words(data: np.ndarray, offsets: np.ndarray, first: int, word_bytes: np.ndarray, fold: np.ndarray | None) -> Words:
    if fold is not None:
        data = fold[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & ~(before & ~edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & ~(after & ~edge[1:])) + 1
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverses[starts])
    return Words(first, data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets)


def word_chunks(texts: pa.Array, word_bytes: np.ndarray = BLANK_SEPARATED, fold: np.ndarray | None = None) -> Iterator[Words]:
    """The words of all texts, about CHUNK_BYTES at a time; NULL has no words.

    A text is never cut: one longer than a chunk makes a chunk of its own.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        to = min(to, len(column))
        part = offsets[at : to + 1]
        yield _words(data[part[0] : part[-1]], part - part[0], at, word_bytes, fold)
        at = to


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ``size - 1`` words have none.

    Windows may run past the end of a text: see ``window_starts``.
    """
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    power, done, width = hashes, None, 1
    covered = 0
    while True:
        if size & width:
            tail = power[covered:]
            done = tail if done is None else mix(done[: len(tail)] * np.uint64(_BASE) + tail[: len(done)])
            covered += width
        if covered == size:
            return done[: len(hashes) - size + 1]
        power = mix(power[:-width] * np.uint64(0xD6E8FEB86659FD93) + power[width:])
        width *= 2


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """The words from which a window of ``size`` words stays within its text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    skipped = np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - skipped, counts)


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Marks the words that lie in any of the given runs of words."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
