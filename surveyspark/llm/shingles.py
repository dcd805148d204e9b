"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@lru_cache(1)
def _byte_values() -> np.ndarray:
    """A fixed random 64-bit value per byte; A-Z share those of a-z and white space adds nothing."""
    values = np.random.default_rng(20_240_607).integers(1, 2**64, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACE] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(2)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_MULTIPLIER, n), _powers(pow(_MULTIPLIER, -1, 2**64), n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run without ASCII white space, A-Z lower-cased), and each row's offsets."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(data))
    values, at = _byte_values(), 0
    while at < len(starts):
        begin = starts[at]
        until = max(at + 1, int(np.searchsorted(ends, begin + WINDOW_BYTES, "right")))
        span = int(ends[until - 1] - begin)
        up, down = _power_tables(WINDOW_BYTES) if span <= WINDOW_BYTES else (
            _powers(_MULTIPLIER, span), np.ones(1, np.uint64))
        local = starts[at:until] - begin
        hashes[at:until] = np.add.reduceat(values[data[begin : begin + span]] * up[:span], local) * down[local]
        at = until
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its `words`-word shingles.

    A row with fewer words has one shingle, its whole sequence; without a word it has none.
    """
    hashes, rows = word_hashes(*text_bytes(column))
    step = np.uint64(0xD6E8FEB86659FD93)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * step + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = whole * step + h
            sets.append(mix(whole + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
