"""Whole Arrow batches of texts as NumPy arrays: words, rolling hashes and minimisers without a
Python loop over rows. Hashes are polynomials modulo 2**64 over random symbol values, so equal
strings have equal hashes wherever they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = 0x9E3779B97F4A7C15
#: The inverse of MULTIPLIER modulo 2**64.
INVERSE = pow(MULTIPLIER, -1, 2**64)
#: Symbols handled at a time; bounds the memory of temporary arrays.
PIECE = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


#: A random 64-bit value for every byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo 2**64, kept for the next call."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE + 4096), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A scrambled copy whose high and low bits all depend on every bit of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``symbols[start:end]`` for each pair, all within one piece."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    low = int(starts[0])
    part = symbols[low:int(ends.max())]
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum(part * _powers(MULTIPLIER, len(part)), out=sums[1:])
    value = (sums[ends - low] - sums[starts - low]) * _powers(INVERSE, len(part) + 1)[starts - low]
    return mixed(value + (ends - starts).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def text_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column without nulls, and where each text begins (one more
    entry than texts)."""
    column = column.cast(pa.large_binary()) if len(column) else pa.array([b""], pa.large_binary())[:0]
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_hash_symbols(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for every byte."""
    return BYTE_VALUES[data]


def slices(batch: pa.RecordBatch, column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """A batch in runs of whole rows with at most ``size`` bytes of text, or one row if that alone has more."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin. Words are runs without the
    bytes marked in ``between``, white space by default."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] |= inside[1:-1][cuts]
    stops[cuts - 1] |= inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit value for every word."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE)))
        low = int(starts[at])
        out[at:to] = span_hashes(byte_hash_symbols(data[low:int(ends[to - 1])]), starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each pair, one after the other."""
    total = int(counts.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def pieces(offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of text parts of at most about PIECE symbols: text number, first symbol and number
    of windows of ``length`` symbols. A text longer than that is cut so that each of its
    windows lies in exactly one part."""
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    parts = -(-windows // PIECE)
    text = np.repeat(np.arange(len(windows)), parts)
    skip = ranges(np.zeros(len(parts), np.int64), parts) * PIECE
    first, count = offsets[text] + skip, np.minimum(windows[text] - skip, PIECE)
    group = np.cumsum(count + length) // PIECE
    edges = [*np.flatnonzero(np.diff(group, prepend=-1)), len(group)]
    for at, to in zip(edges, edges[1:]):
        yield text[at:to], first[at:to], count[at:to]


def seed_runs(grams: np.ndarray, first: np.ndarray, count: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share their minimiser.

    ``grams[i]`` is the hash of the short string at ``i``; a window holds ``width`` of them, and
    its minimiser is the smallest, leftmost if repeated. For the windows that start at ``first``,
    ``first + 1``, ... (``count`` of them) this gives each run's first window, its number of
    windows and the place of its minimiser. Equal windows always have equal minimisers.
    """
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    if size < width:
        low = np.minimum(low[:size - width], low[width - size:])
    at = ranges(first, count)
    place = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(place, prepend=-1))
    return at[begins], np.diff(begins, append=len(at)), place[begins]
