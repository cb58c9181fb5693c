"""Vectorized helpers over the UTF-8 bytes of a column of texts.

Tasks receive Arrow batches; these functions view a batch's text buffer as one
NumPy byte array with document offsets, so words, lines and their hashes are
found with whole-array operations. Memory follows the size of a batch, which
``small_batches`` bounds (a single longer text forms a batch of its own).
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The characters that separate words: space, tab, line feed, vertical tab,
# form feed and carriage return. Every other character belongs to a word.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

NEWLINES = np.zeros(256, bool)
NEWLINES[0x0A] = True

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finisher)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


# One random 64-bit value per byte; the folded table gives A-Z the values of a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets of each (null: empty)."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1] if offsets else np.zeros(1, np.int64)
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text (or items of lists), or one row.
    After the last one the worker, which lives on, gives unused memory back."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        start = 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Return what Arrow and the C library hold without using it to the system."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that are not in ``breaks``, within each text:
    starts, ends, and the number of runs in each text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets) - 1, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(_CHUNK, _BASE, np.uint64)
    down = np.full(_CHUNK, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit hash of each span (sorted, not overlapping) from prefix sums of
    a polynomial over its bytes. Long spans are summed in pieces."""
    out = np.empty(len(starts), np.uint64)
    up, down = _powers()
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = int(np.searchsorted(ends, low + _CHUNK, "right"))
        if j <= i:
            total, size = 0, int(ends[i]) - low
            for at in range(0, size, _CHUNK):
                part = np.take(table, data[low + at : low + min(at + _CHUNK, size)])
                total += int((part * up[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 1 << 64)
            out[i] = (total + size) % (1 << 64)
            i += 1
            continue
        high = int(ends[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(np.take(table, data[low:high]) * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[np.minimum(a, _CHUNK - 1)] + (b - a).astype(np.uint64)
        i = j
    return mix(out)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    ordered = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return ordered[first], np.diff(np.append(first, len(ordered)))


def positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of the given sizes, groups laid end to end."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def totals(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each group's values; groups have the given sizes and lie end to end."""
    sums = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut. Yields
    one table for the groups that end in each batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        last = pc.index(keys, keys[-1]).as_py()
        if last or (held and held[-1].column(key)[-1] != keys[0]):
            done = held + [batch.slice(0, last)]
            if held and held[-1].column(key)[-1] != keys[0] and not last:
                done = held
            yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
