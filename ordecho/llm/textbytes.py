"""Words and slices of many texts at once, as numpy arrays over one byte buffer.

An Arrow string column is one buffer of UTF-8 bytes with offsets.  The helpers
here find words, hash slices and compare slices for a whole batch in a few
array passes, so operators need no Python step per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b"\t\n\x0b\x0c\r "
CHUNK_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15


class Texts(NamedTuple):
    """``data`` holds text i in ``data[bounds[i]:bounds[i + 1]]``; nulls are empty."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into runs of whole texts of about ``chunk_bytes``.

    Each text is in one run, so a text longer than that makes a longer run.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def release_memory() -> None:
    """Give freed memory back to the system, so that a Python worker holds none between its batches and tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = byte_table(WHITE_SPACE)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def words(texts: Texts, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    The third array has one entry more than there are texts, like ``bounds``.
    """
    inside = ~separator[texts.data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    cuts = texts.bounds[:-1][texts.bounds[:-1] < len(inside)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, texts.bounds)


def words_in_a_row(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, lower-cased (A-Z), each followed by one blank; with their new starts and ends.

    A run of words is then one slice, whatever stood between them.
    """
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    row = np.full(int(new_ends[-1]) + 1 if len(starts) else 0, 32, np.uint8)
    inside = np.ones(len(row), bool)
    inside[new_ends] = False
    step = np.zeros(len(texts.data) + 1, np.int8)
    step[starts] = 1
    step[ends] -= 1
    row[inside] = LOWER[texts.data[np.cumsum(step[:-1], dtype=np.int8).view(bool)]]
    return row, new_ends - lengths, new_ends


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    step = np.full(size, _MULTIPLIER, np.uint64)
    back = np.full(size, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    step[:1] = back[:1] = 1
    return np.cumprod(step), np.cumprod(back)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every slice, the same for equal bytes in any buffer.

    One running sum over the buffer serves all slices: a slice's sum is the
    difference at its ends, brought back by the power of its start.
    """
    size = 1 << max(16, (len(data) - 1).bit_length())
    power, back = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    h = (total[ends] - total[starts]) * back[starts]
    return mix(h + (ends - starts).astype(np.uint64))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the slices, one slice after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)


def equal_slices(a: np.ndarray, a_starts: np.ndarray, b: np.ndarray, b_starts: np.ndarray,
                 lengths: np.ndarray) -> np.ndarray:
    """Whether slice i of ``a`` has the same bytes as slice i of ``b`` (lengths over 0)."""
    if not len(lengths):
        return np.zeros(0, bool)
    same = a[spread(a_starts, lengths)] == b[spread(b_starts, lengths)]
    return np.logical_and.reduceat(same, np.cumsum(lengths) - lengths)


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow binary column whose value i is ``data[bounds[i]:bounds[i + 1]]``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
