"""Vectorised access to the texts of an Arrow batch.

The operators read whole texts, but never more than a few megabytes at a time:
``slices`` cuts the batches that Spark hands to a task into runs of rows of
bounded size (one row at least), and ``Texts`` exposes the UTF-8 bytes of such
a run as one numpy array.  Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Space, tab, newline, vertical tab, form feed and carriage return part words.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_RANDOM = np.random.RandomState(20240229)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A random odd number for each byte value.
BYTE_KEYS = _RANDOM.randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
WORD_KEYS = np.where(SPACE, np.uint64(0), BYTE_KEYS)
#: The same with A-Z hashed as a-z.
LOWER_WORD_KEYS = WORD_KEYS.copy()
LOWER_WORD_KEYS[ord("A") : ord("Z") + 1] = WORD_KEYS[ord("a") : ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2^64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(a: np.ndarray, b: np.ndarray | np.uint64 | int) -> np.ndarray:
    """One 64-bit hash of two, order included."""
    h = a * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(32)
    h += np.asarray(b, np.uint64) * np.uint64(0xC4CEB9FE1A85EC53)
    h *= np.uint64(0x9FB21C651E98DF25)
    h ^= h >> np.uint64(29)
    return h


def span_hashes(data: np.ndarray, starts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes with key 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = keys[data] * _power_table(_BASE, len(data))
    return np.add.reduceat(terms, starts) * _power_table(_INVERSE, len(data))[starts]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts take about ``limit`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


class Texts:
    """The bytes of a text column: row i lies at ``data[bounds[i]:bounds[i + 1]]`` (null: empty)."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "") if column.null_count else column
        kind = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, kind, len(column) + 1, column.offset * kind.itemsize).astype(np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = at - at[0]
        self.rows = len(column)

    def count(self, hits: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each row has."""
        total = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def row_starts(self) -> np.ndarray:
        """A mark on the first byte of each row, and one behind the last byte."""
        first = np.zeros(len(self.data) + 1, bool)
        first[self.bounds] = True
        return first


class Words:
    """The words of ``texts``, runs of bytes that are not white space, in order.

    ``start`` and ``end`` are byte positions, ``row`` is the text's row,
    ``bounds[i]:bounds[i + 1]`` are the words of row i and ``hash`` is a 64-bit
    hash of each word.
    """

    def __init__(self, texts: Texts, keys: np.ndarray = WORD_KEYS):
        space, first = SPACE[texts.data], texts.row_starts()
        inside = ~space
        before = np.concatenate([[True], space[:-1]]) if len(space) else space
        after = np.concatenate([space[1:], [True]]) if len(space) else space
        self.start = np.flatnonzero(inside & (before | first[:-1]))
        self.end = np.flatnonzero(inside & (after | first[1:])) + 1
        self.row = texts.row_of(self.start)
        self.count = np.bincount(self.row, minlength=texts.rows).astype(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.count)])
        self.hash = mix(span_hashes(texts.data, self.start, keys), (self.end - self.start).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of all runs of ``size`` words that lie in one text."""
        hashes = doubled(self.hash, size)
        at = np.arange(len(hashes))
        same = self.row[at] == self.row[at + size - 1]
        return at[same], hashes[same]


def doubled(ids: np.ndarray, size: int) -> np.ndarray:
    """Identifiers of all runs of ``size`` items from those of single items.

    The identifier of a run of 2h items is made from those of its two halves;
    a size that is no power of two takes two overlapping runs.
    """
    h = 1
    while 2 * h <= size:
        ids, h = mix(ids[:-h], ids[h:]) if len(ids) > h else ids[:0], 2 * h
    if h < size:
        ids = mix(ids[: -(size - h)], ids[size - h :]) if len(ids) > size - h else ids[:0]
    return ids


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Marks the items 0 to n-1 that a run of ``size`` items from one of ``starts`` covers."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
