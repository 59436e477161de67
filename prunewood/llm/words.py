"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a longest run of bytes other than space and the control characters 9 to 13; A-Z
count as a-z. Several operators need every word of every document, so the scan works on the
UTF-8 buffer of a whole Arrow batch with numpy instead of making a Python string per word.
Word hashes are polynomial hashes modulo 2**64 over a table of random byte values, read off
running sums and mixed; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_ALL = (1 << 64) - 1

_space = np.zeros(256, bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_byte_values = np.random.RandomState(20240229).randint(1, 1 << 62, 256).astype(np.uint64)
_byte_values[ord("A"):ord("Z") + 1] = _byte_values[ord("a"):ord("z") + 1]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, up to exponent n - 1."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (a bijection, so no two values meet)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text``, or one row if it is longer.

    Arrow batches are cut by rows, so their memory would follow the length of the texts.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in the bytes; no word crosses a text's boundary.

    The buffer is worked through in pieces of about a megabyte that end between words.
    """
    n = len(data)
    starts, ends, hashes = [], [], []
    low = 0
    while low < n:
        high = min(n, low + PIECE)
        while high < n and not _space[data[high]]:  # never cut a word
            ahead = np.flatnonzero(_space[data[high:high + PIECE]])
            high = high + int(ahead[0]) if len(ahead) else min(n, high + PIECE)
        piece = data[low:high]
        inside = ~_space[piece]
        edges = np.zeros(len(piece) + 1, bool)
        edges[offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high, "right")] - low] = True
        first = inside.copy()
        first[1:] &= ~inside[:-1] | edges[1:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | edges[1:-1]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_table(len(piece))
        sums = np.cumsum(_byte_values[piece] * up[:len(piece)], dtype=np.uint64)
        before = np.where(a > 0, sums[a - 1], np.uint64(0))
        hashes.append(mix((sums[b] - before) * down[a] + (b - a).astype(np.uint64)))
        starts.append(a + low)
        ends.append(b + low + 1)
        low = high
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def words_by_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and the position where each text's words start."""
    data, offsets = utf8(column)
    starts, _, hashes = find_words(data, offsets)
    return hashes, np.searchsorted(starts, offsets)


def runs_of_words(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of the n-word runs of one text; a shorter text is one run by itself."""
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    size = len(hashes) - n + 1
    run = np.full(size, n, np.uint64)
    for k in range(n):
        run = mix(run * np.uint64(_BASE) + hashes[k:k + size])
    return np.unique(run)
