"""Find and hash the words of many texts at once with array operations.

A word is a run of bytes other than ASCII white space, or where a job asks for
it, of letters, digits and bytes beyond ASCII; letters A to Z count as lower
case.  Words are compared by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Texts are handled in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 2 << 20


@dataclass
class Words:
    """The words of a slice of texts, in order."""
    hashes: np.ndarray   # uint64
    text: np.ndarray     # index of the text each word lies in
    start: np.ndarray    # first byte in the slice's bytes
    end: np.ndarray      # byte after the last one
    bounds: np.ndarray   # words of text i are bounds[i]:bounds[i + 1]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def _byte_kinds() -> np.ndarray:
    """Which bytes are letters, digits or beyond ASCII."""
    kinds = np.zeros(256, bool)
    for first, last in ("09", "AZ", "az", "\x80\xff"):
        kinds[ord(first):ord(last) + 1] = True
    return kinds


ALPHANUMERIC = _byte_kinds()


def find_words(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``kinds`` says which of the 256 bytes they consist of."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none, np.zeros(len(offsets), np.int64))
    inside = ~((data == 32) | ((data >= 9) & (data <= 13))) if kinds is None else kinds[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < n]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(n)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    values[(data >= 65) & (data <= 90)] += np.uint64(32)
    values *= power
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    hashes = mix((total[end] - total[start]) * inverse[start])
    bounds = np.searchsorted(start, offsets)
    return Words(hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)), start, end, bounds)


def shingle(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; one value per starting word that has a whole run."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(count, np.uint64), 0
    block, size = hashes, 1  # runs of 1, 2, 4 ... words, of which the whole run consists
    while True:
        power = np.uint64(pow(_BASE, size, 1 << 64))
        if width & size:
            out = out * power + block[done:done + count]
            done += size
        if done == width:
            return mix(out)
        block = block[:-size] * power + block[size:]
        size *= 2
