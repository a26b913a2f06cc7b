"""Find benchmark passages in documents, to keep test items out of training data.

Each item is cut into windows of ``width`` consecutive words (an item with
fewer words is one window).  A window occurs where a passage of its length
differs from it in at most ``1 - containment`` of its words.

The search is a prefix-filtered set join.  A window is the set of its
shingles, short runs of words at their places.  Each different word spoils at
most one shingle per word of the shingle, so all but a few shingles must be
shared, and a passage holds at least one of the window's rarest ones: those
form its prefix.  Rarity is counted over all documents.  Only prefix shingles
are looked up in the documents.  A shingle's place in its window fixes where
the passage begins; passages that would leave the text are dropped, and the
rest are compared with the whole window.

The windows of all items meet the documents in blocks of a fixed size, so no
table of items is too large to send to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import ALPHANUMERIC, find_words, shingle, slices, text_bytes

#: Words of a shingle, if a window is long enough.
SHINGLE = 3
#: About how many windows are sent to the executors at once (some 100 bytes each).
BLOCK = 1 << 18
#: Comparisons of passages with windows that are made at once in a task.
AT_ONCE = 1 << 19
_FILTER = 1 << 22
_PASSAGES = "array<struct<start: long, end: long>>"


def item_windows(items: DataFrame, width: int) -> DataFrame:
    """The windows of each item as hashes of their words: ``item_id, words``.  Items without an id or word have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            hashes, rows, windows = words.hashes.view(np.int64), [], []
            for row, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                for start in range(begin, max(begin + 1, end - width + 1) if end > begin else begin):
                    rows.append(row)
                    windows.append(hashes[start:min(start + width, end)])
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows, pa.int64())),
                                              pa.array(windows, pa.list_(pa.int64()))], ["item_id", "words"])

    known = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    return known.mapInArrow(cut, "item_id long, words array<long>")


@dataclass
class Windows:
    """A block of different windows with their shingles."""
    ids: np.ndarray        # int64
    words: np.ndarray      # one row for each window, filled up with 0
    size: np.ndarray       # words of each window
    allowed: np.ndarray    # words that may differ
    length: np.ndarray     # words of its shingles

    @classmethod
    def of(cls, ids: np.ndarray, words: list[np.ndarray], containment: float) -> Windows:
        size = np.array([len(w) for w in words], np.int64)
        table = np.zeros((len(words), int(size.max(initial=0))), np.uint64)
        for row, w in enumerate(words):
            table[row, :len(w)] = np.asarray(w, np.int64).view(np.uint64)
        allowed = np.floor((1 - containment) * size + 1e-9).astype(np.int64)
        # With these lengths at least one shingle is spared by the words that may differ.
        return cls(ids, table, size, allowed, np.clip(size // (allowed + 1), 1, SHINGLE))

    def shingles(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, window and place of every shingle."""
        found = []
        for length in np.unique(self.length):
            mine = np.flatnonzero(self.length == length)
            for place in range(self.words.shape[1] - length + 1):
                whole = mine[self.size[mine] >= place + length]
                found.append((_shingles(self.words[whole, place:place + length].ravel(), length)[::length], whole, np.full(len(whole), place)))
        none = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        return tuple(np.concatenate(column) for column in zip(none, *found, strict=True))


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, different for each length."""
    return shingle(hashes, length) + np.uint64(length)


class Lookup:
    """Where a value stands in a sorted array; a bitmap of fixed size answers most questions for absent ones."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.seen = np.zeros(_FILTER, bool)
        self.seen[values % np.uint64(_FILTER)] = True

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions in ``asked`` of the values held here, with the first and last place each has."""
        hits = np.flatnonzero(self.seen[asked % np.uint64(_FILTER)])
        first, last = (np.searchsorted(self.values, asked[hits], side) for side in ("left", "right"))
        held = last > first
        return hits[held], first[held], last[held]


def _document_counts(docs: DataFrame, shingles: np.ndarray, lengths: list[int]) -> np.ndarray:
    """How often each of the sorted ``shingles`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value)
        counts = np.zeros(len(shared.value), np.int64)
        for batch in slices(batches, "text"):
            hashes = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC).hashes
            for length in lengths:
                counts += np.bincount(lookup.find(_shingles(hashes, length))[1], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(shingles), np.int64)
    counts[rows.shingle.to_numpy(np.int64)] = rows.n
    return counts


def _prefix(windows: Windows, docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, window and place of the shingles of which a passage must hold one, sorted by hash."""
    value, window, place = windows.shingles()
    distinct, which = np.unique(value, return_inverse=True)
    rarity = _document_counts(docs, distinct, np.unique(windows.length).tolist())[which]
    order = np.lexsort((value, rarity, window))
    start = np.flatnonzero(np.diff(window[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    needed = order[rank <= (windows.allowed * windows.length)[window[order]]]
    needed = needed[np.argsort(value[needed], kind="stable")]
    return value[needed], window[needed], place[needed]


def _occurrences(hashes: np.ndarray, text: np.ndarray, bounds: np.ndarray, windows: Windows, lookup: Lookup,
                 window: np.ndarray, place: np.ndarray, at_once: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and window of every passage that occurs among the words of a slice."""
    starts, found = [], []
    for length in np.unique(windows.length):
        at, first, last = lookup.find(_shingles(hashes, length))
        ends = np.cumsum(last - first)
        begin = 0
        while begin < len(at):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + at_once, "right")))
            many = last[begin:end] - first[begin:end]
            entry = np.repeat(last[begin:end] - np.cumsum(many), many) + np.arange(many.sum())
            where = np.repeat(at[begin:end], many)
            candidate, start = window[entry], where - place[entry]
            owner = text[where]
            inside = (start >= bounds[owner]) & (start + windows.size[candidate] <= bounds[owner + 1])
            candidate, start = candidate[inside], start[inside]
            different = np.zeros(len(start), np.int64)
            for i in range(windows.words.shape[1]):
                within = i < windows.size[candidate]
                different += within & (hashes[np.minimum(start + i, len(hashes) - 1)] != windows.words[candidate, i])
            fits = different <= windows.allowed[candidate]
            starts.append(start[fits])
            found.append(candidate[fits])
            begin = end
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(found)


def _list(owner: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """One list for each row from values sorted by the row that owns them."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)), values)


def _passages(start: np.ndarray, end: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["start", "end"])


def _matches(docs: DataFrame, windows: Windows) -> DataFrame:
    """For each document its number of words, the passages that occur (merged) and the windows they stem from."""
    shared = docs.sparkSession.sparkContext.broadcast((windows, *_prefix(windows, docs)))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, value, window, place = shared.value
        lookup = Lookup(value)
        for batch in slices(batches, "text"):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            start, found = _occurrences(words.hashes, words.text, words.bounds, windows, lookup, window, place, AT_ONCE)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows.size[found], -1)
            hit = np.cumsum(change[:-1]) > 0
            joined = hit[1:] & hit[:-1] & (words.text[1:] == words.text[:-1])  # with the word before
            opens = np.flatnonzero(hit & ~np.append(False, joined)[:len(hit)])
            closes = np.flatnonzero(hit & ~np.append(joined, False)[:len(hit)]) + 1
            owner = words.text[opens]
            passages = _passages(opens - words.bounds[owner], closes - words.bounds[owner])
            text, found = np.divmod(np.unique(words.text[start] * len(windows.ids) + found), max(1, len(windows.ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(words.bounds)),
                 _list(owner, batch.num_rows, passages), _list(text, batch.num_rows, pa.array(windows.ids[found]))],
                ["doc_id", "text_id", "n_words", "passages", "windows"])

    return docs.mapInArrow(match, f"doc_id long, text_id long, n_words long, passages {_PASSAGES}, windows array<long>")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the passages of each row that overlap or touch."""
    for batch in batches:
        lists = batch.column("passages")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
        start, end = (column.to_numpy().astype(np.int64) for column in lists.flatten().flatten())
        order = np.lexsort((start, owner))
        owner, start, end = owner[order], start[order], end[order]
        room = int(end.max(initial=0)) + 2  # keeps the rows apart on one line
        reach = np.maximum.accumulate(end + owner * room)
        opens = np.flatnonzero(np.append(True, start[1:] + owner[1:] * room > reach[:-1])[:len(start)])
        end = (reach - owner * room)[np.append(opens[1:], len(start))[:len(opens)] - 1]
        merged = _list(owner[opens], batch.num_rows, _passages(start[opens], end))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), merged, batch.column("item_ids")],
                                         ["doc_id", "n_words", "passages", "item_ids"])


def benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, containment: float = 1.0) -> DataFrame:
    """Each document with the passages it shares with ``items`` and the items they stem from.

    Returns ``doc_id, n_words, passages, item_ids``: ``passages`` are runs of
    words from ``start`` (from 0) up to ``end`` that lie in occurrences of
    windows, merged where they overlap or touch.  A document without any, a
    null text included, has empty lists.  Rows equal in id and text count
    once; rows that only share an id each give a row.  Items that share an
    id count as one.
    """
    prepared(docs)
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    cut = stored(item_windows(items, width).select("item_id", "words", F.xxhash64("words").alias("window")).distinct(), "item-windows")
    windows = cut.dropDuplicates(["window"])
    blocks = max(1, -(-windows.count() // BLOCK))
    found = []
    for block in range(blocks):
        rows = windows.where(F.pmod("window", F.lit(blocks)) == block).select("window", "words").toPandas()
        found.append(_matches(docs, Windows.of(rows.window.to_numpy(np.int64), rows.words.tolist(), containment)))
    matches = reduce(DataFrame.unionAll, found).select("doc_id", "text_id", "n_words", "passages", F.posexplode_outer("windows").alias("place", "window"))
    once = F.when(F.coalesce("place", F.lit(0)) == 0, F.col("passages"))
    return (matches.join(cut.select("window", "item_id"), "window", "left").groupBy("doc_id", "text_id")
            .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_set(once)).alias("passages"),
                 F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "n_words", "passages", "item_ids")
            .mapInArrow(_merge, f"doc_id long, n_words long, passages {_PASSAGES}, item_ids array<long>"))
