"""Near copies among documents: order MinHash, then alignment.

A document is the sequence of its runs of five words.  A sketch takes the
three runs with the smallest hashes, each labelled with how often the run
came before, and keeps the order in which they stand in the text; two
documents have a sketch in common about as often as their texts align.
Candidates are verified: their sequences are aligned within a band, and the
aligned runs over all runs of both must reach the threshold.

Equal texts (letters A to Z in any case, any white space) are one text from
the start, so large groups of copies cost one row.  Texts with a sketch in
common form a group around the most central of them.  What most of a group
has is its consensus, and all are aligned with the text that is nearest to
it.  Two texts whose differences from the consensus have nothing in common
are at least as far from each other as from that text; so near copies are
either both linked to it or share a difference, and only texts of different
classes that share one, by a MinHash of the differences, can still belong
together.  Each is aligned with one text of those it shares differences with,
in turns, until a turn finds no new link.  A large group thus costs a row for
each text, not for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyfold.llm.components import components
from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import find_words, mix, shingle, slices, text_bytes

RUN = 5
SKETCHES = 16
DIFFERENCES = 32
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the runs of every text, the bounds of each text's runs, and a hash of each whole text.

    A text of fewer than five words is one run; one without words has none.
    """
    words = find_words(*text_bytes(batch.column("text")))
    count = np.diff(words.bounds)
    place = np.arange(len(words.hashes), dtype=np.uint64) - words.bounds[:-1][words.text].astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place + np.uint64(1))))])
    whole = mix(sums[words.bounds[1:]] - sums[words.bounds[:-1]] + count.astype(np.uint64))
    runs = shingle(words.hashes, RUN)
    last = words.text[RUN - 1:] if len(runs) else words.text[:0]
    inside = words.text[:len(runs)] == last
    owner = words.text[:len(runs)][inside]
    short = np.flatnonzero((count > 0) & (count < RUN))
    owner, values = np.concatenate([owner, short]), np.concatenate([runs[inside], whole[short]])
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(batch.num_rows + 1)), whole


def _sketch(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of sketch keys for each text that has runs."""
    full = np.flatnonzero(np.diff(bounds))
    starts = bounds[:-1][full]
    owner = np.repeat(np.arange(len(full)), np.diff(bounds)[full])
    # Label repeated runs of a text by how often they came before.
    own = mix(runs + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    same = np.concatenate([[False], own[order][1:] == own[order][:-1]])
    at = np.arange(len(own))
    label = np.zeros(len(own), np.uint64)
    label[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    labelled = mix(runs + label)
    keys = np.empty((len(full), SKETCHES), np.int64)
    for s in range(SKETCHES):
        value = (labelled ^ mix(np.full(1, s + 1, np.uint64))) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(31)
        places, least = [], []
        for _ in range(3):
            lowest = np.minimum.reduceat(value, starts)
            hit = np.flatnonzero(value == lowest[owner])
            first = np.full(len(full), len(runs))
            first[owner[hit[::-1]]] = hit[::-1]
            first[lowest == _TOP] = len(runs)  # fewer than three runs
            places.append(first)
            least.append(lowest)
            value[hit] = _TOP
        turn = np.argsort(np.stack(places), axis=0, kind="stable")
        kept = np.take_along_axis(np.stack(least), turn, axis=0)
        key = np.full(len(full), s, np.uint64)
        for part in kept:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
        keys[:, s] = key.view(np.int64)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        runs, bounds, whole = _runs(batch)
        size = np.diff(bounds)
        full = np.flatnonzero(size)
        if len(full):
            keys = _sketch(runs, bounds)
            offsets = np.arange(len(full) + 1, dtype=np.int32) * SKETCHES
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(full)), pa.array(whole[full].view(np.int64)),
                 pa.array(size[full]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))],
                ["doc_id", "text_id", "runs", "keys"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text as 32-bit values, for texts that are the wanted ones."""
    for batch in slices(batches, "text"):
        runs, bounds, whole = _runs(batch)
        wanted = np.flatnonzero(whole.view(np.int64) == batch.column("text_id").to_numpy())
        values = runs.astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(whole.view(np.int64)[wanted]),
             pa.array([values[bounds[i]:bounds[i + 1]].tobytes() for i in wanted], pa.binary())], ["text_id", "sequence"])


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose matches lie at most ``band`` places apart.

    The row of the alignment table is kept as bits: bit ``i`` is 0 where the
    length grows at place ``base + i`` of ``a``.
    """
    most = min(len(a), len(b))
    differ = np.flatnonzero(a[:most] != b[:most])
    head = int(differ[0]) if len(differ) else most
    most -= head
    differ = np.flatnonzero(a[len(a) - most:][::-1] != b[len(b) - most:][::-1])
    tail = int(differ[0]) if len(differ) else most
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    if not a or not b:
        return head + tail
    where: dict[int, list[int]] = {}
    for i, value in enumerate(a):
        where.setdefault(value, []).append(i)
    width = 2 * band + 1
    full = (1 << width) - 1
    row, grown, base = full, 0, -band
    for value in b:
        match = 0
        for i in where.get(value, ()):
            if base <= i < base + width:
                match |= 1 << (i - base)
        match &= row
        if match:
            row = ((row + match) | (row - match)) & full
        grown += 1 - (row & 1)
        row = (row >> 1) | (1 << (width - 1))
        base += 1
    return head + tail + grown + width - row.bit_count()


def similarity(a: bytes, b: bytes, threshold: float) -> float:
    """Aligned runs over the runs of both texts together; exact from ``threshold`` on."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    band = int((len(x) + len(y)) * (1 - threshold) / (1 + threshold)) + 1
    common = aligned(x, y, band)
    return common / (len(x) + len(y) - common)


def _with_sequences(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with the sequences of both as ``left`` and ``right``."""
    left = sequences.select(F.col("text_id").alias("a"), F.col("sequence").alias("left"))
    right = sequences.select(F.col("text_id").alias("b"), F.col("sequence").alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _near(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose sequences align."""
    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y, threshold) if min(len(x), len(y)) >= threshold * max(len(x), len(y)) else 0.0
                          for x, y in zip(left, right, strict=True)], dtype=float)

    return (_with_sequences(pairs, sequences).select("a", "b", alike.asNondeterministic()("left", "right").alias("alike"))
            .where(F.col("alike") >= threshold).select("a", "b"))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _difference(left: pd.Series, right: pd.Series) -> pd.Series:
    """Runs that only one of two sequences has; those of the right one are marked by their 33rd bit."""
    out = []
    for a, b in zip(left, right, strict=True):
        x, y = np.unique(np.frombuffer(a, np.uint32)), np.unique(np.frombuffer(b, np.uint32))
        out.append(np.concatenate([np.setdiff1d(x, y, True).astype(np.int64), np.setdiff1d(y, x, True).astype(np.int64) | (1 << 32)]))
    return pd.Series(out, dtype=object)


def _to_consensus(differences: DataFrame) -> DataFrame:
    """Turn differences from a group's central text into differences from what most of the group has.

    Columns ``centre, text_id, runs`` (the differing runs).  A run that most
    texts of the group differ in is the central text's own peculiarity.
    """
    size = differences.groupBy("centre").agg(F.count("*").alias("size"))
    common = (differences.select("centre", F.explode("runs").alias("run")).groupBy("centre", "run").agg(F.count("*").alias("n"))
              .join(size, "centre").where("n > size / 2 and size > 2").groupBy("centre").agg(F.collect_list("run").alias("common")))
    both = differences.join(common, "centre", "left").withColumn("common", F.coalesce("common", F.array().cast("array<long>")))
    return both.select("centre", "text_id", F.concat(F.array_except("runs", "common"), F.array_except("common", "runs")).alias("runs"))


def _with_leaders(keys: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a, b`` of each text and the leader of a key they share, where their classes differ.

    Each turn gives a key another leader, so texts that miss each other once
    can meet later.  There is at most one pair for each text and key.
    """
    placed = (keys.join(roots, F.col("text_id") == F.col("node"), "left")
              .select("key", "text_id", F.coalesce("root", "text_id").alias("root")))
    leaders = (placed.groupBy("key").agg(F.min(F.struct(F.xxhash64("text_id", F.lit(turn)), "text_id", "root")).alias("leader"),
                                         F.min("root").alias("low"), F.max("root").alias("high"))
               .where("low <> high").select("key", "leader.text_id", "leader.root").toDF("key", "b", "class"))
    return placed.join(leaders, "key").where("root <> class").select(F.col("text_id").alias("a"), "b").distinct()


def near_copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs``: the smallest id among its near copies, itself included.

    Texts that are null or have no word are near copies of nothing.
    """
    prepared(docs)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, text_id long, runs long, keys array<long>"), "sketches")
    texts = sketches.groupBy("text_id").agg(F.min(F.struct("doc_id", "runs", "keys")).alias("t")).select("text_id", "t.*")
    entries = stored(texts.select("text_id", "doc_id", "runs", F.explode("keys").alias("key")), "sketch-keys")
    # The text that has most sketches in common with others stands for those: edited copies are nearer to it than to each other.
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    central = entries.join(shared, "key").groupBy("text_id").agg(F.sum("n").alias("met"), F.first("runs").alias("runs"))
    first = (entries.select("key", "text_id").join(central, "text_id").groupBy("key")
             .agg(F.max(F.struct("met", "text_id", "runs")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    met = entries.join(first, "key")
    pairs = (met.where(F.col("text_id") != F.col("first.text_id"))
             .select(F.col("text_id").alias("a"), F.col("first.text_id").alias("b")).distinct())
    wanted = met.select("doc_id", "text_id").distinct()
    sequences = stored(docs.join(wanted, "doc_id").select("text_id", "text")
                       .mapInArrow(_sequences, "text_id long, sequence binary").dropDuplicates(["text_id"]), "sequences")
    apart = _with_sequences(pairs, sequences).select(
        F.col("b").alias("centre"), F.col("a").alias("text_id"), _difference("left", "right").alias("runs"))
    centres = pairs.select(F.col("b").alias("centre"), F.col("b").alias("text_id"), F.array().cast("array<long>").alias("runs")).distinct()
    apart = stored(_to_consensus(stored(apart.union(centres), "differences")), "differences")
    plain = apart.groupBy("centre").agg(F.min(F.struct(F.size("runs"), "text_id")).alias("p")).select("centre", F.col("p.text_id").alias("b"))
    links = stored(_near(apart.join(plain, "centre").where("text_id <> b").select(F.col("text_id").alias("a"), "b").distinct(),
                         sequences, threshold), "copy-links")
    roots = components(links)

    # Near copies that aren't both linked to the plainest text share some of their differences.
    smallest_hashes = F.expr(f"transform(sequence(1, {DIFFERENCES}), s -> array_min(transform(runs, r -> xxhash64(r, s))))")
    keys = stored(apart.where(F.size("runs") > 0).select("centre", "text_id", F.explode(smallest_hashes).alias("key"))
                  .select("text_id", F.xxhash64("centre", "key").alias("key")), "difference-keys")
    for turn in count():
        more = stored(_near(_with_leaders(keys, roots, turn), sequences, threshold), "copy-links")
        if more.isEmpty():
            break
        links = stored(links.union(more), "copy-links")
        roots = components(links)

    member = (sketches.select("doc_id", "text_id").join(roots, F.col("text_id") == F.col("node"), "left")
              .select("doc_id", F.coalesce("root", "text_id").alias("root")))
    smallest = member.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classes = member.join(smallest, "root").select("doc_id", "class_id")
    wordless = docs.where(F.coalesce(~F.col("text").rlike(r"[^ \t-\r]"), F.lit(True))).select("doc_id", F.col("doc_id").alias("class_id"))
    return classes.union(wordless)
