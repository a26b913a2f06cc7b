"""Link lines that repeat an earlier line, exactly or nearly, and remove them.

A line is the set of its words (letters A to Z in any case).  It is removed
if the Jaccard similarity with any earlier line, in the order of ``doc_id``
and line number, reaches the threshold.  The join is exact.

Single words are poor keys, since even a line's rarest word can stand in very
many lines.  So the words of a line are dealt into groups by their hash, and a
group is one token.  Each word that two lines don't share spoils one group at
most, so similar lines agree on all but a few groups.  With a line's groups
ordered by rarity, they must agree on one of the first.  The places of
that group, the sizes and a 64-bit parity of each set rule most other pairs
out before the sets themselves are compared.

Word counts decide only the order, so a table of fixed size serves any corpus.
Lines without a word are never removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import find_words, mix, slices, text_bytes

COUNTERS = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)
#: Groups of a line for each one that similar lines must have.  With more, the rarest are chosen from smaller groups.
GROUPS = 1.4
#: Lines that all others with the same key are compared with at once.
LEADERS = 4
#: Lines whose groups are made at once, and words of pairs that are compared at once.
BLOCK = 1 << 20
#: Numbers of 64 bits in the long parity of a set.
MARKS = 8
#: Pairs of lines that one group has at most, about.
GROUP_PAIRS = 1 << 16


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in slices(batches, "text"):
        words = find_words(*text_bytes(batch.column("text")))
        counts += np.bincount((words.hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each of COUNTERS groups occur in all texts."""
    rows = docs.select("text").mapInArrow(_count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows.counter.to_numpy(np.int64)] = rows.n
    return counts


def line_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with words: the row of its text, its number from 0, and where its words begin.

    The fourth array holds the distinct words of all lines.
    """
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    before = np.searchsorted(breaks, words.start)
    line = before - np.searchsorted(breaks, offsets[:-1])[words.text]
    owner = before + words.text  # grows from line to line
    in_line = words.hashes + owner.astype(np.uint64) * ODD
    order = np.argsort(in_line)
    in_line = in_line[order]
    new = np.ones(len(order), bool)
    new[1:] = in_line[1:] != in_line[:-1]
    at = np.sort(order[new])
    owner = owner[at]
    start = np.flatnonzero(np.concatenate([np.ones(min(1, len(owner)), bool), owner[1:] != owner[:-1]]))
    return words.text[at[start]], line[at[start]], start, words.hashes[at]


def rarities(counts: np.ndarray) -> np.ndarray:
    """Whole numbers that grow as a word gets rarer, by its place in the table of counts."""
    return np.round(32 * np.log2((counts.sum() + 1) / np.maximum(counts, 1))).astype(np.int64)


def group_keys(size: np.ndarray, value: np.ndarray, rarity: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest groups of words of each line: the line, the group's hash, and its place by rarity.

    The number of groups depends on the size's power of two.  A line that can
    be similar to one of the next lower power is grouped in that way too.
    ``size`` has the number of words of each line, ``value`` all their words.
    """
    found = []
    owner = np.repeat(np.arange(len(size)), size)
    power = np.frexp(size.astype(float))[1]  # sizes below 2 ** power
    for lower in (0, 1):
        most = (1 << (power - lower)) - 1
        # Below the least size, only equal sets are similar.
        used = (size >= np.floor(threshold / (1 - threshold) + 1e-9)) & (np.ceil(threshold * size - 1e-9) <= most)
        reach = np.minimum(size / threshold, most) if lower else size / threshold
        spoilt = np.floor((size + reach) * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)
        groups = np.where(used, np.ceil(GROUPS * (np.floor(most * (1 / threshold - 1) + 1e-9) + 1)), 0).astype(np.int64)
        begin = np.cumsum(groups) - groups
        mine = used[owner]
        line, words = owner[mine], value[mine]
        group = begin[line] + ((words >> np.uint64(20)) % groups[line].astype(np.uint64)).astype(np.int64)
        total = int(groups.sum())
        rare = np.bincount(group, rarity[(words % np.uint64(COUNTERS)).astype(np.int64)], total).astype(np.uint64)
        content = np.zeros(total, np.uint64)
        np.add.at(content, group, mix(words))
        line = np.repeat(np.arange(len(size)), groups)
        number = np.arange(total) - begin[line]
        content = mix(content + (number * 64 + (power - lower)[line]).astype(np.uint64) * ODD)
        # One sort by line, rarity and content: 24, 16 and 24 bits.
        order = np.argsort(line.astype(np.uint64) << np.uint64(40) | (np.uint64(65535) - np.minimum(rare, 65535)) << np.uint64(24) | content >> np.uint64(40))
        chosen = number <= spoilt[line]  # places, once in order
        found.append((line[chosen], content[order][chosen], number[chosen]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _list(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _described(docs: DataFrame, counts: np.ndarray, threshold: float) -> DataFrame:
    """A row for each line: the hash, size and parity of its set, and its keys with their places.

    Of equal lines in a slice of texts only one has the keys.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rarities(counts))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, line, start, value = line_sets(batch)
            sizes = np.diff(np.append(start, len(value)))
            for a in range(0, len(start), BLOCK):
                size, first = sizes[a:a + BLOCK], start[a:a + BLOCK] - start[a]
                words = value[start[a]:start[a] + size.sum()]
                set_id = mix(np.add.reduceat(mix(words), first) + size.astype(np.uint64)).view(np.int64)
                parity = np.bitwise_xor.reduceat(np.uint64(1) << (words >> np.uint64(58)), first).view(np.int64)
                one = np.sort(np.unique(set_id, return_index=True)[1])
                is_one = np.zeros(len(size), bool)
                is_one[one] = True
                owner, key, place = group_keys(size[one], words[np.repeat(is_one, size)], shared.value, threshold)
                order = np.argsort(owner, kind="stable")
                lengths = np.bincount(one[owner], minlength=len(size))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text[a:a + BLOCK])), pa.array(line[a:a + BLOCK].astype(np.int32)), pa.array(set_id),
                     pa.array(size.astype(np.int32)), pa.array(parity), _list(lengths, key[order].view(np.int64)),
                     _list(lengths, place[order].astype(np.int16))], ["doc_id", "line", "set_id", "size", "parity", "keys", "places"])

    return docs.mapInArrow(describe, "doc_id long, line int, set_id long, size int, parity long, keys array<long>, places array<short>")


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows ordered by key and set, those whose key has several sets; equal rows become one."""
    names = ["key", "set_id", "place"]
    held, joined = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int16)], False
    for batch in batches:
        key, set_id, place = (np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, names, strict=True))
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (set_id[1:] != set_id[:-1])
        rows = [x[new] for x in (key, set_id, place)]
        if not len(rows[0]):
            continue
        same = np.concatenate([[joined], rows[0][1:] == rows[0][:-1]])
        several = same[:-1] | same[1:]
        yield pa.RecordBatch.from_arrays([pa.array(x[:-1][several]) for x in rows], names)
        held, joined = [x[-1:] for x in rows], bool(same[-1])  # the next batch decides on the last row
    if joined:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names)


def _met(threshold: float):
    """Compare each row with the first ones of its key, for rows ordered by key, document and line.

    Possible pairs come out with the earlier line as ``y_doc, y_line``.  Rows
    behind the first LEADERS of a key also come out without one, since they
    haven't met each other.
    """
    names = ["key", "doc_id", "line", "size", "parity", "place"]
    share = (1 - threshold) / (1 + threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch.select(names)])
            known = 0 if leaders is None else leaders.num_rows
            if known:
                rows = pa.concat_tables([leaders, rows])
            key, _, _, size, parity, place = (c.to_numpy() for c in rows.columns)
            size, at = size.astype(np.int64), np.arange(len(key))
            new = np.concatenate([[True], key[1:] != key[:-1]])
            begin = np.maximum.accumulate(np.where(new, at, 0))
            xs, ys = [], []
            for n in range(LEADERS):
                x = at[known:][begin[known:] + n < at[known:]]
                y = begin[x] + n
                most = (size[x] + size[y]) * share + 1e-9
                possible = ((np.bitwise_count((parity[x] ^ parity[y]).view(np.uint64)) <= most) & (np.maximum(place[x], place[y]) <= most)
                            & (np.minimum(size[x], size[y]) >= threshold * np.maximum(size[x], size[y]) - 1e-9))
                xs.append(x[possible])
                ys.append(y[possible])
            behind = at[known:][at[known:] - begin[known:] >= LEADERS]
            x, y = np.concatenate([*xs, behind]), pa.array(np.concatenate([*ys, behind]), mask=np.arange(sum(map(len, xs)) + len(behind)) >= sum(map(len, xs)))
            found = rows.take(pa.array(x)).append_column("y_doc", rows["doc_id"].take(y)).append_column("y_line", rows["line"].take(y))
            yield from found.combine_chunks().to_batches()
            leaders = rows.slice(begin[-1], LEADERS).combine_chunks()

    return run


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The word sets of the wanted lines (``doc_id, line``), each with its size and a parity of 64 * MARKS bits."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, line, start, value = line_sets(batch)
            lines = batch.column("lines").to_pylist()
            size = np.diff(np.append(start, len(value)))
            keep = np.array([n in lines[t] for t, n in zip(text.tolist(), line.tolist(), strict=True)], bool)
            text, line, value, size = text[keep], line[keep], value[np.repeat(keep, size)], size[keep]
            if not len(size):
                continue
            bit, mark = np.uint64(1) << (value >> np.uint64(40)) % np.uint64(64), (value >> np.uint64(46)) % np.uint64(MARKS)
            marks = np.stack([np.bitwise_xor.reduceat(np.where(mark == n, bit, np.uint64(0)), np.cumsum(size) - size) for n in range(MARKS)], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(line.astype(np.int32)), pa.array(size.astype(np.int32)),
                 _list(np.full(len(size), MARKS), marks.ravel().view(np.int64)), _list(size, value.view(np.int64))],
                ["doc_id", "line", "size", "marks", "words"])

    lines = wanted.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return docs.join(lines, "doc_id").mapInArrow(extract, "doc_id long, line int, size int, marks array<long>, words array<long>")


def common_words(size: np.ndarray, value: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the sets ``a`` and ``b`` share, pair by pair; ``value`` has the words of all sets, ``size`` their numbers."""
    a, b = np.where(size[a] <= size[b], a, b), np.where(size[a] <= size[b], b, a)
    begin = np.cumsum(size) - size
    word = np.unique(value, return_inverse=True)[1]
    member = np.sort(np.repeat(np.arange(len(size)), size) << 32 | word)
    common = np.zeros(len(a), np.int64)
    block = np.cumsum(size[a]) // BLOCK
    limits = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1], [True]])) if len(a) else []
    for first, end in zip(limits[:-1], limits[1:], strict=True):
        x, n = a[first:end], size[a[first:end]]
        start = np.cumsum(n) - n
        wanted = np.repeat(b[first:end] << 32, n) | word[np.arange(n.sum()) + np.repeat(begin[x] - start, n)]
        found = member[np.minimum(np.searchsorted(member, wanted), len(member) - 1)] == wanted
        common[first:end] = np.add.reduceat(found.astype(np.int64), start)
    return common


def _compare(threshold: float):
    """Similar pairs of each group of ``pairs``, whose word sets are in ``sets``."""
    ends = ["x_doc", "x_line", "y_doc", "y_line"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, line, words = batch.column("sets").flatten().flatten()
            size, value = pc.list_value_length(words).to_numpy().astype(np.int64), words.flatten().to_numpy()
            sets = pd.DataFrame({"group": pc.list_parent_indices(batch.column("sets")), "doc": doc, "line": line, "set": np.arange(len(size))})
            pairs = pd.DataFrame(dict(zip(ends, batch.column("pairs").flatten().flatten(), strict=True)))
            pairs["group"] = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            for end in "xy":
                pairs = pairs.merge(sets.set_axis(["group", f"{end}_doc", f"{end}_line", end], axis=1), on=["group", f"{end}_doc", f"{end}_line"])
            x, y = pairs.x.to_numpy(), pairs.y.to_numpy()
            common = common_words(size, value, x, y)
            pairs["similarity"] = common / (size[x] + size[y] - common)
            yield pa.RecordBatch.from_pandas(pairs.loc[pairs.similarity >= threshold - 1e-12, [*ends, "similarity"]], preserve_index=False)

    return run


def _similar(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs of lines ``x, y`` whose Jaccard similarity reaches the threshold.

    A long parity of the sets rules most of the others out.  Lines with the same earliest partner mostly have the other partners in
    common too.  Their pairs form a group, which gets each word set once.
    """
    ends = pairs.select("x.doc_id", "x.line").union(pairs.select("y.doc_id", "y.line")).distinct()
    sets = stored(_sets(docs, ends), "line-sets").withColumn("at", F.struct("doc_id", "line"))
    x, y = (sets.select(F.col("at").alias(end), F.struct("size", "marks").alias(f"{end}_set")) for end in "xy")
    differing = " + ".join(f"bit_count(x_set.marks[{n}] ^ y_set.marks[{n}])" for n in range(MARKS))
    close = pairs.join(x, "x").join(y, "y").where(f"{differing} <= (x_set.size + y_set.size) * {(1 - threshold) / (1 + threshold)} + 1e-9")
    pairs = stored(close.select("x", "y").distinct(), "close-lines")
    home = pairs.groupBy("x").agg(F.min("y").alias("home"), F.count("*").alias("n"))
    home = home.drop("n").join(home.groupBy("home").agg(F.sum("n").alias("n")), "home")
    part = F.pmod(F.xxhash64("x", "y"), F.ceil(F.col("n") / GROUP_PAIRS))
    grouped = stored(pairs.join(home, "x").select(F.xxhash64("home", part).alias("group"), "x", "y"), "grouped-pairs")
    held = (grouped.select("group", F.col("x").alias("at")).union(grouped.select("group", "y")).distinct().join(sets.select("at", "words"), "at")
            .groupBy("group").agg(F.collect_list(F.struct("at.doc_id", "at.line", "words")).alias("sets")))
    compared = (grouped.groupBy("group").agg(F.collect_list(F.struct(F.col("x.doc_id").alias("x_doc"), F.col("x.line").alias("x_line"), F.col("y.doc_id").alias("y_doc"), F.col("y.line").alias("y_line"))).alias("pairs")).join(held, "group")
                .mapInArrow(_compare(threshold), "x_doc long, x_line int, y_doc long, y_line int, similarity double"))
    x, y = (F.struct(F.col(f"{end}_doc").alias("doc_id"), F.col(f"{end}_line").alias("line")).alias(end) for end in "xy")
    return compared.select(x, y, "similarity")


def _earliest(pairs: DataFrame) -> DataFrame:
    """For each line ``x`` its earliest ``y``."""
    return pairs.groupBy("x").agg(F.min(F.struct("y", "similarity")).alias("m")).select("x", "m.y", "m.similarity")


def _compared(docs: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Copies ``x, y, similarity`` of first lines, and first lines that met others of their key (see ``_met``)."""
    lines = stored(_described(docs, word_counts(docs), threshold), "lines")
    # Equal sets: the first line stands for all.
    first = stored(lines.groupBy("set_id").agg(F.min(F.struct("doc_id", "line", "size", "parity")).alias("l"))
                   .select("set_id", F.struct("l.doc_id", "l.line").alias("at"), "l.size", "l.parity"), "first-lines")
    copies = (lines.select("set_id", F.struct("doc_id", "line").alias("x")).join(first.select("set_id", F.col("at").alias("y")), "set_id")
              .where("x > y").select("x", "y", F.lit(1.0).alias("similarity")))

    keys = lines.select("set_id", F.explode(F.arrays_zip("keys", "places")).alias("k")).select(F.col("k.keys").alias("key"), "set_id", F.col("k.places").alias("place"))
    several = keys.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_in_company, "key long, set_id long, place short")
    entries = stored(several, "line-keys").join(first, "set_id").select("key", "at.doc_id", "at.line", "size", "parity", "place")
    met = stored(entries.repartition("key").sortWithinPartitions("key", "doc_id", "line")
                 .mapInArrow(_met(threshold), entries.schema.simpleString()[7:-1].replace(":", " ") + ", y_doc long, y_line int"), "met-lines")
    return copies, met


def _pairs(met: DataFrame) -> DataFrame:
    """Possible pairs with the first lines of a key."""
    return met.where("y_doc is not null").select(F.struct("doc_id", "line").alias("x"), F.struct(F.col("y_doc").alias("doc_id"), F.col("y_line").alias("line")).alias("y"))


def _behind(met: DataFrame) -> DataFrame:
    """Lines behind the first ones of their key."""
    return met.where("y_doc is null").select("key", F.struct("doc_id", "line").alias("x"), "size", "parity", "place")


def _others(left: DataFrame, behind: DataFrame, threshold: float) -> DataFrame:
    """All possible pairs of the lines ``left`` with those behind the first lines of their key."""
    differing = f"(a.size + b.size) * {(1 - threshold) / (1 + threshold)} + 1e-9"
    possible = F.expr(f"a.key = b.key and bit_count(a.parity ^ b.parity) <= {differing} and greatest(a.place, b.place) <= {differing}"
                      f" and least(a.size, b.size) >= {threshold} * greatest(a.size, b.size) - 1e-9 and b.x < a.x")
    return left.alias("a").join(behind.alias("b"), possible).select("a.x", F.col("b.x").alias("y")).distinct()


def _checked(docs: DataFrame, threshold: float) -> DataFrame:
    """The documents that take part, once the threshold is known to be allowed."""
    if not 0.5 <= threshold < 1:
        raise ValueError(f"threshold must be at least 0.5 and below 1, not {threshold}")
    prepared(docs)
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select("x.doc_id", "x.line", F.col("y.doc_id").alias("first_doc_id"), F.col("y.line").alias("first_line"), "similarity")


def line_links(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All links between similar lines: ``doc_id, line, first_doc_id, first_line, similarity``.

    Of lines with the same words the first one stands for all: each other has
    one row, with that first line and similarity 1.  Two first lines have a
    row if they are similar, the earlier one as ``first_doc_id, first_line``.
    Documents and threshold are as for ``repeated_lines``.
    """
    docs = _checked(docs, threshold)
    copies, met = _compared(docs, threshold)
    behind = _behind(met)
    pairs = stored(_pairs(met).union(_others(behind, behind, threshold)).distinct(), "line-pairs")
    return _named(copies.union(_similar(docs, pairs, threshold)))


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines to remove: ``doc_id, line, first_doc_id, first_line, similarity``, with an earlier line each repeats.

    Rows of ``docs`` without a ``doc_id`` take no part.  Rows that share an id count as one document.
    The threshold is at least 0.5 and below 1.
    """
    docs = _checked(docs, threshold)
    copies, met = _compared(docs, threshold)
    close, behind = _pairs(met), _behind(met)
    likely = stored(close.groupBy("x").agg(F.min("y").alias("y")), "likely-lines")
    pairs = likely.union(_others(behind.join(likely, "x", "left_anti"), behind, threshold))
    near = stored(_earliest(_similar(docs, stored(pairs, "line-pairs"), threshold)), "near-lines")
    failed = likely.join(near, "x", "left_anti").select("x")
    if not failed.isEmpty():
        again = close.join(failed, "x", "left_semi").union(_others(behind.join(failed, "x", "left_semi"), behind, threshold)).distinct()
        near = near.union(_earliest(_similar(docs, stored(again, "line-pairs"), threshold)))
    return _named(copies.union(near))


def remove_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the given lines; documents that lose all their words go, those that had none stay."""
    lost = repeated.groupBy(F.col("doc_id").alias("lost_id")).agg(F.collect_set("line").alias("lost"))
    joined = docs.join(lost, docs.doc_id == lost.lost_id, "left")
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (l, i) -> not array_contains(lost, i)), '\\n')")
    text = F.when(F.col("lost").isNull(), docs.text).otherwise(kept)
    return (joined.withColumn("kept_text", text).where(F.col("lost").isNull() | F.col("kept_text").rlike(r"[^ \t-\r]"))
            .select(*[F.col("kept_text").alias("text") if c == "text" else docs[c] for c in docs.columns]))
