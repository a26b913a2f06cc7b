"""Rank all documents for each of a set of query texts, exactly.

A document is a vector of term impacts and a query one of term weights; their
inner product is the score (BM25 in whole numbers, so that every engine gets
the same ranking).  The search prunes by vector length.  Documents are ordered
by length into buckets.  A query skips every bucket whose longest vector, by
the Cauchy-Schwarz inequality, cannot reach its k-th best score so far.  Inside
a bucket the query's largest coordinates are multiplied out and the
inequality bounds the rest, which leaves few documents to score in full.

Only terms of the queries matter, so vectors are short.  Queries are taken in
blocks of a fixed size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import ALPHANUMERIC, find_words, slices, text_bytes

#: Queries that are searched at once.
BLOCK = 2000
#: Documents of a bucket.
BUCKET = 2048
#: Coordinates of a query that are multiplied out before the rest is bounded.
FOCUS = 8


def _ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers ``first[i], first[i] + 1, ...`` (``many[i]`` of them) for each i in turn."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def _list(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.array(values))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and values of a list column."""
    return lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy().astype(np.int64)


def term_counts(texts: DataFrame, key: str, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``key, length, terms, counts`` of each text: all its terms with repeats, and its different ones.

    A term is given as its hash, or as its place in a sorted ``vocabulary``,
    which leaves out all others.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            text, term = words.text, words.hashes
            if known is not None:
                place = np.minimum(np.searchsorted(known, term), max(0, len(known) - 1))
                held = known[place] == term if len(known) else np.zeros(len(term), bool)
                text, term = text[held], place[held].astype(np.uint64)
            order = np.lexsort((term, text))
            text, term = text[order], term[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[:len(text)])
            many = np.diff(np.append(new, len(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.diff(words.bounds)), _list(np.bincount(text[new], minlength=batch.num_rows), term[new].view(np.int64)),
                 _list(np.bincount(text[new], minlength=batch.num_rows), many)], [key, "length", "terms", "counts"])

    return texts.select(F.col(key).cast("long"), "text").mapInArrow(count, f"{key} long, length long, terms array<long>, counts array<long>")


def _holders(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch.column("terms"))[1], minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    rows = vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(terms, np.int64)
    out[rows.term.to_numpy(np.int64)] = rows.n
    return out


def _impacts(vectors: DataFrame, documents: int, terms: int) -> DataFrame:
    """``doc_id, norm, terms, impacts`` of the documents that hold a term of a query."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            many, count = _flat(batch.column("counts"))
            length = 75 + 25 * batch.column("length").to_numpy() * documents // terms  # in percent of the mean
            impact = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(length, many))
            norm = np.sqrt(np.bincount(np.repeat(np.arange(len(many)), many), impact.astype(float) ** 2, minlength=len(many)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(norm), batch.column("terms"), _list(many, impact)],
                                             ["doc_id", "norm", "terms", "impacts"])

    return (vectors.where("doc_id is not null and size(terms) > 0")
            .mapInArrow(weigh, "doc_id long, norm double, terms array<long>, impacts array<long>"))


@dataclass
class Query:
    """A query's weights, largest first, and the least score that still counts."""
    item_id: int
    terms: np.ndarray
    weights: np.ndarray
    least: int = 1
    best: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.int64), np.zeros(0, np.int64)])  # scores, doc_ids

    def __post_init__(self) -> None:
        order = np.argsort(-self.weights, kind="stable")
        self.terms, self.weights = self.terms[order], self.weights[order]
        squares = self.weights.astype(float) ** 2
        self.norm, self.rest = float(np.sqrt(squares.sum())), float(np.sqrt(squares[FOCUS:].sum()))

    def offer(self, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
        """Keep the k best of the documents so far, equal scores by id."""
        scores, ids = np.append(self.best[0], scores), np.append(self.best[1], ids)
        order = np.lexsort((ids, -scores))[:k]
        self.best = [scores[order], ids[order]]
        if len(order) == k:
            self.least = max(self.least, int(scores[order[-1]]))


class Bucket:
    """Documents of similar vector length, longest first."""

    def __init__(self, rows: pa.RecordBatch, vocabulary: int) -> None:
        self.ids = rows.column("doc_id").to_numpy()
        self.norms = rows.column("norm").to_numpy()
        self.many, self.terms = _flat(rows.column("terms"))
        self.impacts = _flat(rows.column("impacts"))[1]
        self.first = np.cumsum(self.many) - self.many
        self.by_term = np.argsort(self.terms, kind="stable")
        self.owner = np.repeat(np.arange(len(self.ids)), self.many)[self.by_term]
        self.term_at = np.searchsorted(self.terms[self.by_term], np.arange(vocabulary + 1))

    def search(self, query: Query, weights: np.ndarray, k: int) -> None:
        """Offer the query every document that may reach its least score.  ``weights`` is scratch space, all 0."""
        done, squares = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        for term, weight in zip(query.terms[:FOCUS], query.weights[:FOCUS], strict=True):
            entries = slice(self.term_at[term], self.term_at[term + 1])
            impact = self.impacts[self.by_term[entries]].astype(float)
            done[self.owner[entries]] += weight * impact
            squares[self.owner[entries]] += impact ** 2
        bound = done + query.rest * np.sqrt(np.maximum(self.norms ** 2 - squares, 0))
        left = np.flatnonzero(bound * (1 + 1e-9) + 1 >= query.least)
        if not len(left):
            return
        weights[query.terms] = query.weights
        entries = _ranges(self.first[left], self.many[left])
        scores = np.add.reduceat(weights[self.terms[entries]] * self.impacts[entries], np.cumsum(self.many[left]) - self.many[left])
        weights[query.terms] = 0
        good = scores >= query.least
        query.offer(scores[good], self.ids[left[good]], k)


def _best(vectors: DataFrame, queries: list[Query], vocabulary: int, k: int) -> DataFrame:
    """The k best documents of each task for each query; rows come longest vector first."""
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = [Query(q.item_id, q.terms, q.weights, q.least) for q in shared.value]
        weights = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, BUCKET):
                bucket = Bucket(batch.slice(begin, BUCKET), vocabulary)
                for query in mine:
                    if query.norm * bucket.norms[0] * (1 + 1e-9) + 1 >= query.least:
                        bucket.search(query, weights, k)
        for query in mine:
            scores, ids = query.best
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query.item_id)), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = items.toPandas()
    terms = [np.asarray(t, np.int64).view(np.uint64) for t in rows.terms]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]))
    vectors = stored(term_counts(docs, "doc_id", vocabulary), "term-counts")
    documents, total = vectors.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * _holders(vectors, len(vocabulary)) + 1))).astype(np.int64)
    queries = []
    for item_id, own, counts in zip(rows.item_id.tolist(), terms, rows.counts, strict=True):
        places = np.searchsorted(vocabulary, own)
        queries.append(Query(item_id, places, weight[places] * np.asarray(counts, np.int64)))
    impacts = stored(_impacts(vectors, documents, max(1, total)), "impacts")
    # The longest vectors give each query a first score to beat.
    longest = impacts.orderBy(F.desc("norm")).limit(BUCKET)
    first = _best(longest, queries, len(vocabulary), k).groupBy("item_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    least = {r["item_id"]: r["least"] for r in first.where(F.col("n") == k).collect()}
    for query in queries:
        query.least = least.get(query.item_id, 1)
    ordered = impacts.repartitionByRange(F.desc("norm")).sortWithinPartitions(F.desc("norm"))
    return _best(ordered, queries, len(vocabulary), k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``, equal scores by ascending id.

    Documents that share no term with an item aren't returned for it.  A
    null text has no terms.  Documents without an id count in the statistics
    but aren't ranked; rows that share an id are ranked each on its own.
    Equal rows of ``items`` count once, different ones that share an id form
    one query, and those without an id are left out.
    """
    prepared(docs)
    texts = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").distinct()
    counted = stored(term_counts(texts, "item_id").select("item_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
                     .groupBy("item_id", "t.terms").agg(F.sum("t.counts").alias("n"))
                     .groupBy("item_id").agg(F.collect_list("terms").alias("terms"), F.collect_list("n").alias("counts")), "item-terms")
    blocks = max(1, -(-counted.count() // BLOCK))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionAll, [_search_block(docs, counted.where(part == block), k) for block in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
