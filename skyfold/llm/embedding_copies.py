"""Near copies among embeddings by NN-descent.

A neighbour graph starts from a few random orderings of the vectors, in which
near ones often lie close together, and improves by comparing the neighbours
of each vector with one another: near copies have almost the same neighbours,
so they meet there.  Links at the threshold join vectors into components.

Large groups of near copies fill the lists of their members, so the search is
repeated with lists that hold only partners from other components, from new
orderings each time, until it finds no link.  Then a fresh sample of vectors
is compared with all others; if any of their links leads out of a component,
the search goes on with longer lists and wider windows.  Links are counted
exactly inside each component at the end, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.components import components
from skyfold.llm.storage import stored
from skyfold.llm.vectors import blocks, cosines, unit, usable

_EDGE = "a long, b long, score double"
#: Listed partners whose vectors meet in one group; about twice as many rows go there.
MET = 20_000


def _top(ids: np.ndarray, matrix: np.ndarray, same: np.ndarray, roots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best partners of each row among the rows with the same value of ``same`` and another root."""
    score = unit(matrix) @ unit(matrix).T
    score[(same[:, None] != same[None, :]) | (roots[:, None] == roots[None, :])] = -2
    k = min(k, len(ids) - 1)
    if k < 1:
        return pd.DataFrame({"a": [], "b": [], "score": []}).astype({"a": "int64", "b": "int64", "score": float})
    best = np.argpartition(score, -k, axis=1)[:, -k:]
    found = pd.DataFrame({"a": np.repeat(ids, k), "b": ids[best.ravel()], "score": np.take_along_axis(score, best, 1).ravel()})
    return found[found.score > -2]


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The best ``k`` different partners of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    return edges.groupBy("a", "b").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n")


def _first_lists(vectors: DataFrame, k: int, orderings: range, window: int) -> DataFrame:
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), window):
                part = batch.iloc[i:i + window]
                yield _top(part.vec_id.to_numpy(), np.stack(part.vector.to_list()), part.label.to_numpy(), part.root.to_numpy(), k)

    edges = None
    for n in orderings:
        direction = F.expr(f"aggregate(transform(vector, (x, i) -> x * (hash(i, {n}) / 2147483648D)), 0D, (s, x) -> s + x)"
                           " / sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))")
        found = (vectors.withColumn("place", direction).repartitionByRange("label", "place").sortWithinPartitions("label", "place")
                 .select("vec_id", "label", "root", "vector").mapInPandas(windows, _EDGE))
        edges = found if edges is None else edges.union(found)
    return _best(edges, k)


def _met(batch: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best partners of each vector ``b`` among those it meets at any ``a``, as far as they can enter its list.

    ``least`` is the score of the last one in the list, or -2 if it has room.
    """
    batch = batch.sort_values("a", kind="stable")
    at, ids, roots, least = (batch[c].to_numpy() for c in ("a", "b", "root", "least"))
    matrix = unit(np.stack(batch.vector.to_list()))
    left, right, scores = [], [], []
    for first, end in pairwise([0, *(np.flatnonzero(at[1:] != at[:-1]) + 1), len(at)]):
        score = matrix[first:end] @ matrix[first:end].T
        score[roots[first:end, None] == roots[None, first:end]] = -3
        wanted = score >= least[first:end, None]
        if wanted.sum(axis=1).max() > k:
            wanted &= score >= np.partition(score, -k, axis=1)[:, -k, None]
        i, j = np.nonzero(wanted)
        left.append(i + first)
        right.append(j + first)
        scores.append(score[i, j])
    found = pd.DataFrame({"a": ids[np.concatenate(left)], "b": ids[np.concatenate(right)], "score": np.concatenate(scores)})
    return found.sort_values("score", ascending=False).drop_duplicates(["a", "b"]).groupby("a").head(k)


def _refined(edges: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """One round: the neighbours of each vector, in either direction, are compared with one another."""
    groups = max(32, 4 * int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), edges.count() // MET)
    # A vector that is in very many lists meets them in parts.
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    both = edges.select("a", "b").union(back).union(edges.select("a", F.col("a").alias("b"))).distinct()
    counted = both.join(both.groupBy("a").agg(F.count("*").alias("n")), "a")
    part = F.xxhash64("a", F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / 512)))
    full = edges.groupBy("a").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") >= k).select(F.col("a").alias("vec_id"), "least")
    listed = vectors.join(full, "vec_id", "left").select(F.col("vec_id").alias("b"), "root", F.coalesce("least", F.lit(-2.0)).alias("least"), "vector")
    new = (counted.select(part.alias("a"), "b").join(listed, "b")
           .groupBy(F.pmod("a", F.lit(groups)).alias("g")).applyInPandas(lambda batch: _met(batch, k), _EDGE))
    return _best(edges.union(new), k)


def _links(vectors: DataFrame, threshold: float, k: int, orderings: range, window: int, rounds: int = 2) -> DataFrame:
    """Links between vectors of different components (column ``root``)."""
    edges = stored(_first_lists(vectors, k, orderings, window), "neighbours")
    for _ in range(rounds):
        edges = stored(_refined(edges, vectors, k), "neighbours")
    return edges.where(F.col("score") >= threshold - 1e-9).select("a", "b")


def _close(left: DataFrame, right: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """``a, n, b``: how many rows of each block of ``right`` reach the threshold with ``a``, and the smallest of them."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                a, b = np.asarray(row.l_ids), np.asarray(row.r_ids)
                x, y = (np.asarray(v).reshape(len(i), -1) for v, i in ((row.l_vectors, a), (row.r_vectors, b)))
                score = unit(x) @ unit(y).T
                near = score >= threshold
                i, j = np.nonzero(np.abs(score - threshold) < 1e-9)
                near[i, j] = cosines(x[i], y[j]) >= threshold
                near &= a[:, None] != b[None, :]
                n = near.sum(axis=1)
                yield pd.DataFrame({"a": a, "n": n, "b": np.where(near, b[None, :], np.iinfo(np.int64).max).min(axis=1)})[n > 0]

    return blocks(left, keys, "l").join(blocks(right, keys, "r"), keys).mapInPandas(count, "a long, n long, b long")


def embedding_copies(vectors: DataFrame, threshold: float = 0.98, k: int = 12, audited: int = 200) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each vector; only vectors with the same label are compared.

    Vectors without label, or that are null, zero or not finite, have no link.
    ``audited`` bounds each sample compared with all others.
    """
    ids = vectors.select(F.col("vec_id").cast("long"))
    rows = stored(usable(vectors).where("label is not null").withColumn("width", F.size("vector")), "vectors")
    compared = rows.withColumn("label", F.xxhash64("label", "width"))
    share = max(1, rows.count() // audited)
    placed, links = compared.withColumn("root", F.col("vec_id")), None
    turn, window = 0, 256
    while True:
        more = stored(_links(placed, threshold, k, range(4 * turn, 4 * turn + 4), window), "links")
        turn += 1
        if links is not None and more.isEmpty():
            # All links of a fresh sample, wherever they lead, against those inside its components.
            sample = placed.where(F.pmod(F.xxhash64("vec_id", F.lit(f"audit {turn}")), F.lit(share)) == 0)
            more = stored(_close(sample, compared, ["label"], threshold), "audit")
            inside = _close(sample, placed, ["root"], threshold).select("a", (-F.col("n")).alias("n"))
            if more.select("a", "n").union(inside).groupBy("a").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
                break
            more, k, window = more.select("a", "b"), 2 * k, 2 * window
        links = more if links is None else stored(links.union(more), "links")
        roots = stored(components(links), "roots")
        placed = stored(compared.join(roots, F.col("vec_id") == F.col("node"), "left")
                        .withColumn("root", F.coalesce("root", "vec_id")).drop("node"), "placed")
    grouped = placed.join(placed.groupBy("root").agg(F.count("*").alias("size")).where("size > 1"), "root").drop("size")
    counted = _close(grouped, grouped, ["root"], threshold).groupBy("a").agg(F.sum("n").alias("n_links"))
    component = F.when(F.col("n_links") > 0, F.coalesce("root", "vec_id")).otherwise(F.col("vec_id"))
    return (ids.join(counted, ids.vec_id == counted.a, "left").join(roots, ids.vec_id == roots.node, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
