"""Exact cosine arithmetic on vectors, in double precision and blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared

BLOCK = 2048


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length one."""
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows always give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, as ``vec_id, label, vector`` (doubles)."""
    prepared(vectors)
    label = F.col("label") if "label" in vectors.columns else F.lit(None)
    rows = vectors.select(F.col("vec_id").cast("long"), label.cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def blocks(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows gathered into blocks of about BLOCK vectors with the same ``keys``: columns ``keys``, ``name_ids``, ``name_vectors``.

    Large groups are dealt over as many parts as their size needs.
    """
    sized = rows.join(rows.groupBy(*keys).agg(F.count("*").alias("members")), keys)
    part = F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("members") / BLOCK))
    return (sized.groupBy(*keys, part.alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
            .select(*keys, F.col("part").alias(f"{name}_part"), F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors")))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, keys: list[str] | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine for each query, ties to the smaller id.

    With ``keys``, only rows that agree in those columns are compared; a
    query or vector may then occur under several keys.

    Blocks of queries meet blocks of vectors in matrix products; only the
    best ``k`` of each block go on.  Exact for any data.  Vectors of another
    length than the query's aren't compared.
    """
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.asarray(row.c_ids)
                q = np.asarray(row.q_vectors).reshape(len(row.q_ids), -1)
                c = np.asarray(row.c_vectors).reshape(len(ids), -1)
                rough = unit(q) @ unit(c).T
                rough[np.asarray(row.q_ids)[:, None] == ids[None, :]] = -2
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                # Rounding may swap near ties, so all of them are scored again pair by pair.
                at, other = np.nonzero(rough >= np.maximum(least - 1e-9, -1.5)[:, None])
                score = cosines(q[at], c[other])
                order = np.lexsort((ids[other], -score, at))
                at, other, score = at[order], other[order], score[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at)
                yield pd.DataFrame({"query_id": np.asarray(row.q_ids)[at], "vec_id": ids[other], "score": score})[rank < k]

    width = F.size("vector").alias("width")
    keys = ["width", *(keys or [])]
    left = blocks(queries.select("*", width), keys, "q")
    right = blocks(vectors.select("*", width), keys, "c")
    spark = queries.sparkSession
    found = (left.join(right, keys).repartition(spark.sparkContext.defaultParallelism * 2)
             .mapInPandas(best, "query_id long, vec_id long, score double"))
    top = found.groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("key"), "vec_id", "score"))).alias("all"))
    return (top.select("query_id", F.posexplode(F.slice("all", 1, k)).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", "n.score"))
