"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random dimensions, shifted, and ordered along
a Hilbert curve; vectors near each other often lie near each other on it.
Several such orderings are cut into key ranges that hold equal shares of the
vectors.  A query meets the vectors in its own range and in both neighbouring
ones, and the best of all orderings are merged by their exact cosine.

A small sample sets the limits of projections and ranges; every vector is
indexed.  Since a range is a share of all vectors, recall doesn't fall as the
table grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.vectors import nearest, unit

DIMENSIONS, BITS = 8, 8


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell coordinates (each below ``2 ** bits``)."""
    x = cells.T.astype(np.int64)
    side = 1 << (bits - 1)
    while side > 1:  # undo the rotations of every level, from the coarsest
        low = side - 1
        for axis in x:
            turned = (axis & side) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        side >>= 1
    for i in range(1, len(x)):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << np.uint64(1)) | ((axis >> bit) & 1).astype(np.uint64)
    return key


@dataclass
class Orderings:
    """For each ordering: directions, limits of the projections, shifts and limits of the key ranges."""
    directions: np.ndarray
    levels: np.ndarray
    shifts: np.ndarray
    ranges: list[np.ndarray]

    def keys(self, matrix: np.ndarray) -> np.ndarray:
        """One key for each vector and ordering."""
        out = []
        for direction, levels, shift in zip(self.directions, self.levels, self.shifts, strict=True):
            projected = unit(matrix) @ direction
            share = np.stack([np.searchsorted(levels[:, i], projected[:, i]) / len(levels) for i in range(DIMENSIONS)], axis=1)
            out.append(hilbert_key(((share + shift) / 2 * ((1 << BITS) - 1)).astype(np.int64)))
        return np.stack(out, axis=1)


def fit(sample: np.ndarray, total: int, orderings: int, ranges: int, smallest: int = 256, seed: int = 11) -> Orderings:
    """Set all limits from a sample; there are ``ranges`` key ranges, or fewer so that each has ``smallest`` vectors."""
    pick = np.random.default_rng(seed)
    directions = pick.normal(size=(orderings, sample.shape[1], DIMENSIONS))
    levels = np.stack([np.quantile(unit(sample) @ d, np.linspace(0, 1, 257)[1:-1], axis=0) for d in directions])
    found = Orderings(directions, levels, pick.random((orderings, DIMENSIONS)), [])
    parts = max(1, min(ranges, total // smallest))
    found.ranges = [np.sort(k)[(np.arange(1, parts) * len(sample)) // parts] for k in found.keys(sample).T]
    return found


def search(queries: DataFrame, vectors: DataFrame, k: int = 5, orderings: int = 24, ranges: int = 50, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score`` (see :func:`vectors.usable`).

    Only vectors as long as most of a sample are indexed.  An empty table gives no row.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    taken = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("curve")), F.lit(max(1, total // sample_rows))) == 0)
    sample = [row.vector for row in taken.select("vector").collect()] or [row.vector for row in vectors.select("vector").take(1)]
    if not sample:
        return nearest(queries, vectors, k)
    sizes = [len(v) for v in sample]
    width = max(set(sizes), key=sizes.count)
    shared = spark.sparkContext.broadcast(fit(np.array([v for v in sample if len(v) == width]), total, orderings, ranges))

    def place(reach: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                keys = shared.value.keys(np.stack(batch.vector.to_list()))
                for n, limits in enumerate(shared.value.ranges):
                    own = np.searchsorted(limits, keys[:, n], side="right")
                    for step in range(-reach, reach + 1):
                        inside = (own + step >= 0) & (own + step <= len(limits))
                        yield batch[inside].assign(ordering=n, range=(own + step)[inside])
        return run

    schema = "vec_id long, vector array<double>, ordering int, range long"
    same = F.size("vector") == width
    left = queries.where(same).select("vec_id", "vector").mapInPandas(place(1), schema)
    right = vectors.where(same).select("vec_id", "vector").mapInPandas(place(0), schema)
    return nearest(left, right, k, ["ordering", "range"])
