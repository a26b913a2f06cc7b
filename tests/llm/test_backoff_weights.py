"""Weights of contexts: what one part of them passes on to the texts."""

from __future__ import annotations

import numpy as np
import pandas as pd

from skyfold.llm import backoff


def test_a_chunk_gets_one_row_from_each_part():
    """However many of its texts ask for a weight."""
    keys = np.array([5, 9], np.uint64)
    row = {"part": 3, "keys": backoff.squeeze(keys), "counts": backoff.squeeze(np.array([10, 10], np.uint32)), "numbers": np.array([2.0, 4.0, 0.1, 0.2])}
    texts = np.arange(0, 200, 2)
    batch = pd.DataFrame([row | {"chunk": c, "rows": texts, "asked": backoff.squeeze(np.repeat(keys, 50))} for c in (7, 8)])
    found = backoff._weights(batch)
    assert list(found.chunk) == [7, 8]
    added = backoff._added(pd.concat([found[:1], found[:1].assign(part=4)]))
    # Both chunks add to what a context's followers take.
    first, second = (np.log10((1 - 2 * taken / 10) / (1 - 2 * share)) for taken, share in ((2, 0.1), (4, 0.2)))
    assert added.chunk.tolist() == [7] and len(added.weights[0]) == 199
    assert np.allclose(added.weights[0][::2], 2 * np.repeat([first, second], 50)) and not added.weights[0][1::2].any()
