"""Neighbour lists of vectors: what a meeting of neighbours passes on."""

from __future__ import annotations

import numpy as np
import pandas as pd

from skyfold.llm import embedding_copies


def test_only_partners_that_can_enter_a_list_go_on():
    angles = np.radians([0, 1, 3, 40, 80])
    batch = pd.DataFrame({"a": 1, "b": range(5), "root": [0, 1, 2, 3, 3], "vector": [np.array([np.cos(x), np.sin(x)]) for x in angles],
                          "least": [np.cos(np.radians(2)), 1.0, -2, 0.9, -2]})
    found = embedding_copies._met(batch, 2)
    assert sorted(zip(found.a, found.b, strict=True)) == [(0, 1), (2, 0), (2, 1), (4, 1), (4, 2)]
    assert embedding_copies._met(batch.assign(least=1.5), 2).empty
