"""Groups of edited copies, made up for the test, against an alignment of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skyfold.llm import near_copies as N


def runs(text):
    words = text.split()
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def likeness(a, b):
    """Longest common subsequence of runs over the runs of both, by the plain table."""
    row = np.zeros(len(b) + 1, int)
    for x in a:
        same = np.array([x == y for y in b])
        best = np.maximum(row[1:], np.where(same, row[:-1] + 1, 0))
        row = np.concatenate([[0], np.maximum.accumulate(best)])
    return row[-1] / (len(a) + len(b) - row[-1])


@pytest.mark.parametrize("seed", [1, 2])
def test_all_near_pairs_share_a_class(spark, seed):
    """Copies of one text, each with edits of its own and some it takes over from an earlier copy."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(6))
    base, edits = [word() for _ in range(300)], [{}]
    for _ in range(50):
        own = dict(pick.choice(edits))
        own |= {pick.randrange(300): word() for _ in range(pick.choice([1, 3, 6, 8]))}
        edits.append(own)
    texts = [" ".join(own.get(i, w) for i, w in enumerate(base)) for own in edits] + [" ".join(word() for _ in range(200)) for _ in range(5)]
    found = {r.doc_id: r.class_id for r in N.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if likeness(runs(texts[a]), runs(texts[b])) >= 0.8:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert found == dict(enumerate(group))
