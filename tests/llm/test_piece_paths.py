"""Paths of pieces through a text: what they are and how much is tried to find them."""

from __future__ import annotations

import os
import random
from itertools import combinations

from skyfold.llm.transducer import Transducer, compile_model


def test_few_pairs_are_merged_on_trial(monkeypatch):
    """The search goes on from the one piece that can end at a place, and tries long pieces first."""
    tried = []
    merged = Transducer.merged
    monkeypatch.setattr(Transducer, "merged", lambda self, text: tried.append(text) or merged(self, text))
    model = compile_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pick = random.Random(1)
    ids = model.encode(" ".join("".join(pick.choice("aeioulmnrst") for _ in range(12)) for _ in range(300)))
    assert len(tried) < 2 * len(ids)


def test_best_scored_path():
    """All ways to cut short texts are compared."""
    scores = {"a": -3.0, "b": -2.5, "ab": -4.0, "ba": -3.5, "aba": -7.0, "bb": -5.5, "abba": -9.0}
    model = Transducer({}, scores, [], 0, merges=False, prefix=False, trims=False, longest=4)
    pick = random.Random(2)
    for size in range(1, 9):
        text = "".join(pick.choice("abbac") for _ in range(size))
        cuts = [[0, *inner, size] for n in range(size) for inner in combinations(range(1, size), n)]
        ways = [[text[a:b] for a, b in zip(c, c[1:], strict=False)] for c in cuts]
        value = lambda way: sum(scores.get(p, model.least if len(p) == 1 else float("-inf")) for p in way)
        assert abs(value(model.path(text)) - max(map(value, ways))) < 1e-9
