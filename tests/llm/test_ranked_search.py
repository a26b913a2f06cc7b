"""Ranked search over made-up and stored documents, against a plain one that scores every document."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from skyfold.llm import queries
from skyfold.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain(docs, items, k=20):
    """Rows (item, rank, doc, score) from scoring every document for every item."""
    held = [(d, terms(t)) for d, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    mean = {id(c): 75 + 25 * sum(c.values()) * n // max(total, 1) for _, c in held}
    rows = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * many for t, many in terms(text).items()}
        scored = []
        for d, c in held:
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * mean[id(c)])) for t, w in weight.items() if t in c)
            if score > 0 and d is not None:
                scored.append((-score, d))
        rows += [(item, place, d, -score) for place, (score, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def found(frame):
    return sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in frame.collect())


@pytest.fixture(scope="module")
def made_up():
    pick = random.Random(9)
    vocabulary = [f"w{int(pick.paretovariate(0.6)) % 90}" for _ in range(400)]
    text = lambda n: ", ".join(pick.choice(vocabulary) for _ in range(n))
    docs = [(i, text(pick.choice([1, 5, 30, 200]))) for i in range(300)]
    docs += [(i + 1000, docs[7][1].upper()) for i in range(40)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 40_000), (None, text(50)), (3, text(20))]
    items = [(i, text(n)) for i, n in enumerate([1, 3, 12, 12, 40])] + [(5, docs[7][1]), (6, "w1 W1 w2"), (7, "unseen"), (8, None), (9, "")]
    return docs, items


@pytest.mark.parametrize("block,bucket", [(2000, 2048), (3, 16)])
def test_search_equals_scoring_everything(spark, made_up, monkeypatch, block, bucket):
    docs, items = made_up
    monkeypatch.setattr(R, "BLOCK", block)
    monkeypatch.setattr(R, "BUCKET", bucket)
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, terms string").repartition(4)
    assert found(R.search(frame, spark.createDataFrame(items, "item_id long, text string"))) == plain(docs, items)


def test_odd_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a")], "item_id long, text string")
    assert found(R.search(docs, items)) == plain([(1, "a b"), (2, "a")], [(1, "a b")])
    assert R.search(docs.limit(0), items).count() == 0 and R.search(docs, items.limit(0)).count() == 0


def test_stored_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = lambda name, key: [(r[key], r.text) for r in queries.read(spark, base, name).collect()]
    assert found(queries.ranked_documents(spark, base)) == plain(rows("documents", "doc_id"), rows("benchmark", "item_id"))
