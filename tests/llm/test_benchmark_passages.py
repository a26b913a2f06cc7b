"""Benchmark passages in made-up documents, against a plain search."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from skyfold.llm import benchmark_passages as B
from skyfold.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, width=10, differ=0):
    """doc_id -> (words, places hit, items), by comparing every window with every passage."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + width]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(w) - size + 1):
                passage = tuple(w[i:i + size])
                alike = [x for x in windows if len(x) == size and sum(a != b for a, b in zip(x, passage)) <= differ * size / width] if differ else [passage]
                for window in alike:
                    if window in windows:
                        hit |= set(range(i, i + size))
                        found |= windows[window]
        out[doc] = (len(w), sorted(hit), sorted(found))
    return out


def found(frame):
    return {r.doc_id: (r.n_words, [i for p in r.passages for i in range(p.start, p.end)], r.item_ids) for r in frame.collect()}


@pytest.fixture(scope="module")
def made_up():
    """Few different words, so that shingles repeat; items share windows; one item repeats itself."""
    pick = random.Random(8)
    text = lambda n: " ".join(pick.choice(["ab", "Ba", "é1", "x_y", "c-d", "42"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([9, 10, 14, 30, 3, 1, 25])] + [(7, "same " * 15), (8, ""), (9, None), (11, "ONE two")]
    items += [(10, items[3][1]), (3, items[6][1])]
    docs = [(i, text(40) + " " + pick.choice(items)[1][:60] + ", " + text(5) if i % 2 else text(300)) for i in range(20) if i != 7]
    docs += [(100, None), (101, ""), (102, "...!"), (103, "same " * 9), (104, "same " * 5000), (105, "one. TWO"), (106, "one"), (107, items[2][1].replace("ab", "AB"))]
    return [d for d in docs if d[1] is None or d[1] != ""] + [(101, "")], [i for i in items]


@pytest.mark.parametrize("containment", [1.0, 0.8])
def test_passages_equal_a_plain_search(spark, made_up, containment, monkeypatch):
    docs, items = made_up
    docs = [d for d in docs if d[0] != 104] if containment < 1 else docs
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_words int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = plain(docs, items, differ=round(10 * (1 - containment)))
    assert found(B.benchmark_passages(frame, bench, containment=containment)) == expected
    monkeypatch.setattr(B, "BLOCK", 20)  # several blocks of windows
    monkeypatch.setattr(B, "AT_ONCE", 50)
    assert found(B.benchmark_passages(frame, bench, containment=containment)) == expected


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b"), (5, "a b")], "item_id long, text string")
    rows = [(r.doc_id, r.n_words, r.item_ids) for r in B.benchmark_passages(docs, items).collect()]
    assert sorted(rows, key=str) == [(1, 1, []), (1, 2, [5]), (None, 2, [5])]
    assert B.benchmark_passages(docs.limit(0), items).count() == 0
    assert {r.n_words for r in B.benchmark_passages(docs, items.limit(0)).collect()} == {1, 2}


def test_digest_of_stored_tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = lambda name, key: [(r[key], r.text) for r in queries.read(spark, base, name).collect()]
    expected = plain(rows("documents", "doc_id"), [i for i in rows("benchmark", "item_id") if i[0] is not None])
    got = {r.doc_id: r for r in queries.benchmark_overlap(spark, base).collect()}
    assert {d: (r.n_words, r.n_hit, r.n_items) for d, r in got.items()} == {d: (n, len(hit), len(own)) for d, (n, hit, own) in expected.items()}
    for doc, (_, hit, own) in expected.items():
        assert got[doc].items_sha256 == hashlib.sha256(",".join(sorted(map(str, own))).encode()).hexdigest()
        assert got[doc].contaminated == bool(hit)
