"""Repeated lines against a comparison of all pairs of lines, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from skyfold.llm import lines


def brute_force(rows: list[tuple[int, str]], threshold: float) -> dict[tuple[int, int], dict[tuple[int, int], float]]:
    """For each line its earlier similar lines."""
    sets = sorted(((d, i), set(line.lower().split())) for d, text in rows for i, line in enumerate((text or "").split("\n")))
    found: dict = {}
    for n, (x, a) in enumerate(sets):
        for y, b in sets[:n]:
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-12:
                found.setdefault(x, {})[y] = len(a & b) / len(a | b)
    return found


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_edited_lines_of_common_words(spark, threshold):
    """Lines of all sizes from 60 words, each with copies that lose, gain or change some words."""
    pick = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    made = []
    for size in [*range(1, 50), 4, 5, 8, 16, 32]:
        line = pick.sample(words, size)
        made.append(line)
        for edits in (0, size // 9, size // 5, size // 4):
            other = line[edits // 2:] + [f"n{pick.randrange(99)}" for _ in range(pick.choice([0, edits - edits // 2]))]
            made.append(pick.sample(other, len(other)))
    pick.shuffle(made)
    rows = [(n, "\n".join(" ".join(x) for x in made[n * 9:n * 9 + 9])) for n in range(len(made) // 9 + 1)]
    rows += [(100, None), (101, ""), (102, "\n \n"), (103, "long " + " ".join(f"v{n % 70_000}" for n in range(140_000)))]
    expected = brute_force(rows, threshold)
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), threshold).collect()
    assert sorted((r.doc_id, r.line) for r in found) == sorted(expected)
    for r in found:
        assert expected[r.doc_id, r.line][r.first_doc_id, r.first_line] == pytest.approx(r.similarity)


def test_many_variants_of_one_line(spark):
    """Lines that share keys with many others, the first of which they aren't similar to."""
    pick = random.Random(6)
    base = [f"w{n}" for n in range(20)]
    rows = [(n, " ".join(pick.sample(base, 17) + [f"n{pick.randrange(9)}" for _ in range(pick.randrange(4))])) for n in range(150)]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = brute_force(rows, 0.8)
    assert sorted((r.doc_id, r.line) for r in found) == sorted(expected)
    assert all((r.first_doc_id, r.first_line) in expected[r.doc_id, r.line] for r in found)


def test_no_link_between_similar_lines_is_lost(spark):
    """Each copy is linked with the first line of its words, and these first lines with all similar ones."""
    pick = random.Random(7)
    base = [f"w{n}" for n in range(20)]
    rows = [(n, " ".join(pick.sample(base, 18) + [f"n{pick.randrange(5)}" for _ in range(pick.randrange(3))])) for n in range(120)]
    rows += [(n + 200, text) for n, text in rows[::10]]
    found = lines.line_links(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    expected = brute_force(rows, 0.8)
    copies = {x: min(y for y, alike in near.items() if alike == 1) for x, near in expected.items() if 1 in near.values()}
    links = {(x, y): alike for x, near in expected.items() if x not in copies for y, alike in near.items() if y not in copies}
    assert len(found) == len(copies) + len(links) > 2 * len(rows)
    assert {((r.doc_id, r.line), (r.first_doc_id, r.first_line)): pytest.approx(r.similarity) for r in found} == links | {(x, y): 1 for x, y in copies.items()}


def test_rows_with_a_key_of_several_sets():
    """The result doesn't depend on where batches end."""
    rows = [(1, 5), (2, 5), (2, 5), (3, 1), (3, 1), (3, 2), (3, 9), (4, 1), (5, 1), (5, 3)]
    for size in range(1, len(rows) + 1):
        batches = [pa.RecordBatch.from_arrays([pa.array([k for k, _ in part]), pa.array([s for _, s in part]), pa.array(np.zeros(len(part), np.int16))],
                                              ["key", "set_id", "place"]) for part in (rows[i:i + size] for i in range(0, len(rows), size))]
        found = [(r["key"], r["set_id"]) for b in lines._in_company(iter(batches)) for r in b.to_pylist()]
        assert found == [(3, 1), (3, 2), (3, 9), (5, 1), (5, 3)]


def test_common_words_of_pairs(monkeypatch):
    """Pairs of sets of all sizes, compared in blocks of a few words."""
    monkeypatch.setattr(lines, "BLOCK", 7)
    pick = random.Random(8)
    sets = [pick.sample(range(30), n) for n in range(1, 20)]
    a, b = (np.array(x) for x in zip(*[(i, j) for i in range(19) for j in range(19)], strict=True))
    common = lines.common_words(np.array([len(s) for s in sets]), np.concatenate(sets), a, b)
    assert common.tolist() == [len(set(sets[i]) & set(sets[j])) for i, j in zip(a, b, strict=True)]
    assert not len(lines.common_words(np.array([2]), np.array([4, 5]), a[:0], b[:0]))
