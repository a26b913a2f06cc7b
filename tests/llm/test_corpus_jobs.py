"""Corpus jobs on small made-up texts, with nulls, empty texts, repeated rows and empty tables, against plain rebuilds."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from skyfold.llm import backoff, credentials, curves, embedding_copies, language, lines, near_copies, packing, transducer, vectors

DOCS = "doc_id long, text string, lang string, length int"  # "length" clashes with a column of the packing job


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeioulmnrst") for _ in range(pick.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the test: a text, its copy, an edited copy, others, and odd rows."""
    base = words(1, 200)
    edited = [*base[:100], "changed", *base[101:]]
    rows = [(0, " ".join(base), "xx", 1), (1, " ".join(base).upper(), "xx", 1), (2, " ".join(edited), "xx", 1),
            (3, " ".join(words(2, 150)), "yy", 1), (4, "one\n\n" + " ".join(base[20:90]) + "\ntwo", "yy", 1),
            (5, None, None, None), (6, "", "xx", 1), (7, "   \n ", None, 1), (8, "ab", "yy", 1), (8, "ab", "yy", 1), (9, "x " * 30_000, "yy", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies(docs, empty):
    found = sorted((r.doc_id, r.class_id) for r in near_copies.near_copy_classes(docs).collect())
    assert found == [(0, 0), (1, 0), (2, 0), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (8, 8), (9, 9)]
    assert near_copies.near_copy_classes(empty).count() == 0


def test_lines(spark, empty):
    text = "a b c d e f g h i j"
    rows = [(1, text + "\n\nalone", None, 1), (2, "A B C D E F G H I X\n" + text, None, 1), (3, None, None, 1), (4, "\n", None, 1), (5, "j i h g f e d c b a", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = lines.repeated_lines(docs)
    assert sorted((r.doc_id, r.line, r.first_doc_id, round(r.similarity, 3)) for r in found.collect()) == [(2, 0, 1, 0.818), (2, 1, 1, 1.0), (5, 0, 1, 1.0)]
    kept = lines.remove_lines(docs, found)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]
    assert lines.repeated_lines(empty).count() == 0


def test_packing_fills_sequences_without_gaps(docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    rows = packing.pack_documents(docs, spec, length=64, with_ids=True).collect()
    held: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == r.length
        held.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec)
    for r in docs.where("doc_id in (0, 5)").collect():
        ids = [i for p in sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.start) for i in p.ids]
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    assert packing.pack_documents(empty, spec).count() == 0


def test_added_tokens_inside_texts_keep_their_ids(spark):
    """The texts are made up for the test."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n\nb  <|endoftext|>  c", "<|endoftext| >"]
    rows = packing.token_pieces(spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], DOCS), spec, with_ids=True).collect()
    tokenizer = Tokenizer.from_str(spec)
    assert {r.doc_id: r.ids for r in rows} == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_language(docs, empty):
    model = language.fit(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(docs, model).alias("found")).collect()}
    assert {d for d, f in found.items() if f.lang == "und"} == {5, 6, 7}
    assert all(0 <= f.score <= 1 for f in found.values())
    signs = docs.limit(1).select(F.explode(F.array(F.lit("½ 25 ²"), F.lit("½ é"))).alias("text"))
    assert sorted(r[0] == "und" for r in signs.select(language.identify(signs, model).getField("lang")).collect()) == [False, True]
    none = language.fit(empty)
    assert {r[0] for r in docs.select(language.identify(docs, none).getField("lang")).collect()} == {"und"}


def test_unlabelled_documents_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    for table in (docs, unlabelled):
        kept = corpus_pipeline.identify_language(spark, table, "")
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 8, 8, 9]


def test_credentials_are_told_from_other_tokens(spark, empty):
    """The credentials are made up for the test.  An observed query before the scan must not hinder it."""
    spark.range(3).observe(Observation("before the scan"), F.count("*").alias("rows")).count()
    pick = random.Random(3)
    secrets = ["".join(pick.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    rows = [(i, f'text token = "{s}" and 1234567890123456 or user{i}@mail.example.com', None, 1) for i, s in enumerate(secrets)] + [(99, None, None, 1), (98, "", None, 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = credentials.scan(docs)
    assert sorted((r.doc_id, r.start, r.token) for r in found.collect()) == [(i, 14, s) for i, s in enumerate(secrets)]
    clean = {r.doc_id: r.text for r in credentials.redact(docs, found).collect()}
    assert clean[0].startswith('text token = "[credential]"') and clean[99] is None
    assert credentials.scan(empty).count() == 0


def test_backoff_scores_equal_a_plain_model(spark, empty):
    rows = [(i, " ".join(words(i % 7, 30 + i)), i % 5 != 2) for i in range(40)] + [(50, None, True), (51, "UNSEEN-WORD", False)]
    got = {r.doc_id: r for r in backoff.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    texts = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    learnt = [texts[i] for i, _, learn in rows if learn]
    count = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip([None, *t], t))
    total = sum(count.values())
    often = [[sum(n == r for n in c.values()) for r in range(1, 7)] for c in (count, pairs)]
    kept = [backoff.discounts(o) for o in often]
    own = {w: backoff.discounted(np.array([n]), kept[0])[0] / total for w, n in count.items()}
    unknown = 1 - sum(own.values())
    follow: dict = {}
    for (h, w), n in pairs.items():
        follow.setdefault(h, {})[w] = backoff.discounted(np.array([n]), kept[1])[0] / count[h]
    weight = {h: (1 - sum(f.values())) / (1 - sum(own[w] for w in f)) for h, f in follow.items()}

    def chance(h, w):
        return follow.get(h, {}).get(w) or weight.get(h, 1) * own.get(w, unknown)

    assert sum(chance(None, w) for w in count) + weight[None] * unknown == pytest.approx(1)
    for i, text in texts.items():
        assert got[i].score == pytest.approx(sum(np.log10(chance(h, w)) for h, w in zip([None, *text], text)))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(text), sum(w in count for w in text), total)
    assert backoff.score_texts(empty.selectExpr("doc_id", "text", "true as learn")).count() == 0


@pytest.fixture(scope="module")
def points(spark):
    pick = np.random.default_rng(5)
    base = pick.normal(size=(700, 16))
    base[650:] = base[0] + 0.01 * pick.normal(size=(50, 16))  # a group larger than the first neighbour lists
    rows = [(i, [float(x) for x in v], 0 if i % 13 else 1) for i, v in enumerate(base)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, rows[0][1], None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), base


def test_embedding_links(points):
    frame, base = points
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    label = np.arange(700) % 13 != 0
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :]) & ~np.eye(700, dtype=bool)
    got = {r.vec_id: r for r in embedding_copies.embedding_copies(frame).collect()}
    assert [got[i].n_links for i in range(700)] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (1000, 1001, 1002, 1003))


def test_embedding_links_between_large_groups(spark):
    """Two groups that fill their members' lists touch only at the ends far from their smallest ids."""
    degrees = [*np.linspace(0, 8, 21), *np.linspace(27, 19, 21)]
    rows = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))], 0) for i, d in enumerate(degrees, 300)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_copies.embedding_copies(frame, audited=1).collect()
    assert {r.component_id for r in got} == {300} and [r.vec_id for r in got if r.kept] == [300]


def test_nearest_vectors(points):
    rows = vectors.usable(points[0])
    queries = rows.where("vec_id % 50 = 0")
    exact = {(r.query_id, r.vec_id) for r in vectors.nearest(queries, rows).collect()}
    found = {(r.query_id, r.vec_id) for r in curves.search(queries, rows).collect()}
    assert len(found & exact) >= 0.9 * len(exact)
    assert curves.search(queries.limit(0), rows.limit(0)).count() == 0


def test_piece_ids_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    pick = random.Random(4)
    texts = ["", "  two  spaces\n\t", "日本語 🎉", "x" * 3000] + ["".join(pick.choice(" etaoins,.\n01é日{}=") for _ in range(60)) for _ in range(300)]
    model = transducer.compile_model(path)
    assert [model.encode(t) for t in texts] == known.encode(texts)
    assert all(r.restored for r in transducer.encode_documents(docs, model).collect())
