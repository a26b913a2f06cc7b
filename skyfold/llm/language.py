"""Language identification with a string kernel.

Two texts are alike in so far as the same short character sequences occur in
both: the blended spectrum kernel counts the distinct byte sequences of one
to three bytes that they share, over the root of how many each has.  Kernel
ridge regression, one language against the rest, is fitted on the Nystroem
features that a few landmark texts give.  A fitted model is linear in the
presence of the landmarks' sequences, so batches of texts are scored by one
matrix product.

Texts are lower-cased first.  Only sequences that occur in a landmark count,
for a text's own size as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared

UNKNOWN = "und"
_BATCH = 256


@dataclass
class LanguageModel:
    """``languages`` in order; ``weights`` has a row for each byte sequence in ``grams`` and a column for each language."""
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray


def byte_grams(text: str) -> np.ndarray:
    """Codes of all byte sequences of length one to three, with repeats."""
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.int32)
    pairs = (b[:-1] << 8) | b[1:]
    return np.concatenate([b, pairs, (pairs[:-1] << 8) | b[2:]])


def _training_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct sequences of each text and of two passages of it, so that short texts are learnt as well."""
    for batch in batches:
        rows = []
        for doc_id, text, lang in zip(batch.doc_id, batch.text, batch.lang, strict=True):
            words = text.split()
            pick = np.random.default_rng(int(doc_id) % (1 << 32))
            parts = [text]
            for size in (4, 20):
                if len(words) > size:
                    at = int(pick.integers(len(words) - size))
                    parts.append(" ".join(words[at:at + size]))
            rows += [(lang, i == 0, np.unique(byte_grams(part))) for i, part in enumerate(parts)]
        yield pd.DataFrame(rows, columns=["lang", "whole", "grams"])


def fit(docs: DataFrame, sample_rows: int = 1600, landmarks: int = 240, ridge: float = 1e-3) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang`` of ``docs``; rows without language or letters are passed over.

    ``sample_rows`` bounds the texts learnt from: about the same number of
    each language, chosen by a hash of ``doc_id``.  With no usable row the
    model knows no language and answers ``und``.
    """
    spark = prepared(docs).sparkSession
    usable = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32), np.zeros(0))
    share = sample_rows / len(counts)
    shares = spark.createDataFrame([(k, float(share / n)) for k, n in counts.items()], "lang string, share double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / float(1 << 20)
    sample = (usable.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
              .select("doc_id", "text", "lang")
              .mapInPandas(_training_sets, "lang string, whole boolean, grams array<int>")).toPandas()
    return _solve(sample, sorted(counts), landmarks, ridge)


def _solve(sample: pd.DataFrame, languages: list[str], landmarks: int, ridge: float) -> LanguageModel:
    sample = sample.assign(grams=[np.array(g, np.int32) for g in sample.grams], size=sample.grams.map(len))
    sample = sample.sort_values(["lang", "size"], kind="stable", ignore_index=True)
    whole = sample[sample.whole]
    chosen = np.concatenate([rows.index.to_numpy()[np.linspace(0, len(rows) - 1, min(len(rows), max(1, landmarks // len(languages)))).astype(int)]
                             for _, rows in whole.groupby("lang")])
    grams = np.unique(np.concatenate([sample.grams[i] for i in chosen]))
    present = np.zeros((len(sample), len(grams)), np.float32)
    for row, codes in enumerate(sample.grams):
        at = np.searchsorted(grams, codes)
        at = at[(at < len(grams)) & (grams[np.minimum(at, len(grams) - 1)] == codes)]
        present[row, at] = 1
    present /= np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
    marks = present[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = (present @ marks.T).astype(np.float64) @ root
    target = np.where(sample.lang.to_numpy()[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    mean, centre = target.mean(axis=0), features.mean(axis=0)
    centred = features - centre
    solved = np.linalg.solve(centred.T @ centred + ridge * len(sample) * np.eye(features.shape[1]), centred.T @ (target - mean))
    weights = (marks.T @ (root @ solved)).astype(np.float32)
    return LanguageModel(languages, grams.astype(np.int32), weights, mean - centre @ solved)


def score_texts(model: LanguageModel, table: np.ndarray, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Best language and its score for each text; ``table`` gives each code its row in the weights."""
    size = len(model.grams)
    present = np.zeros((len(texts), size + 1), bool)
    for row, text in enumerate(texts):
        present[row, table[byte_grams(text)]] = True
    known = present[:, :size].astype(np.float32)
    margins = (known @ model.weights) / np.sqrt(np.maximum(known.sum(axis=1, keepdims=True), 1)) + model.intercept
    best = margins.argmax(axis=1)
    return [model.languages[i] for i in best], np.clip((margins[np.arange(len(texts)), best] + 1) / 2, 0, 1)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang`` (``und`` for a text that is null or has no letter) and ``score`` (0 to 1; 0 for ``und``)."""
    shared = prepared(docs).sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = np.full(1 << 24, len(model.grams), np.min_scalar_type(len(model.grams)))
        table[model.grams] = np.arange(len(model.grams))
        for batch in batches:
            langs = np.full(len(batch), UNKNOWN, object)
            scores = np.zeros(len(batch))
            lettered = np.flatnonzero([bool(t) and any(map(str.isalpha, t)) for t in batch]) if model.languages else []
            for i in range(0, len(lettered), _BATCH):
                rows = lettered[i:i + _BATCH]
                langs[rows], scores[rows] = score_texts(model, table, [batch.iloc[r] for r in rows])
            yield pd.DataFrame({"lang": langs, "score": scores})

    return language.asNondeterministic()(F.col(text))  # evaluated once, never copied into filters
