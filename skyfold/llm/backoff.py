"""Score texts with a Katz backoff model of word pairs.

A text is its words (letters A to Z in any case) and an end, which also
stands before its first word.  A pair seen in training has its Good-Turing
discounted share of its first word's count.  The probability that discounting
frees goes to all other words in proportion to their own discounted share,
normalised exactly; the rest of that goes to unknown words, which count as one.

Counts are kept in tables that are partitioned by hash.  Millions of counts
travel as one compressed array: texts are stored in chunks of hashed words,
each chunk asks for the counts of its different words and pairs, and the
table's parts answer in the same order.  Every count covers all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import find_words, mix, slices, text_bytes

END = np.uint64(0x5851F42D4C957F2D)
CHUNK_BYTES = 12 << 20
#: Counts up to this one are discounted by Good-Turing's estimate; larger ones lose as much as this one does.
RELIABLE = 5


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed bytes; sorted 64-bit values are stored as differences."""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def spread(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`squeeze` took."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8).reshape(width, size)
    values = np.ascontiguousarray(planes.T).reshape(-1).view(kind)
    return np.cumsum(values, dtype=np.uint64) if kind is np.uint64 else values


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as chunks: the different words, and each token as its place among them."""
    held: list[tuple] = []
    number = TaskContext.get().partitionId() << 32

    def chunk() -> pa.RecordBatch:
        tokens, sizes, ids, learn = (np.concatenate(x) for x in zip(*held, strict=True))
        words, places = np.unique(tokens, return_inverse=True)
        row = {"chunk": number, "ids": ids.tolist(), "learn": learn.tolist(), "sizes": sizes.tolist(),
               "words": squeeze(words), "places": squeeze(places.astype(np.uint32)), "tokens": len(tokens)}
        return pa.RecordBatch.from_pylist([row], schema=_CHUNK)

    size = 0
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        words = find_words(data, offsets)
        count = np.diff(words.bounds) + 1
        tokens = np.full(count.sum(), END, np.uint64)
        tokens[np.arange(len(words.hashes)) + words.text] = words.hashes
        held.append((tokens, count, np.array(batch.column("doc_id").to_pylist(), object), batch.column("learn").to_numpy(zero_copy_only=False)))
        size += len(data)
        if size >= CHUNK_BYTES:
            yield chunk()
            held, size, number = [], 0, number + 1
    if held:
        yield chunk()


_CHUNK = pa.schema([("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("learn", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int32())),
                    ("words", pa.binary()), ("places", pa.binary()), ("tokens", pa.int64())])
_CHUNK_DDL = "chunk long, ids array<long>, learn array<boolean>, sizes array<int>, words binary, places binary, tokens long"


@dataclass
class Chunk:
    """The tokens of a stored chunk: their words, the different pairs, and which belong to training texts."""
    words: np.ndarray
    place: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    learn: np.ndarray


def _open(row) -> Chunk:
    words, place = spread(row.words, np.uint64), spread(row.places, np.uint32).astype(np.int64)
    before = np.concatenate([np.searchsorted(words, END)[None], place[:-1]])
    pairs, pair = np.unique(mix(words[before] * np.uint64(0x9E3779B97F4A7C15) + words[place]), return_inverse=True)
    text = np.repeat(np.arange(len(row.sizes)), row.sizes)
    return Chunk(words, place, before, pairs, pair, text, np.asarray(row.learn, bool)[text])


def parts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2 ** bits`` parts begins in sorted hashes."""
    limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])


def _asks(bits: int):
    """Each chunk's words and pairs with their training counts, cut by part of the table."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                c = _open(row)
                for kind, keys, at in (("word", c.words, c.place), ("pair", c.pairs, c.pair)):
                    counts = np.bincount(at[c.learn], minlength=len(keys)).astype(np.uint32)
                    limits = parts(keys, bits)
                    yield pd.DataFrame([(kind, n, row.chunk, squeeze(keys[a:b]), squeeze(counts[a:b]))
                                        for n, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True))],
                                       columns=["kind", "part", "chunk", "keys", "counts"])
    return run


def _answer(batch: pd.DataFrame) -> pd.DataFrame:
    """Total counts for each chunk's keys.  The lowest bit marks the one chunk that adds a key up for its context.

    The row of chunk -1 has the sum of counts, the keys that occur, and how many occur once, twice and so on.
    """
    batch = batch.sort_values("chunk")
    keys = [spread(k, np.uint64) for k in batch["keys"]]
    counts = np.concatenate([spread(c, np.uint32) for c in batch.counts]).astype(np.int64)
    _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(first)).astype(np.int64)
    answer = total[at] * 2
    answer[first] += 1
    ends = np.cumsum([len(k) for k in keys])[:-1]
    often = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2]
    rows = [(batch.kind.iloc[0], batch.part.iloc[0], c, squeeze(a.astype(np.uint32)), None) for c, a in zip(batch.chunk, np.split(answer, ends), strict=True)]
    rows.append((batch.kind.iloc[0], batch.part.iloc[0], -1, None, [int(total.sum()), int((total > 0).sum()), *often.tolist()]))
    return pd.DataFrame(rows, columns=["kind", "part", "chunk", "answer", "totals"])


def discounts(often: list[int]) -> np.ndarray:
    """Good-Turing's share of a count that is kept, for counts 0 to RELIABLE, from how many keys occur once, twice and so on.

    Where the estimate isn't between 0 and 1, as in small corpora, a count loses a half.
    """
    kept = np.zeros(RELIABLE + 1)
    rest = (RELIABLE + 1) * often[RELIABLE] / often[0] if often[0] else 1.0
    for r in range(1, RELIABLE + 1):
        ratio = (r + 1) * often[r] / (r * often[r - 1]) if often[r - 1] else 0.0
        share = (ratio - rest) / (1 - rest) if rest < 1 else 0.0
        kept[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return kept


def discounted(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    small = kept[np.minimum(counts, RELIABLE)] * counts
    return np.where(counts <= RELIABLE, small, counts - RELIABLE * (1 - kept[RELIABLE]))


def _scores(totals: dict[str, list[int]], lost: float, bits: int):
    """Scores of each text but for backoff weights, and what those are made from."""
    n, v = totals["word"][:2]
    word_kept, pair_kept = discounts(totals["word"][2:]), discounts(totals["pair"][2:])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                c = _open(row)
                answers = {kind: np.concatenate([spread(a["answer"], np.uint32) for a in sorted((a for a in row.answers if a["kind"] == kind), key=lambda a: a["part"])])
                           for kind in ("word", "pair")}
                count, seen = (answers[k].astype(np.int64) >> 1 for k in ("word", "pair"))
                own = np.where(count > 0, discounted(count, word_kept) / max(n, 1), lost)
                follows = discounted(seen, pair_kept)
                # What each context's different followers take, added up once for each pair.
                one = np.zeros(len(c.pairs), np.int64)
                one[c.pair] = np.arange(len(c.pair))
                mine = one[((answers["pair"] & 1) == 1) & (seen > 0)]
                context, size = c.before[mine], len(c.words)
                taken = np.bincount(context, follows[c.pair[mine]], size)
                shares = np.bincount(context, own[c.place[mine]], size)
                known = seen[c.pair] > 0
                score = np.log10(np.where(known, follows[c.pair] / np.maximum(count[c.before], 1), own[c.place]))
                texts = len(row.sizes)
                total = lambda values: np.bincount(c.text, values, texts)
                yield pd.DataFrame({"part": -1, "chunk": row.chunk, "rows": [np.arange(texts)], "ids": [row.ids],
                                    "numbers": [np.concatenate([total(np.ones(len(c.text))), total(count[c.place] > 0),
                                                                total(np.log10((count[c.place] + 1) / (n + v + 1))), total(score)])]})
                # Texts that need a context's weight; a context never seen leaves the word's own share.
                asks = np.flatnonzero(~known & (count[c.before] > 0))
                used = np.unique(context)
                limits, wanted = parts(c.words, bits), c.before[asks]
                order = np.argsort(wanted, kind="stable")
                asks, wanted = asks[order], wanted[order]
                for part, (a, b) in enumerate(zip(limits[:-1], limits[1:], strict=True)):
                    at = used[np.searchsorted(used, a):np.searchsorted(used, b)]
                    x, y = np.searchsorted(wanted, [a, b])
                    if len(at) or x < y:
                        yield pd.DataFrame({"part": part, "chunk": row.chunk, "rows": [c.text[asks[x:y]]], "asked": squeeze(c.words[wanted[x:y]]),
                                            "keys": squeeze(c.words[at]), "counts": squeeze(count[at].astype(np.uint32)),
                                            "numbers": [np.concatenate([taken[at], shares[at]])]})

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in run(batches):
            yield frame.assign(**{c: None for c in ("ids", "asked", "keys", "counts") if c not in frame})

    return complete


_SCORES = "part long, chunk long, rows array<long>, ids array<long>, asked binary, keys binary, counts binary, numbers array<double>"


def _weights(batch: pd.DataFrame) -> pd.DataFrame:
    """Log weights that the texts of each chunk get from one part of the contexts: a row for each chunk."""
    keys, at = np.unique(np.concatenate([spread(k, np.uint64) for k in batch["keys"]]), return_inverse=True)
    count = np.zeros(len(keys))
    count[at] = np.concatenate([spread(c, np.uint32) for c in batch.counts])
    taken, shares = (np.bincount(at, np.concatenate([np.split(np.asarray(x), 2)[i] for x in batch.numbers]), len(keys)) for i in (0, 1))
    weight = np.log10(np.maximum(1 - taken / np.maximum(count, 1), 1e-300)) - np.log10(np.maximum(1 - shares, 1e-300))
    out = []
    for row in batch.itertuples():
        rows = np.asarray(row.rows, np.int64)
        if len(rows):
            sums = np.bincount(rows, weight[np.searchsorted(keys, spread(row.asked, np.uint64))])
            used = np.unique(rows)
            out.append((row.part, row.chunk, used, sums[used]))
    return pd.DataFrame(out, columns=["part", "chunk", "rows", "weights"])


def _added(batch: pd.DataFrame) -> pd.DataFrame:
    """The sum of all parts' weights for each text of a chunk, up to the last text that has any."""
    batch = batch.sort_values("part")
    sums = np.bincount(np.concatenate(batch["rows"].to_list()), np.concatenate(batch["weights"].to_list()))
    return pd.DataFrame({"chunk": batch["chunk"].iloc[:1], "weights": [sums]})


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, learnt from the rows where ``learn`` is true.

    Returns for each row of ``docs`` (``doc_id, text, learn``): ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (single words with one added to each
    count) and ``score``.  A null text is empty: only its end is scored.
    """
    prepared(docs)
    chunks = stored(docs.select(F.col("doc_id").cast("long"), "text", "learn").mapInArrow(_chunks, _CHUNK_DDL), "word-chunks")
    tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    bits = max(0, int(np.ceil(np.log2(max(1, tokens / 2_000_000)))))
    answers = stored(chunks.mapInPandas(_asks(bits), "kind string, part long, chunk long, keys binary, counts binary")
                     .groupBy("kind", "part").applyInPandas(_answer, "kind string, part long, chunk long, answer binary, totals array<long>"), "word-counts")
    totals = {"word": [0] * (RELIABLE + 3), "pair": [0] * (RELIABLE + 3)}
    for row in answers.where("chunk = -1").groupBy("kind").agg(*[F.sum(F.col("totals")[i]) for i in range(RELIABLE + 3)]).collect():
        totals[row[0]] = list(row[1:])
    n, v, *often = totals["word"]
    kept = discounts(often)
    # Each word loses what its count loses; all of it is the unknown words' share.
    small = sum(r * often[r - 1] * (1 - kept[r]) for r in range(1, RELIABLE + 1))
    lost = (small + (v - sum(often[:RELIABLE])) * RELIABLE * (1 - kept[RELIABLE])) / n if n else 1.0
    told = answers.where("chunk >= 0").groupBy("chunk").agg(F.collect_list(F.struct("kind", "part", "answer")).alias("answers"))
    found = stored(chunks.join(told, "chunk").mapInPandas(_scores(totals, lost, bits), _SCORES), "pair-scores")
    weights = (found.where("part >= 0").groupBy("part").applyInPandas(_weights, "part long, chunk long, rows array<long>, weights array<double>")
               .groupBy("chunk").applyInPandas(_added, "chunk long, weights array<double>"))
    size = F.size("rows")
    part = lambda i: F.col("numbers")[F.col("row") + i * size]
    texts = (found.where("part = -1").select("chunk", "rows", "numbers", "ids").join(weights, "chunk", "left")
             .select("rows", "numbers", "weights", F.posexplode("ids").alias("row", "doc_id")))
    return texts.select("doc_id", part(0).cast("long").alias("n_tokens"), part(1).cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
                        part(2).alias("base_score"), (part(3) + F.coalesce(F.get("weights", F.col("row")), F.lit(0.0))).alias("score"))
