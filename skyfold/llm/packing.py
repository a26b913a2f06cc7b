"""Pack token sequences of documents into training sequences of one length.

Documents are cut into pieces of at most the sequence length.  Only the
histogram of piece lengths decides how pieces go together: lengths are placed
longest first, each time into the sequences that are filled least so far and
still have room (shortest pack first).  Sequences filled alike are kept as one
run of sequence numbers, so the plan has a few thousand rows however many
documents there are, and pieces find their place by their rank within their
length.
"""

from __future__ import annotations

import heapq
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored
from skyfold.llm.words import slices

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """Ids by token bytes of a byte-level BPE vocabulary in the ``tokenizers`` format, without its added tokens.

    Such files write bytes that are not printable as characters from 256 on.
    """
    spec = json.loads(tokenizer_json)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    return {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Ids of the tokens that a text may hold as they are written, such as an end mark; they are never split."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json).get("added_tokens", [])}


def _cut(batches: Iterator[pa.RecordBatch], encoding, length: int, end_id: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Pieces of encoded texts; a large batch of texts is passed on in parts, so its ids are never held all at once."""
    for batch in slices(batches, "text"):
        rows, pieces = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
            for start in range(0, len(ids), length):
                piece = ids[start:start + length]
                rows.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
                pieces.append(piece)
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
        if "ids" in names:
            ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.concatenate(pieces).astype("<i4")))
        yield pa.RecordBatch.from_arrays(columns, names)


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Encode ``text`` and cut each document's ids (with ``end_id`` behind them) into pieces of ``length`` at most.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked
    for, the ids.  A null text is an empty one: its only id is ``end_id``.
    """
    shared = prepared(docs).sparkSession.sparkContext.broadcast((byte_ranks(tokenizer_json), added_tokens(tokenizer_json)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks, added = shared.value
        encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        yield from _cut(batches, encoding, length, end_id, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def plan_sequences(histogram: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``histogram[n]`` pieces of each length ``n``.

    Returns rows ``(length, first_rank, last_rank, first_sequence, offset)``:
    the pieces of that length with these ranks lie at ``offset`` in
    consecutive sequences.
    """
    places = []
    alike: list[tuple[int, int, int]] = []  # filled so far, first sequence, how many
    sequences = 0
    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]
        while left:
            if alike and alike[0][0] + size <= length:
                filled, first, count = heapq.heappop(alike)
            else:
                filled, first, count = 0, sequences, left
                sequences += left
            placed = min(left, count)
            places.append((size, rank, rank + placed - 1, first, filled))
            if placed < count:
                heapq.heappush(alike, (filled, first + placed, count - placed))
            if filled + size < length:
                heapq.heappush(alike, (filled + size, first, placed))
            rank, left = rank + placed, left - placed
    return places


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, each in one sequence of ``length`` at most, without gaps.

    ``pieces`` has ``doc_id, start, length, ids_crc32`` and is read twice, so
    it should be a written table.  Equal rows are different pieces.
    """
    spark = prepared(pieces).sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(plan_sequences(histogram, length) or [(0, 0, 0, 0, 0)],
                                   "length long, first_rank long, last_rank long, first_sequence long, offset long")
    # A length that very many pieces have is ranked in parts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(parts)))
    before = (dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n"))
              .drop("n"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = (dealt.withColumn("row", F.row_number().over(order)).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("row") - 1))
    # The plan's size depends on the sequence length alone, so it fits every task.
    return (ranked.join(F.broadcast(places), "length")
            .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack the texts of ``docs``; a row for each piece (see :func:`token_pieces` and :func:`pack`)."""
    pieces = stored(token_pieces(docs, tokenizer_json, length, end_id, with_ids), "token-pieces")
    return pack(pieces, length)
