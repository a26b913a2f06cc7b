"""Token ids of many long texts, and how many of them are held at once."""

from __future__ import annotations

import pyarrow as pa
import tiktoken

from skyfold.llm import packing


def test_a_large_batch_is_passed_on_in_parts():
    encoding = tiktoken.Encoding("bytes", pat_str=packing.SPLIT, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([1, None, 3, 4], pa.int64()), "text": ["a b " * 300_000, None, "c d " * 300_000, "e"]})
    parts = list(packing._cut(iter([batch]), encoding, 2048, 1, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]))
    assert len(parts) > 1
    rows = pa.Table.from_batches(parts).to_pylist()
    assert sum(r["length"] for r in rows) == 2 * 1_200_001 + 2 + 1
    assert all(len(r["ids"]) == r["length"] <= 2048 for r in rows)
    assert [r["ids"] for r in rows if r["doc_id"] in (None, 4)] == [[1], [101, 1]]
