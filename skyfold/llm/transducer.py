"""SentencePiece encoding as a shortest path through a weighted transducer.

The model file is compiled into three parts that are composed with each
input: the normaliser (spaces written as a visible mark, one put in front),
the pieces as arcs from text to ids, and byte arcs for characters that no
piece covers.  The cheapest path in the tropical semiring is the encoding.

In a unigram model an arc costs its piece's negative score.  In a BPE model
cost lies between neighbouring arcs instead: nothing if merging the text of
both gives just these two, and infinity otherwise.  A row of pieces is what
merging the whole text gives exactly if every two neighbours are, so the only
path of finite cost is the BPE encoding.

No piece reaches across certain places, such as the start of a word.  Texts
are cut there, and the path of each distinct part is found once and kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared

SPACE = "▁"
#: Parts and pairs kept in a worker's memory; when full, they are forgotten and found again.
KEPT = 500_000
#: Characters that tell how long the pieces are that begin with them.
START = 4


@dataclass
class Transducer:
    """A compiled model; ``ids`` and ``scores`` are by piece, ``bytes`` the ids of the 256 byte pieces.

    ``reach`` has the length of the longest piece by its first START characters.
    """
    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    unknown: int
    merges: bool
    prefix: bool
    trims: bool
    parts: re.Pattern = field(default=re.compile(r"(?s).+"))
    longest: int = 1
    reach: dict[str, int] = field(default_factory=dict)
    texts: list[bytes] = field(default_factory=list)
    found: dict[str, tuple[int, ...]] = field(default_factory=dict)
    fitting: dict[tuple[str, str], bool] = field(default_factory=dict)

    def normalise(self, text: str) -> str:
        """The text as the pieces write it."""
        if self.trims:
            text = re.sub(" +", " ", text.strip(" "))
        return (" " * bool(self.prefix and text) + text).replace(" ", SPACE)

    def merged(self, text: str) -> list[str]:
        """A short text after all merges: the best scored first, the leftmost of equals."""
        score = self.scores.get
        parts = list(text)
        gains = [score(a + b, -np.inf) for a, b in pairwise(parts)]
        while gains and (best := max(gains)) > -np.inf:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at < len(gains):
                gains[at] = score(parts[at] + parts[at + 1], -np.inf)
            if at:
                gains[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when their text is merged."""
        pair = (left, right)
        if pair not in self.fitting:
            if len(self.fitting) >= KEPT:
                self.fitting.clear()
            self.fitting[pair] = self.merged(left + right) == [left, right]
        return self.fitting[pair]

    def path(self, text: str) -> list[str]:
        """Texts of the arcs on the cheapest path through one part."""
        return self.only_path(text) if self.merges else self.best_path(text)

    def only_path(self, text: str) -> list[str]:
        """The one path of finite cost, by depth-first search with the longest arcs first.

        Merging the text up to some place has one result, so one path at most
        leads there, and a place that has proved a dead end is never tried again.
        """
        out, at, before, dead = [], 0, "", set()
        scores, known, reach = self.scores, self.fitting, self.reach
        while at < len(text):
            for end in range(min(at + reach.get(text[at:at + START], START - 1), len(text)), at, -1):
                arc = text[at:end]
                if (arc in scores or end == at + 1) and end not in dead:
                    fits = not before or known.get((before, arc))
                    if fits or fits is None and self.fits(before, arc):
                        out.append(arc)
                        before, at = arc, end
                        break
            else:
                dead.add(at)
                at -= len(out.pop())
                before = out[-1] if out else ""
        return out

    def best_path(self, text: str) -> list[str]:
        """The path whose pieces have the largest sum of scores."""
        # At each place: the cost so far and the arc that ends there.
        ends: list[tuple[float, str]] = [(0.0, "")] + [(np.inf, "")] * len(text)
        least = self.least
        for at in range(len(text)):
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                arc = text[at:end]
                if arc in self.scores or end == at + 1:
                    cost = ends[at][0] - self.scores.get(arc, least)
                    if cost < ends[end][0]:
                        ends[end] = cost, arc
        out, at = [], len(text)
        while at:
            out.append(ends[at][1])
            at -= len(out[-1])
        return out[::-1]

    @property
    def least(self) -> float:
        """Score of a character that no piece covers, as unigram models set it."""
        return min(self.scores.values()) - 10

    def arc_ids(self, arc: str) -> list[int]:
        if arc in self.ids:
            return [self.ids[arc]]
        return [self.bytes[b] for b in arc.encode()] if self.bytes else [self.unknown]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        found = self.found
        for part in self.parts.findall(self.normalise(text)):
            ids = found.get(part)
            if ids is None:
                if len(found) >= KEPT:
                    found.clear()
                ids = tuple([i for arc in self.path(part) for i in self.arc_ids(arc)])
                if len(part) <= 64:
                    found[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join([self.texts[i] for i in ids]).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if self.prefix and text.startswith(" ") else text


def compile_model(path: str) -> Transducer:
    """Compile a SentencePiece model file of type BPE or unigram whose normaliser leaves characters as they are."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kind, rules = proto.ModelProto.SentencePiece, model.normalizer_spec
    if rules.precompiled_charsmap or not rules.escape_whitespaces:
        raise ValueError("only models whose normaliser keeps all characters are supported")
    if model.trainer_spec.model_type not in (proto.TrainerSpec.BPE, proto.TrainerSpec.UNIGRAM) or any(p.type == kind.USER_DEFINED for p in model.pieces):
        raise ValueError("only BPE and unigram models without user-defined pieces are supported")
    normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
    codes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kind.BYTE}
    texts = [bytes([int(p.piece[1:-1], 16)]) if p.type == kind.BYTE else p.piece.encode() if p.type == kind.NORMAL else b"" for p in model.pieces]
    out = Transducer(normal, {p: model.pieces[i].score for p, i in normal.items()}, [codes[b] for b in range(256)] if codes else [],
                     next(i for i, p in enumerate(model.pieces) if p.type == kind.UNKNOWN),
                     model.trainer_spec.model_type == proto.TrainerSpec.BPE, rules.add_dummy_prefix, rules.remove_extra_whitespaces,
                     longest=max(map(len, normal)), texts=texts)
    for piece in sorted(normal, key=len):
        if len(piece) >= START:
            out.reach[piece[:START]] = len(piece)
    long = [p for p in normal if len(p) > 1]
    if not any(SPACE in p.lstrip(SPACE) for p in long):
        # Words begin at a space mark, and characters that occur in no longer piece stand alone.
        inner = "".join(map(re.escape, sorted({c for p in long for c in p} - {SPACE})))
        out.parts = re.compile(f"(?s){SPACE}*[{inner}]+|{SPACE}+|.")
    return out


def encode_documents(docs: DataFrame, model: Transducer) -> DataFrame:
    """``doc_id, ids, restored``: the ids of each text and whether they decode to the text again; null counts as empty."""
    shared = prepared(docs).sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = [model.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                restored = pa.array([model.decode(x) == t for x, t in zip(ids, texts, strict=True)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, flat), restored], ["doc_id", "ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, restored boolean")
