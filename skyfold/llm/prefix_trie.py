"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns; the conversations that start
with it are its members.  Conversations are dealt over shards by ranges of
their ids.  A shard keeps, for each position and turn, a bitmap of the
conversations that have that turn there.  Going depth first, the members of a
node intersected with the bitmaps of the next position give its children, and
counting bits gives their sizes.  Shards then add up node by node.

A node that several shards hold must count once in sums over subtrees.  Each
node therefore belongs to its smallest member.  That conversation's own nodes
are the end of its path, so one depth for each conversation says which they
are; a first pass finds it, a second one adds up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import prepared, stored

#: Conversations of a shard, and its turns unless one conversation has more.
SHARD = 4096
SHARD_TURNS = 1 << 18

ROOT = bytes(16)
_ROWS = "conv_id long, turn long, digest binary, chars long, own_from long, leaf boolean"
_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_ended", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("shard", pa.int64())])
_NODE_COLUMNS = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_ended long, n_leaves long, saved long, "
                 "ends string, shard long")


@dataclass
class Conversation:
    """Digests and lengths of its turns, the depth from which nodes are its own, and whether its end is a leaf of its own."""
    conv_id: int
    turns: list[bytes] = field(default_factory=list)
    chars: list[int] = field(default_factory=list)
    own_from: int | None = None
    leaf: bool = False


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """Conversations from rows sorted by ``conv_id`` and turn.  A row without a digest is no turn."""
    current = None
    for batch in batches:
        for conv_id, digest, chars, own_from, leaf in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars", "own_from", "leaf")), strict=True):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    yield current
                current = Conversation(conv_id)
            if digest is not None:
                current.turns.append(digest)
                current.chars.append(chars)
            elif own_from is not None:
                current.own_from, current.leaf = own_from, leaf
    if current is not None:
        yield current


def _bits(bitmap: int) -> Iterator[int]:
    """Places of the bits that are set, lowest first."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(shard: list[Conversation]) -> pa.RecordBatch:
    """The nodes that the conversations of a shard pass through, with what the shard adds to each."""
    index: dict[tuple[int, bytes], int] = defaultdict(int)
    ended, own_from = defaultdict(int), defaultdict(int)
    leaves = 0
    for place, conversation in enumerate(shard):
        bit = 1 << place
        for position, digest in enumerate(conversation.turns):
            index[position, digest] |= bit
        ended[len(conversation.turns)] |= bit
        if conversation.own_from is not None:
            own_from[conversation.own_from] |= bit
        leaves |= bit * conversation.leaf

    rows, saved, above = [], [], []
    everyone = (1 << len(shard)) - 1
    stack = [(ROOT, None, 0, 0, everyone, everyone)]
    while stack:
        node, parent, up, depth, members, shared = stack.pop()
        first = shard[(members & -members).bit_length() - 1]
        shared &= ~own_from.get(depth, 0)  # members to which the node doesn't belong
        done = members & ended.get(depth, 0)
        rows.append((node, parent, depth, first.conv_id, members.bit_count(), done.bit_count(), (members & leaves).bit_count(),
                     ",".join(str(shard[place].conv_id) for place in _bits(done)) if done else None))
        saved.append(shared.bit_count() * first.chars[depth - 1] if depth else 0)
        above.append(up)
        here, left = len(rows) - 1, members ^ done
        while left:
            digest = shard[(left & -left).bit_length() - 1].turns[depth]
            child = left & index[depth, digest]
            left ^= child
            stack.append((hashlib.blake2b(node + digest, digest_size=16).digest(), node, here, depth + 1, child, shared & child))
    for place in range(len(rows) - 1, 0, -1):
        saved[above[place]] += saved[place]
    columns = list(zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip([*columns[:7], saved, columns[7], [shard[0].conv_id] * len(rows)], _NODES.types, strict=True)],
        schema=_NODES)


def _shards(rows: DataFrame) -> DataFrame:
    """What every shard adds to each of its nodes.  Ids of different shards don't interleave."""
    def in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, turns = [], 0
        for conversation in _conversations(batches):
            if shard and (len(shard) >= SHARD or turns + len(conversation.turns) > SHARD_TURNS):
                yield shard_nodes(shard)
                shard, turns = [], 0
            shard.append(conversation)
            turns += len(conversation.turns)
        if shard:
            yield shard_nodes(shard)

    placed = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return placed.mapInArrow(in_shards, _NODE_COLUMNS)


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ended conversations, read piece by piece from rows sorted by node and shard."""
    current, digest = None, None
    for batch in batches:
        nodes, sums = [], []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if node == current:
                digest.update(b"," + ends.encode())
                continue
            if current is not None:
                nodes.append(current)
                sums.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(sums, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` holds ``conv_id, turn, role, text``.  Turns go by ``turn``,
    missing numbers first; turns of one number by a digest, so always in the same
    order.  A null role or text is empty.  Rows without a ``conv_id`` are
    left out.  ``conversations`` (``conv_id``) adds those that may have no turns.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children below it or itself), ``saved_tokens`` (characters that need not
    be stored again, summed over the subtree) and ``ends_sha256`` (digest of
    the members that end here, in order of their ids).  Without
    conversations there are no nodes.
    """
    prepared(turns)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    none = {"own_from": F.lit(None).cast("long"), "leaf": F.lit(None).cast("boolean")}
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"), digest.alias("digest"),
                        F.length(text).cast("long").alias("chars"), *[c.alias(name) for name, c in none.items()])

    def marks(of: DataFrame) -> DataFrame:
        """Rows that tell of a conversation but are no turns."""
        return of.selectExpr("conv_id", "null as turn", "null as digest", "null as chars", "own_from", "leaf")

    if conversations is not None:
        rows = rows.union(marks(conversations.select(F.col("conv_id").cast("long"), *[c.alias(name) for name, c in none.items()])))
    rows = stored(rows.where("conv_id is not null"), "turn-digests")

    nodes = stored(_shards(rows).groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        (F.sum("n_convs") == F.sum("n_ended")).alias("leaf")), "trie-nodes")
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.max("leaf").alias("leaf"))
    parts = stored(_shards(rows.union(marks(owners))), "trie-parts")

    totals = parts.groupBy("node").agg(F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    ends = (parts.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
            .mapInArrow(_digest_lists, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, "node").join(children, "node", "left").join(ends, "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
