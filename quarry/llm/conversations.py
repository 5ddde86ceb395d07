"""The prefix trie of a set of conversations: which beginnings they share, and what sharing saves.

A node is a sequence of first turns. Its key is a polynomial hash of the turns,
so that keys can be built in pieces when one conversation fills several tasks.
Totals of subtrees are passed upwards in time-forward order: nodes are sorted by
depth, deepest first, and each sends its totals to its parent through a priority
queue that spills to disk. That happens first within shards, which are whole
subtrees of bounded size, and then among the few nodes above them.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

SUBTREE = 1 << 16        # conversations below the top of a shard, at most
QUEUE_ROOM = 1 << 18     # messages of a queue held in memory
JOINED_IDS = 1 << 16     # ids written as one piece of text
PRIME = (1 << 127) - 1
# Any fixed number serves; two different sequences of turns share a key with a chance below 2**-100.
BASE = int.from_bytes(hashlib.sha256(b"conversation turns").digest()[:15], "big")
ROOT = bytes(24)         # depth 0, no turns
WALKED = "part int, opens boolean, conv_id long, node binary, parent binary, size long"


def node_name(depth: int, key: int) -> bytes:
    """Depth and key in bytes that sort by depth."""
    return depth.to_bytes(8, "big") + key.to_bytes(16, "big")


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the node of every turn of a sorted partition; ``opens`` marks its first conversation."""
    part, opens, conv, depth, key = TaskContext.get().partitionId(), True, None, 0, 0
    for batch in batches:
        out: list[tuple] = []
        for own, digest, size in zip(*(batch[c].to_pylist() for c in ("conv_id", "digest", "size"))):
            if own != conv:
                opens, conv, depth, key = conv is None, own, 0, 0
            parent = node_name(depth, key)
            depth, key = depth + 1, (key * BASE + int(digest, 16) + 1) % PRIME
            out.append((part, opens, own, node_name(depth, key), parent, size))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))], names=[c.split()[0] for c in WALKED.split(", ")])


def turn_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``node``, ``parent`` and ``size`` of every turn, however many a conversation has."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    slim = materialize(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 31).alias("digest"),
        F.length(text).cast("long").alias("size")), "turns")
    order = ["conv_id", "turn", "digest"]
    walked = materialize(slim.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("conv_id", "digest", "size").mapInArrow(walk, WALKED), "walked-turns")
    # The ends of every partition: two rows each.
    ends = walked.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "node")).alias("last"),
        F.bool_and("opens").alias("single")).orderBy("part").collect()
    carried: dict[int, tuple[int, int]] = {}
    conv, depth, key = None, 0, 0
    for end in ends:
        goes_on = end["first"] == conv
        if goes_on:
            carried[end["part"]] = depth, key
        name = end["last"]["node"]
        more, last = int.from_bytes(name[:8], "big"), int.from_bytes(name[8:], "big")
        if goes_on and end["single"]:
            depth, key = depth + more, (key * pow(BASE, more, PRIME) + last) % PRIME
        else:
            conv, depth, key = end["last"]["conv_id"], more, last
    kept = ["conv_id", "node", "parent", "size"]
    if not carried:
        return walked.select(kept)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the turns of earlier partitions before those of a conversation that goes on."""
        def moved(part: int, name: bytes) -> bytes:
            before, above = carried[part]
            at = int.from_bytes(name[:8], "big")
            return node_name(before + at, (above * pow(BASE, at, PRIME) + int.from_bytes(name[8:], "big")) % PRIME)

        for batch in batches:
            parts = batch["part"].to_pylist()
            names = [pa.array([moved(p, n) for p, n in zip(parts, batch[c].to_pylist())], pa.binary())
                     for c in ("node", "parent")]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *names, batch["size"]], names=kept)

    late = F.col("opens") & F.col("part").isin(list(carried))
    moved = walked.where(late).mapInArrow(go_on, "conv_id long, node binary, parent binary, size long")
    return materialize(walked.where(~late).select(kept).union(moved), "turn-nodes")


class SpillingQueue:
    """Items, smallest first; what exceeds the room in memory waits in sorted temporary files."""

    def __init__(self, room: int = QUEUE_ROOM):
        self.room, self.items, self.runs = room, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.room:
            file = tempfile.TemporaryFile()  # the task's own; gone when it ends
            for one in sorted(self.items):
                pickle.dump(one, file)
            file.seek(0)
            self.items = []
            self._queue(file)

    def _queue(self, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), id(file), file))
        except EOFError:
            file.close()

    def take(self, upto: int) -> Iterator[tuple]:
        """Remove the items whose first field is at most ``upto``."""
        while self.items and self.items[0][0] <= upto:
            yield heapq.heappop(self.items)
        while self.runs and self.runs[0][0][0] <= upto:
            item, _, file = heapq.heappop(self.runs)
            self._queue(file)
            yield item


def pass_upwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every subtree, for nodes that come deepest first.

    ``children``, ``leaves`` and ``saved`` hold what came from other shards. The
    ``top`` of a shard sends nothing on.
    """
    queue = SpillingQueue()
    for batch in batches:
        totals: list[tuple] = []
        for node, parent, top, n, size, *sums in zip(*(batch[c].to_pylist() for c in (
                "node", "parent", "top", "n_convs", "size", "children", "leaves", "saved"))):
            for _, *more in queue.take(-int.from_bytes(node, "big")):
                sums = [a + b for a, b in zip(sums, more)]
            children, leaves, saved = sums[0], sums[1] or 1, sums[2] + (n - 1) * size
            totals.append((children, leaves, saved))
            if node != top:
                queue.push((-int.from_bytes(parent, "big"), 1, leaves, saved))
        if totals:
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["parent"], batch["top"], *(pa.array(c, pa.int64()) for c in zip(*totals))],
                names=["node", "parent", "top", "n_children", "n_leaves", "saved_tokens"])


TOTALS = "node binary, parent binary, top binary, n_children long, n_leaves long, saved_tokens long"


def subtree_totals(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """``node``, ``n_children``, ``n_leaves`` and ``saved_tokens`` of all nodes, the root among them."""
    high = materialize(nodes.where((F.col("n_convs") > SUBTREE) | (F.col("node") == F.lit(ROOT))), "upper-nodes")
    low = nodes.join(high.select("node"), "node", "left_anti")
    tops = materialize(low.join(high.select(F.col("node").alias("parent")), "parent", "left_semi")
                       .select("node", F.col("node").alias("top")), "shard-roots")
    # All members of a node below a shard's top pass that top, its smallest one too.
    of = turns.join(tops, "node").select("conv_id", "top")
    none = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
    dealt = materialize(low.join(of, "conv_id").select("node", "parent", "top", "n_convs", "size", *none), "sharded-nodes")
    below = materialize(dealt.repartition("top").sortWithinPartitions(F.desc("node"))
                        .mapInArrow(pass_upwards, TOTALS), "shard-totals")
    sums = (below.where("node = top").groupBy(F.col("parent").alias("node"))
            .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")))
    # One node here stands for more than SUBTREE conversations that take this turn.
    upper = high.join(sums, "node", "left").select(
        "node", "parent", F.lit(ROOT).alias("top"), "n_convs", "size",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")])
    above = upper.repartition(1).sortWithinPartitions(F.desc("node")).mapInArrow(pass_upwards, TOTALS)
    return below.unionByName(above).drop("parent", "top")


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256`` over the ascending ids of the conversations that end there.

    Ids are joined to long pieces of text by many tasks; only those pieces
    come together, one after another, for the digest of a node.
    """
    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(node, ids):
            return pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "ids": [",".join(map(str, ids))]},
                                              schema=pa.schema([("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())]))

        at, ids, ready = None, [], []
        for batch in batches:
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (node != at or len(ids) == JOINED_IDS):
                    ready.append(piece(at, ids))
                    ids = []
                at = node
                ids.append(conv)
            if ready:
                yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
                ready = []
        if ids:
            yield piece(at, ids)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        names = ["node", "ends_sha256"]
        for batch in batches:
            done: list[tuple] = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node == at:
                    state.update(b",")
                else:
                    if at is not None:
                        done.append((at, state.hexdigest()))
                    at, state = node, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.binary(), pa.string()))], names=names)
        if at is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.binary()), pa.array([state.hexdigest()])], names=names)

    pieces = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .select("node", "conv_id").mapInArrow(join_ids, "node binary, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns: the nodes of the trie.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's
    turns are taken by ``turn``, null first, equal ones in a fixed order.
    ``conversations`` may name further ones by ``conv_id`` that have no turns.
    Null roles and texts count as empty, repeated rows as turns of their own;
    rows without a ``conv_id`` belong to no conversation, and other columns are
    not read. Without any conversation there are no rows.

    A node has its smallest member as ``conv_id``, ``depth``, the ``parent_conv_id``
    (null for the root), ``n_convs`` members, ``n_children``, the ``n_leaves`` of
    its subtree, and ``saved_tokens``: the characters that storing every turn of
    the subtree once saves. ``ends_sha256`` is a digest of the ids of the
    conversations that end at the node.
    """
    walked = turn_nodes(turns)
    ends = walked.groupBy("conv_id").agg(F.max("node").alias("node"))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ends.unionByName(silent.join(ends, "conv_id", "left_anti").withColumn("node", F.lit(ROOT)))
    ends = materialize(ends, "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"))
    nodes = materialize(walked.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("size").alias("size")).unionByName(root), "trie-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.lit(hashlib.sha256().hexdigest())
    return (nodes.join(subtree_totals(nodes, walked), "node").join(id_digests(ends), "node", "left")
            .join(parents, "parent", "left").select(
                "conv_id", F.conv(F.hex(F.substring("node", 1, 8)), 16, 10).cast("long").alias("depth"),
                "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", nobody).alias("ends_sha256")))
