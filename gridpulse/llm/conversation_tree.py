"""Tree of conversations that start alike, with what a shared prefix saves.

A node is a distinct sequence of first turns; the conversations that start
with it are its members. A model that keeps the state of a node's last turn
reads that turn once instead of once per member.

Conversations become rows of turn hashes and are split by range into shards,
so members of a node lie side by side. A shard pads its rows to a matrix of
turn ids, sorts them with ``lexsort`` and finds every depth's nodes where the
OR of all column changes so far is set; sums over nodes are ``reduceat`` calls.
Only nodes on the path of a shard's first or last conversation can reach into
other shards. Their parts are added up by key, with corrections for what
each shard could not see of its neighbours.

Defined results: null roles and texts are empty; turns with the same number
stand in the order of role and text, repeated rows included; rows without a
conversation id are left out; a conversation without turns is a member of the
root only; an empty table has no nodes. A conversation's hashes (20 bytes a
turn) must fit into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SHARD_TURNS = 1_000_000
BLOCK_COLUMNS = 32
TIE_CHARS = 64
NO_TURN = np.iinfo(np.int64).min

PART = pa.schema(
    [
        *[(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
        ("ends_sha256", pa.string()),
        # What follows is set on nodes that may reach into other shards, and parent_key on their children.
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("shard", pa.int32()),
        ("on_first", pa.bool_()),
        ("on_last", pa.bool_()),
        ("size", pa.int64()),
        ("path_size", pa.int64()),
        ("ends", pa.list_(pa.int64())),
    ]
)
PART_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "key binary, parent_key binary, shard int, on_first boolean, on_last boolean, size long, path_size long, ends array<long>"
)
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows (conv_id, turn, role, text).

    ``ids`` holds two hashes per turn and ``sizes`` its text's UTF-8 bytes; the texts themselves stay behind.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.substring(text, 1, TIE_CHARS).alias("start"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit(1)).alias("b"),
        F.octet_length(text).alias("size"),
    )
    ordered = turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    return ordered.select(
        "conv_id",
        F.flatten(F.transform("_turns", lambda t: F.array(t["a"], t["b"]))).alias("ids"),
        F.transform("_turns", lambda t: t["size"]).alias("sizes"),
    )


class Level:
    """The nodes of one depth within a shard, in sorted order."""

    def __init__(self, conv: np.ndarray, ended: np.ndarray, starts: np.ndarray, parent: np.ndarray, turn: np.ndarray, size: np.ndarray):
        self.parent, self.turn, self.size = parent, turn, size
        self.n_convs = np.diff(np.append(starts, len(conv)))
        self.conv_id = np.minimum.reduceat(conv, starts)
        self.ends = conv[ended]
        self.ends_stop = np.cumsum(np.add.reduceat(ended.astype(np.int64), starts))
        self.n_children = np.zeros(len(starts), dtype=np.int64)
        self.n_leaves = np.zeros(len(starts), dtype=np.int64)
        self.saved = (self.n_convs - 1) * size

    def add_subtrees(self, below: Level | None) -> None:
        if below is not None:
            first = np.flatnonzero(np.diff(below.parent, prepend=-1))
            at = below.parent[first]
            self.n_children[at] = np.diff(np.append(first, len(below.parent)))
            self.n_leaves[at] = np.add.reduceat(below.n_leaves, first)
            self.saved[at] += np.add.reduceat(below.saved, first)
        self.n_leaves[self.n_children == 0] = 1

    def ends_of(self, node: int) -> np.ndarray:
        """Conversations that end at a node, in ascending order."""
        return self.ends[self.ends_stop[node - 1] if node else 0 : self.ends_stop[node]]


def levels(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, columns: int = BLOCK_COLUMNS) -> list[Level]:
    """All nodes of some conversations by depth; ``ids`` has a row of two hashes for every turn of one after the other.

    The padded matrix is made for a block of columns at a time, and only of
    conversations that reach it, so a long one does not widen the others.
    """
    offsets, rows = np.cumsum(lengths) - lengths, np.argsort(conv, kind="stable")
    none = np.zeros(1, dtype=np.int64)
    found = [Level(conv[rows], lengths[rows] == 0, none, none, np.zeros((1, 2), dtype=np.int64), none)]
    node = np.zeros(len(rows), dtype=np.int64)
    for begin in range(0, int(lengths.max()), columns):
        reaching = lengths[rows] > begin
        rows, node = rows[reaching], node[reaching]
        depth = begin + np.arange(min(columns, int(lengths[rows].max()) - begin))
        present = depth < lengths[rows, None]
        at = np.where(present, offsets[rows, None] + depth, 0)
        matrix = np.where(present[:, :, None], ids[at], NO_TURN).reshape(len(rows), -1)
        order = np.lexsort((conv[rows], *matrix.T[::-1], node))
        rows, node, matrix, present, at = rows[order], node[order], matrix[order], present[order], at[order]
        changed = np.ones(present.shape, dtype=bool)
        changed[1:] = (matrix[1:] != matrix[:-1]).reshape(len(rows) - 1, len(depth), 2).any(axis=2)
        changed[1:, 0] |= node[1:] != node[:-1]
        begins = np.logical_or.accumulate(changed, axis=1)
        for column, d in enumerate(depth.tolist()):
            here = np.flatnonzero(present[:, column])
            starts = np.flatnonzero(begins[here, column])
            turn = at[here[starts], column]
            level = Level(conv[rows[here]], lengths[rows[here]] == d + 1, starts, node[here[starts]], ids[turn], sizes[turn].astype(np.int64))
            node[here] = np.repeat(np.arange(len(starts)), level.n_convs)
            found.append(level)
    below = None
    for level in reversed(found):
        level.add_subtrees(below)
        below = level
    return found


def digest(ends: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ends.tolist())).encode()).hexdigest()


def parts(tree: list[Level], shard: int) -> Iterator[pa.Table]:
    """Rows of a shard's nodes by depth; those on the path of its first or last conversation carry a key."""
    no_end = digest(np.empty(0, dtype=np.int64))
    first, last = 0, 0
    keys: dict[int, tuple[bytes, int]] = {}
    above = None
    for depth, level in enumerate(tree):
        if above is not None:
            first = int(np.searchsorted(level.parent, first)) if first >= 0 and above.n_children[first] and not len(above.ends_of(first)) else -1
            last = int(np.searchsorted(level.parent, last, "right")) - 1 if last >= 0 and above.n_children[last] else -1
        upper_keys, keys = keys, {}
        for node in {first, last} - {-1}:
            key, path_size = upper_keys[int(level.parent[node])] if depth else (b"", 0)
            keys[node] = (hashlib.blake2b(key + level.turn[node].tobytes(), digest_size=16).digest(), path_size + int(level.size[node]))
        count = len(level.parent)

        def sparse(values: dict[int, object], kind: pa.DataType, count: int = count) -> pa.Array:
            column = [None] * count
            for node, value in values.items():
                column[node] = value
            return pa.array(column, kind)

        hashes = [no_end] * count
        for node in np.flatnonzero(np.diff(level.ends_stop, prepend=0)).tolist():
            hashes[node] = digest(level.ends_of(node)) if node not in keys else None
        children = {c: key for n, (key, _) in upper_keys.items() for c in range(*np.searchsorted(level.parent, [n, n + 1]).tolist())}
        columns = [
            level.conv_id,
            np.full(count, depth),
            above.conv_id[level.parent] if above is not None else pa.nulls(1, pa.int64()),
            level.n_convs,
            level.n_children,
            level.n_leaves,
            level.saved,
            pa.array(hashes, pa.string()),
            sparse({n: key for n, (key, _) in keys.items()}, pa.binary()),
            sparse(children, pa.binary()),
            np.full(count, shard, dtype=np.int32),
            np.arange(count) == first,
            np.arange(count) == last,
            level.size,
            sparse({n: path_size for n, (_, path_size) in keys.items()}, pa.int64()),
            sparse({n: level.ends_of(n) for n in keys}, pa.list_(pa.int64())),
        ]
        yield pa.table(columns, schema=PART)
        above = level


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    flat = lambda name: np.concatenate([np.asarray(b[name].flatten()) for b in batches])
    lengths = np.concatenate([np.asarray(b["sizes"].value_lengths()) for b in batches]).astype(np.int64)
    conv = np.concatenate([np.asarray(b["conv_id"]) for b in batches])
    tree = levels(conv, flat("ids").reshape(-1, 2), flat("sizes"), lengths)
    yield from pa.concat_tables(parts(tree, TaskContext.get().partitionId())).combine_chunks().to_batches(50_000)


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of ends that follow each other with the same key."""
    current, state = None, None
    done = lambda: pa.record_batch([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["key", "ends_sha256"])
    for batch in batches:
        for key, ends in zip(batch["key"].to_pylist(), batch["ends"], strict=True):
            if key != current:
                if current is not None:
                    yield done()
                current, state, begun = key, hashlib.sha256(), False
            if len(ends.values):
                state.update(((b"," if begun else b"") + ",".join(map(str, ends.values.to_pylist())).encode()))
                begun = True
    if current is not None:
        yield done()


def _recombined(edges: DataFrame) -> DataFrame:
    """Add up the parts of nodes that lie on the edge of shards.

    Each shard counted its part as a whole node. Where a shard's first
    conversation goes on with nodes of an earlier shard, these and all nodes
    above them missed the bytes of one member and counted one child too many;
    where its last conversation's end goes on in a later shard, that end was
    wrongly taken for a leaf.
    """
    of_node, of_shard = Window.partitionBy("key"), Window.partitionBy("shard")
    seen = edges.withColumn("_begun", F.min("shard").over(of_node) < F.col("shard")).withColumn("_goes_on", F.max("shard").over(of_node) > F.col("shard"))
    shared = F.max(F.when(F.col("on_first") & F.col("_begun"), F.struct("depth", "path_size"))).over(of_shard)
    no_leaf = F.max((F.col("on_last") & F.col("_goes_on") & (F.col("n_children") == 0)).cast("long")).over(of_shard)
    known = seen.withColumn("_shared", shared).withColumn("_no_leaf", no_leaf)
    goes_back = F.col("on_first") & (F.col("depth") <= F.col("_shared.depth"))
    missed = F.when(goes_back, F.col("_shared.path_size") - F.col("path_size") + F.col("size")).otherwise(0)
    doubled = F.when(goes_back & (F.col("depth") < F.col("_shared.depth")), 1).otherwise(0)
    return known.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent_key").alias("parent_key"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - doubled).alias("n_children"),
        F.sum(F.col("n_leaves") - F.when(F.col("on_last"), F.col("_no_leaf")).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + missed).alias("saved_tokens"),
    )


def nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the tree of ``sequences``.

    conv_id (the smallest member), depth, parent_conv_id (the parent's smallest
    member), n_convs (members), n_children, n_leaves (nodes without a child in
    the subtree), saved_tokens (bytes that the subtree's members share with an
    earlier one) and ends_sha256 (of the members that end here).
    """
    rows = cut_lineage(conversations.where("conv_id IS NOT NULL").select("conv_id", "ids", "sizes"))
    size = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(max(1, -(-size // shard_turns)), "ids", "conv_id")
    found = cut_lineage(shards.mapInArrow(_shard, PART_DDL))
    edges = found.where("key IS NOT NULL")
    ends = edges.where(F.size("ends") >= 0).select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    edge = cut_lineage(_recombined(edges.drop("ends")).join(ends.mapInArrow(_joined_digests, "key binary, ends_sha256 string"), "key"))
    parents = edge.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    inner = found.where("key IS NULL")
    below_edge = inner.where("parent_key IS NOT NULL").join(parents, "parent_key")
    return (
        inner.where("parent_key IS NULL")
        .select(*NODE)
        .union(below_edge.withColumn("parent_conv_id", F.col("_parent")).select(*NODE))
        .union(edge.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("_parent")).select(*NODE))
    )
