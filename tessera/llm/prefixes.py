"""Shared beginnings of conversations, as one table of trie nodes.

Every distinct sequence of first turns is a node; the root has no turn. Nodes
tell how many conversations start that way and what is saved by storing or
computing the shared turns once.

Conversations are sorted by their turns and cut into shards of about equal size.
A shard writes its part of the trie as balanced parentheses; the least excess of
each block of parentheses leads to the one that closes a subtree, counts of leaf
pairs give its leaves and running totals its savings. Only the nodes above a
shard's first and last conversation can go on in a neighbouring shard. These
spines are merged by the hash of their turns and then closed the same way.

A shard may begin anywhere, also between equal conversations, so a beginning
shared by a third of all conversations spreads over many tasks. A task holds its
shard's nodes; the one that merges the spines holds two paths per shard.

Turns are ordered by turn number, nulls first, ties by role and text. Null roles
and texts count as empty. An empty table gives no rows; columns other than those
named are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.digests import digest_runs
from tessera.operators.udf import ship_by_value
from tessera.session import RunFolder

# Characters of one turn's hash in a path.
TURN = 32
# Parentheses per block.
BLOCK = 64

SHARD_SCHEMA = (
    "key string, parent_key string, at bigint, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, bytes bigint, ends_sha256 string, ends string"
)


class Parentheses:
    """A trie in preorder as balanced parentheses, with the least excess of every block in a binary tree."""

    def __init__(self, depth: np.ndarray):
        number = np.arange(len(depth))
        self.opens = 2 * number - depth  # before a node lie two parentheses per earlier node, but one per ancestor
        steps = np.full(2 * len(depth), -1)
        steps[self.opens] = 1
        blocks = -(-len(steps) // BLOCK)
        self.size = 1 << max(0, blocks - 1).bit_length()
        self.excess = np.full(self.size * BLOCK, len(depth) + 1)
        self.excess[: len(steps)] = np.cumsum(steps)
        self.least = np.empty(2 * self.size, np.int64)
        self.least[self.size :] = self.excess.reshape(-1, BLOCK).min(axis=1)
        width = self.size
        while width > 1:
            self.least[width // 2 : width] = self.least[width : 2 * width].reshape(-1, 2).min(axis=1)
            width //= 2
        leaf = (steps == 1) & (np.roll(steps, -1) == -1)
        self.leaves_before = np.concatenate([[0], np.cumsum(leaf)])

    def _scan(self, at: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """First place from ``at`` to the end of its block with an excess of ``goal``; -1 where there is none."""
        found = np.full(len(at), -1)
        left = np.arange(len(at))
        while len(left):
            hit = self.excess[at] == goal
            found[left[hit]] = at[hit]
            more = ~hit & ((at + 1) % BLOCK != 0)
            left, at, goal = left[more], at[more] + 1, goal[more]
        return found

    def closes(self) -> np.ndarray:
        """Place of the parenthesis that closes each node."""
        goal = self.excess[self.opens] - 1
        found = self._scan(self.opens, goal)
        far = np.flatnonzero(found < 0)
        node, goal = self.opens[far] // BLOCK + self.size, goal[far]
        climbing = np.ones(len(far), bool)
        while climbing.any():  # up to the first subtree on the right that sinks deep enough
            ready = climbing & (node % 2 == 0) & (self.least[np.minimum(node + 1, 2 * self.size - 1)] <= goal)
            node = np.where(ready, node + 1, np.where(climbing, node // 2, node))
            climbing &= ~ready
        while (node < self.size).any():  # and down to its first such block
            inner = node < self.size
            child = np.where(inner, 2 * node, node)
            node = child + (inner & (self.least[child] > goal))
        found[far] = self._scan((node - self.size) * BLOCK, goal)
        return found

    def subtrees(self) -> tuple[np.ndarray, np.ndarray]:
        """The number after the last node of each subtree, and its number of leaves."""
        close = self.closes()
        after = np.arange(len(close)) + (close - self.opens + 1) // 2
        return after, self.leaves_before[close + 1] - self.leaves_before[self.opens]


def _within(values: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each subtree."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[after] - total[: len(values)]


def _parents(depth: np.ndarray) -> np.ndarray:
    """Number of each node's parent; -1 for the root."""
    path: list[int] = []
    parents = []
    for number, level in enumerate(depth.tolist()):
        del path[level:]
        parents.append(path[-1] if path else -1)
        path.append(number)
    return np.array(parents, np.int64)


def _shard_nodes(convs: list[int], paths: Iterator[tuple[str, list[int]]], shard: int) -> dict[str, list | np.ndarray]:
    """Nodes of conversations sorted by path and id. Spine nodes hold only what no other spine node counts."""
    depth, size, opened, ends_at = [0], [0], [0], []
    before, path_nodes = "", [0]
    for row, (path, sizes) in enumerate(paths):
        if path != before:
            common = 0
            while path[common : common + TURN] == before[common : common + TURN] != "":
                common += TURN
            level = common // TURN
            del path_nodes[level + 1 :]
            for below in range(level + 1, len(path) // TURN + 1):
                path_nodes.append(len(depth))
                depth.append(below)
                size.append(sizes[below - 1])
                opened.append(row)
            before = path
        if row == 0:
            first_path = path
        ends_at.append(path_nodes[-1])

    depth, size = np.array(depth), np.array(size)
    parent = _parents(depth)
    after, leaves = Parentheses(depth).subtrees()
    members = np.append(opened, len(ends_at))[after] - opened
    children = np.bincount(parent[1:], minlength=len(depth))
    own = (members - 1) * size
    saved = _within(own, after)
    least = np.full(len(depth), np.iinfo(np.int64).max)
    np.minimum.at(least, ends_at, convs)
    smallest = least.tolist()
    for node, above in zip(range(len(depth) - 1, 0, -1), parent[:0:-1].tolist()):
        if smallest[node] < smallest[above]:
            smallest[above] = smallest[node]
    smallest = np.array(smallest)

    spine = np.zeros(len(depth), bool)
    keys: list[str | None] = [None] * len(depth)
    for path, nodes in ((first_path, range(len(first_path) // TURN + 1)), (before, path_nodes)):
        digest = hashlib.md5()
        for level, node in enumerate(nodes):
            digest.update(path[(level - 1) * TURN : level * TURN].encode() if level else b"")
            keys[node] = digest.hexdigest()
            spine[node] = True
    inner = np.flatnonzero(spine)[1:]
    lone = spine & (children == 0)
    leaves = leaves.copy()
    for values in (leaves, saved):
        whole = values[inner].copy()
        np.subtract.at(values, parent[inner], whole)
    leaves[lone] -= 1
    saved[spine] -= own[spine]
    np.subtract.at(children, parent[inner], 1)

    # Conversations that end in a node follow each other; those of a spine may go on in the next shard.
    digests: list[str | None] = [None if key else hashlib.sha256(b"").hexdigest() for key in keys]
    ends: list[str | None] = [None] * len(depth)
    bounds = np.flatnonzero(np.diff(ends_at, prepend=-1, append=-1)).tolist()
    for begin, end in zip(bounds, bounds[1:]):
        node, listed = ends_at[begin], ",".join(map(str, convs[begin:end]))
        if keys[node]:
            ends[node] = listed
        else:
            digests[node] = hashlib.sha256(listed.encode()).hexdigest()
    parent_keys = [keys[above] if above >= 0 else None for above in parent.tolist()]
    return {
        "key": keys,
        "parent_key": parent_keys,
        "at": (shard << 40) + np.arange(len(depth)),
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=parent < 0),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "bytes": size,
        "ends_sha256": digests,
        "ends": ends,
    }


def _paths(turns: DataFrame, conversations: DataFrame | None, conversation: str, turn: str) -> DataFrame:
    """(conv_id, path, sizes): the joined hashes of each conversation's turns, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.struct(
        F.col(turn).alias("turn"),
        role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("hash"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    rows = turns.select(F.col(conversation).alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversation).alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return listed.select("conv_id", F.array_join("said.hash", "").alias("path"), F.col("said.bytes").alias("sizes"))


def prefix_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    turns_per_shard: int = 100_000,
) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    A node is named by its smallest conversation (``conv_id``) and ``depth``;
    ``n_convs`` conversations begin with it. ``n_leaves`` and ``saved_tokens``
    cover its whole subtree: a shared turn saves the bytes of its text for every
    conversation but one. ``ends_sha256`` is the hash of the ascending,
    comma-separated ids of the conversations that end there. ``conversations``
    may name further ones that have no turns.
    """
    written = RunFolder(turns.sparkSession, "conversation-prefixes")
    paths = written.write(_paths(turns, conversations, conversation, turn), "paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(1, -(-total // turns_per_shard))
    ship_by_value(prefix_nodes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convs: list[int] = []

        def passing() -> Iterator[tuple[str, list[int]]]:
            for batch in batches:
                convs.extend(batch.column(0).to_pylist())
                yield from zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())

        rows = passing()
        first = next(rows, None)
        if first is not None:
            yield pa.RecordBatch.from_pydict(_shard_nodes(convs, _again(first, rows), TaskContext.get().partitionId()))

    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written.write(ordered.select("conv_id", "path", "sizes").mapInArrow(encode, SHARD_SCHEMA), "nodes")
    spines = written.write(_merged_spines(nodes.where(F.col("key").isNotNull())), "spines")

    ends = nodes.where(F.col("ends").isNotNull() & F.col("key").isNotNull()).select("key", "at", "ends")
    digests = digest_runs(ends.repartition("key").sortWithinPartitions("key", "at"), "key", "ends", ",")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = spines.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))

    above = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    inner = nodes.where(F.col("key").isNull()).join(above, "parent_key", "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    return inner.select(columns).unionByName(shared.select(columns))


def _again(first, rest):
    yield first
    yield from rest


def _merged_spines(nodes: DataFrame) -> DataFrame:
    """The spine nodes of all shards, each once, with the figures of their whole subtrees."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.groupBy("key").agg(F.min("at").alias("at"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("bytes").alias("bytes"), *sums)
    ship_by_value(_merged_spines)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        column = lambda name: rows.column(name).to_numpy()
        depth = column("depth")
        parent = _parents(depth)
        after, _ = Parentheses(depth).subtrees()
        children = column("n_children") + np.bincount(parent[1:], minlength=len(depth))
        leaves = column("n_leaves") + (children == 0)
        saved = column("saved_tokens") + (column("n_convs") - 1) * column("bytes")
        convs = column("conv_id")
        yield from pa.Table.from_pydict(
            {
                "key": rows.column("key"),
                "conv_id": convs,
                "depth": depth,
                "parent_conv_id": pa.array(convs[parent], mask=parent < 0),
                "n_convs": column("n_convs"),
                "n_children": children,
                "n_leaves": _within(leaves, after),
                "saved_tokens": _within(saved, after),
            }
        ).to_batches()

    schema = (
        "key string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint"
    )
    return merged.repartition(1).sortWithinPartitions("at").mapInArrow(close, schema)
