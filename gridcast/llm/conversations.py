"""Prefix trie over conversations: which openings they share, and what sharing them saves."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.batches import prepare_workers

ROOT = bytes(16)
#: Turns that one worker keeps in its trie before it hands the nodes on.
BATCH_TURNS = 200_000
#: Conversation ids that agree but for so many low bits are joined to one text.
ID_BITS = 14

NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("size", pa.int64()),
                   ("conv_id", pa.int64()), ("n_convs", pa.int64())])


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the largest power of two."""
    return high & -(1 << ((low ^ high).bit_length() - 1))


@dataclass
class Node:
    """A compacted node: the turns ``top`` + 1 to ``bottom`` of a path that no other conversation leaves or ends in."""

    top: int
    bottom: int
    path: list[bytes]
    sizes: list[int]
    parent: Node | None = None
    ends: int = 0
    conv_id: int | None = None


@dataclass
class ZFastTrie:
    """A trie of conversations, given as digests of all their prefixes.

    Every compacted node is filed by the digest at its handle, the two-fattest
    depth of its turns, and by that of its first turn.
    """

    handles: dict[bytes, Node] = field(default_factory=dict)
    firsts: dict[bytes, Node] = field(default_factory=dict)
    root: Node = field(default_factory=lambda: Node(-1, 0, [ROOT], [0]))

    def exit_node(self, path: list[bytes]) -> tuple[Node, int]:
        """The node in which a path leaves the trie, and the depth up to which both agree.

        Fat binary search: a handle that is found moves the search below its
        node, a missing one halves the range above it.
        """
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            elif found.bottom < len(path) and path[found.bottom] == found.path[found.bottom]:
                node, low = found, found.bottom
            else:
                node = found
                break
        else:
            node = self.firsts.get(path[low + 1], node) if low + 1 < len(path) else node
        low, high = max(node.top, 0), min(node.bottom, len(path) - 1)
        while low < high:  # prefixes agree up to one depth and differ from there on
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        return node, low

    def file(self, node: Node) -> None:
        self.firsts[node.path[node.top + 1]] = node
        self.handles[node.path[two_fattest(node.top, node.bottom)]] = node

    def insert(self, path: list[bytes], sizes: list[int], conv_id: int, copies: int) -> None:
        node, depth = self.exit_node(path)
        if depth < node.bottom:  # split: the old node keeps the lower turns, since others know it as their parent
            upper = Node(node.top, depth, node.path, node.sizes, node.parent)
            node.top, node.parent = depth, upper
            self.file(upper)
            self.file(node)
            node = upper
        if depth + 1 < len(path):
            node = Node(depth, len(path) - 1, path, sizes, node)
            self.file(node)
        node.ends += copies
        node.conv_id = conv_id if node.conv_id is None else min(conv_id, node.conv_id)

    def expanded(self) -> pa.RecordBatch:
        """One row for every turn of every compacted node, with the conversations that pass through it."""
        nodes = sorted(self.firsts.values(), key=lambda n: -n.bottom)
        rows: list[tuple] = []
        for node in [*nodes, self.root]:
            if node.parent:
                node.parent.ends += node.ends
                known = node.parent.conv_id
                node.parent.conv_id = node.conv_id if known is None else min(known, node.conv_id)
            rows += [(node.path[d], node.path[d - 1] if d else None, d, node.sizes[d], node.conv_id, node.ends)
                     for d in range(node.top + 1, node.bottom + 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODES.types)], schema=NODES)


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` and ``sizes``: digests of all prefixes of each conversation, and code points of its turns.

    Both arrays start with the root. Texts are reduced to digests before a
    conversation's turns are gathered. ``conversations`` adds ids without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    each = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.length(text).alias("size")).alias("t"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id", F.lit(None).cast(each.schema["t"].dataType).alias("t")))
    gathered = each.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("t")).alias("turns"))
    prepare_workers(turns.sparkSession)

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for digests in batch.column("digests").to_pylist():
                path = [ROOT]
                for d in digests:
                    path.append(blake2b(path[-1] + d, digest_size=16).digest())
                made.append(path)
            yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "path": pa.array(made, pa.list_(pa.binary())), "sizes": batch.column("sizes")})

    sizes = F.concat(F.array(F.lit(0)), "turns.size").cast("array<long>")
    return gathered.select("conv_id", F.col("turns.digest").alias("digests"), sizes.alias("sizes")).mapInArrow(
        chain, "conv_id long, path array<binary>, sizes array<long>")


def _tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, held = ZFastTrie(), 0
    for batch in batches:
        for row in batch.to_pylist():
            trie.insert(row["path"], row["sizes"], row["conv_id"], row["copies"])
            held += len(row["path"])
            if held > BATCH_TURNS:
                yield trie.expanded()
                trie, held = ZFastTrie(), 0
    if held:
        yield trie.expanded()


def _below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the subtrees of all nodes on its path."""
    for batch in batches:
        rows = batch.to_pylist()
        saved = [np.zeros(0, np.int64)]
        for r in rows:
            rest = np.append(np.cumsum(r["sizes"][::-1])[::-1], 0)  # code points from each turn to the end
            own = np.maximum(np.arange(len(r["path"])), min(r["first"], len(r["path"])))
            saved.append(r["copies"] * rest[:-1] - rest[own])
        lengths = [len(r["path"]) for r in rows]
        yield pa.RecordBatch.from_pydict({
            "node": pa.array([d for r in rows for d in r["path"]], pa.binary()),
            "leaves": pa.array(np.repeat([r["leaf"] for r in rows], lengths), pa.int64()),
            "saved": pa.array(np.concatenate(saved), pa.int64()),
        })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix trie, and the node in which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the
    order of ``turn``, null first and ties by content; a null role or text counts
    as empty. ``conversations`` may name more ids, which have no turns. Rows
    without a conv_id belong to no conversation and are left out. Other columns
    are ignored, and empty tables give an empty trie.

    Nodes have ``node`` and ``parent`` (digests of the turns up to there), ``depth``,
    ``conv_id`` (the smallest conversation that starts with these turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree) and ``saved``: code points that need no second storage or
    reading when the subtree's conversations share their openings. Ends have
    ``node`` and ``conv_id``.

    Equal conversations are merged first. Workers then insert batches of the
    others into tries, and only the expanded nodes of a batch are shuffled, so an
    opening that most conversations share costs one row per batch.
    """
    known = materialize(paths(turns, conversations).where("conv_id IS NOT NULL"), "conversation-paths")
    ends = known.select(F.element_at("path", -1).alias("node"), "conv_id")
    firsts = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")).drop("node")
    once = materialize(known.join(firsts, "conv_id"), "conversation-classes")

    schema = "node binary, parent binary, depth int, size long, conv_id long, n_convs long"
    merged = once.mapInArrow(_tries, schema).groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = materialize(merged, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    # A conversation is the smallest member of a node and of all further nodes on its path.
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = once.join(owned, "conv_id", "left").fillna({"first": 2**31 - 1, "leaf": 0})
    below = shares.mapInArrow(_below, "node binary, leaves long, saved long").groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))

    inner = nodes.where("n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth = 0").select("conv_id").scalar()
    # Below the root no lookup is needed; such rows get a key of their own, so that they do not meet in one task.
    above = F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.concat("node", "node")).alias("above")
    linked = nodes.select("*", above).join(inner, "above", "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, top).otherwise(F.col("parent_conv_id")))
    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return linked.join(below, "node").select(*columns), ends


def id_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ids_sha256``: digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in blocks of neighbouring values before they are shuffled by
    node, and the digest is taken block by block, so no list is ever held whole.
    """
    block = F.shiftright("conv_id", ID_BITS).alias("block")
    joined = ends.groupBy("node", block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = node, sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.binary()), "ids_sha256": pa.array([d[1] for d in done], pa.string())})
        if current is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([current], pa.binary()), "ids_sha256": pa.array([state.hexdigest()])})

    return joined.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digests, "node binary, ids_sha256 string")
