"""Which beginnings conversations share.

Every distinct sequence of first turns is a node of a trie, and a conversation
is a member of all nodes on its path.  A turn is known by its hash, a node by
the hash of its whole path.

Nodes with very many members are shared by several tasks.  Everything below
them falls into shards that one task holds: it packs the shard's turns into a
double-array trie, whose BASE and CHECK arrays lead from a node and a turn to
the next node, counts members on the way down and adds up subtrees on the way
back.  The shared nodes then take up the totals of the shards below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.runs import over_runs
from starmill.llm.texts import configure
from starmill.session import materialize

# A node with more members than this is shared between shards.
SHARD_MEMBERS = 20_000
# No more nodes than this are shared, however many conversations there are: the
# members of all nodes add up to the number of turns, so the bound above rises
# with it.  These nodes are joined by broadcast and added up in one place.
MOST_SHARED = 50_000
# Conversation ids are listed in blocks of this width before they are hashed.
BLOCK_IDS = 10_000
TRIES = 50

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def path_nodes(turns: DataFrame) -> DataFrame:
    """One row per turn: its depth, length and hash, and the hashes of the paths to it and to its parent."""
    content = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(F.lit(1), *content).alias("turn_a"),
        F.xxhash64(F.lit(2), *content).alias("turn_b"),
        F.length(content[1]).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "turn_a", "turn_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = turns.withColumn("depth", F.row_number().over(order).cast("long")).withColumns(
        {"step_a": F.xxhash64("depth", "turn_a", "turn_b"), "step_b": F.xxhash64("turn_b", "depth", "turn_a")}
    )
    nodes = steps.withColumns({"node_a": F.bit_xor("step_a").over(so_far), "node_b": F.bit_xor("step_b").over(so_far)})
    return nodes.select(
        "conv_id", "depth", "size", "turn_a", "turn_b", "node_a", "node_b",
        F.col("node_a").bitwiseXOR(F.col("step_a")).alias("parent_a"),
        F.col("node_b").bitwiseXOR(F.col("step_b")).alias("parent_b"),
    )


class DoubleArray:
    """A trie in two arrays: turn ``c`` leads from state ``s`` to ``base[s] + c`` if ``check`` there names ``s``.

    ``keys`` are sorted lists of turn numbers; state 0 is the root.
    """

    def __init__(self, keys: list[list[int]]) -> None:
        self.base, self.check, self.free = [0], [0], 1
        open_ = [(0, 0, len(keys), 0)]
        while open_:
            state, low, high, depth = open_.pop()
            while low < high and len(keys[low]) == depth:
                low += 1
            children = []
            while low < high:
                first, turn = low, keys[low][depth]
                while low < high and keys[low][depth] == turn:
                    low += 1
                children.append((turn, first, low))
            if children:
                self.base[state] = base = self._place([turn for turn, _, _ in children])
                for turn, first, last in children:
                    self.check[base + turn] = state
                    open_.append((base + turn, first, last, depth + 1))

    def _place(self, turns: list[int]) -> int:
        """A base from which every one of the turns leads to a free state."""
        check = self.check
        while self.free < len(check) and check[self.free] >= 0:
            self.free += 1
        slot = self.free
        for _ in range(TRIES):
            base = slot - turns[0]
            if all(base + turn >= len(check) or check[base + turn] < 0 for turn in turns):
                break
            slot += 1
        else:
            base = len(check) - turns[0]
        missing = base + turns[-1] + 1 - len(check)
        if missing > 0:
            check += [-1] * missing
            self.base += [0] * missing
        return base


def shard_nodes(rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """All nodes of whole shards; the top of each shard also names its parent by hash."""
    order = np.lexsort((rows["depth"], rows["conv_id"]))
    rows = {name: values[order] for name, values in rows.items()}
    conv, depth = rows["conv_id"], rows["depth"]
    first = np.r_[True, conv[1:] != conv[:-1]]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, len(conv)])
    # Shards lie side by side under one root, told apart by the hash of their top's whole path.
    turn = np.empty(len(conv), [("a", "i8"), ("b", "i8")])
    turn["a"] = np.where(first, rows["node_a"], rows["turn_a"])
    turn["b"] = np.where(first, rows["node_b"], rows["turn_b"])
    turn = np.unique(turn, return_inverse=True)[1]
    trie = DoubleArray(sorted(part.tolist() for part in np.split(turn, starts[1:])))
    base, check = np.array(trie.base), np.array(trie.check)

    state = np.empty(len(conv), np.int64)
    step, at, now = 0, starts, np.zeros(len(starts), np.int64)
    while len(at):
        now = base[now] + turn[at]
        state[at] = now
        step += 1
        going = lengths > step
        at, now, lengths = at[going] + 1, now[going], lengths[going]

    size = len(check)
    members = np.bincount(state, minlength=size)
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, state, conv)
    level, chars = np.zeros(size, np.int64), np.zeros(size, np.int64)
    level[state], chars[state] = depth, rows["size"]
    used = np.flatnonzero(members)
    children = np.bincount(check[used], minlength=size)
    leaves = ((children == 0) & (members > 0)).astype(np.int64)
    saved = np.maximum(members - 1, 0) * chars
    by_level = used[np.argsort(-level[used], kind="stable")]
    for nodes in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
        np.add.at(leaves, check[nodes], leaves[nodes])
        np.add.at(saved, check[nodes], saved[nodes])

    is_end = np.r_[first[1:], True]
    ends, ending = state[is_end], conv[is_end]
    order = np.argsort(ends, kind="stable")  # ids are in ascending order already
    digests = dict.fromkeys(used.tolist(), NO_ENDS)
    cuts = np.flatnonzero(np.diff(ends[order])) + 1
    for node, ids in zip(ends[order][np.r_[0, cuts]].tolist(), np.split(ending[order], cuts)):
        digests[node] = hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()
    is_top = check[used] == 0
    parents = {name: np.zeros(size, np.int64) for name in ("parent_a", "parent_b")}
    for name, values in parents.items():
        values[state[first]] = rows[name][first]
    yield pa.record_batch(
        {
            "conv_id": smallest[used],
            "depth": level[used],
            "parent_conv_id": pa.array(smallest[check[used]], mask=is_top),
            "n_convs": members[used],
            "n_children": children[used],
            "n_leaves": leaves[used],
            "saved_tokens": saved[used],
            "ends_sha256": [digests[node] for node in used.tolist()],
            **{name: pa.array(values[used], mask=~is_top) for name, values in parents.items()},
        }
    )


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node_a, node_b, ends_sha256`` over the ascending ids of the conversations that end at each node.

    A digest reads its ids one after the other, so one task reads those of a
    node, a block at a time.
    """
    blocks = ends.groupBy("node_a", "node_b", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        row = lambda: pa.record_batch({"node_a": [node[0]], "node_b": [node[1]], "ends_sha256": [state.hexdigest()]})
        for batch in batches:
            for a, b, ids in zip(*(batch[name].to_pylist() for name in ("node_a", "node_b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield row()
                node, state = (a, b), hashlib.sha256(ids.encode())
        if node:
            yield row()

    nodes = blocks.repartition("node_a", "node_b").sortWithinPartitions("node_a", "node_b", "block")
    return nodes.mapInArrow(digest, "node_a long, node_b long, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id, turn, role, text``).

    - ``conv_id``: smallest member; ``depth``: number of turns, 0 for the root
    - ``parent_conv_id``: the parent's smallest member, null for the root
    - ``n_convs``: members; ``n_children``: nodes one turn longer
    - ``n_leaves``: nodes without children in the subtree, itself included
    - ``saved_tokens``: characters that needn't be stored again because members
      share their turns, over the subtree
    - ``ends_sha256``: digest of the comma-joined ids of members that end here

    Turns count in ascending order, null first; equal numbers are put in a
    fixed order.  A null role or text is empty, repeated rows are turns of their
    own, and rows without a conversation are left out.  ``conversations`` may
    list further ``conv_id`` that have no turns and so belong to the root
    alone.  Without any conversation there are no nodes.
    """
    spark = configure(turns.sparkSession)
    path = materialize(path_nodes(turns))
    most = max(shard_members, path.count() // MOST_SHARED)
    last = path.groupBy("conv_id").agg(F.max_by(F.struct("node_a", "node_b"), "depth").alias("last"))
    if conversations is not None:
        last = last.join(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), "conv_id", "full")
    # The path of no turns hashes to zeros.
    last = materialize(last.select("conv_id", *[F.coalesce(f"last.{name}", F.lit(0)).alias(name) for name in ("node_a", "node_b")]))
    root = last.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).first()
    if not root.n_convs:
        return spark.createDataFrame([], NODE)

    key = ["node_a", "node_b"]
    members = path.groupBy(key).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.first(name).alias(name) for name in ("depth", "size", "parent_a", "parent_b")],
    )
    nodes = {(row.node_a, row.node_b): row.asDict() for row in members.where(F.col("n_convs") > most).collect()}
    nodes[0, 0] = {"n_convs": root.n_convs, "conv_id": root.conv_id, "depth": 0, "size": 0, "parent_a": None, "parent_b": None}
    shared = F.broadcast(spark.createDataFrame([(*k, node["conv_id"]) for k, node in nodes.items()], "node_a long, node_b long, shared_conv long"))

    below = path.join(shared, key, "left_anti")
    top = F.first("node_a").over(Window.partitionBy("conv_id").orderBy("depth"))
    schema = f"{NODE}, parent_a long, parent_b long"
    below = materialize(over_runs(below.withColumn("shard", top), "shard", shard_nodes, schema))

    tops = below.where("parent_a is not null").groupBy("parent_a", "parent_b")
    totals = tops.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    found = {(row.parent_a, row.parent_b): row for row in totals.collect()}
    for k, node in nodes.items():
        node |= {name: found[k][name] if k in found else 0 for name in ("n_children", "n_leaves", "saved_tokens")}
    for node in sorted(nodes.values(), key=lambda node: -node["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        parent = nodes.get((node["parent_a"], node["parent_b"]))
        node["parent_conv_id"] = parent and parent["conv_id"]
        if parent:
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]

    names = NODE.replace(" long", "").replace(" string", "").split(", ")
    digests = digest_ends(last.join(shared, key, "left_semi"))
    rows = [(*k, *[node[name] for name in names[:-1]]) for k, node in nodes.items()]
    upper = spark.createDataFrame(rows, "node_a long, node_b long, " + NODE.rpartition(",")[0]).join(digests, key, "left")
    upper = upper.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(names)
    parents = shared.withColumnsRenamed({"node_a": "parent_a", "node_b": "parent_b"})
    lower = below.join(parents, ["parent_a", "parent_b"], "left")
    return lower.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "shared_conv")).select(names).unionByName(upper)
