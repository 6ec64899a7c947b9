"""The trie of conversation beginnings: which turns many conversations share, and what sharing them saves.

A conversation of n turns passes n + 1 nodes, from the empty beginning to the whole
of it.  A beginning is known by a digest: each turn's hash is mixed with its depth,
and the digest is the exclusive or of those so far (Zobrist hashing, 128 bits).
Equal digests are one node.

What lies below a node is summed in shards.  A beginning that very many conversations
share is busy; below the busy nodes hang subtrees with few conversations each, and a
shard takes whole ones.  In a shard every digest gets a slot from a minimal perfect
hash, the counts lie in flat arrays by slot, and each depth adds its sums to the slots of
its parents, the deepest first.  The busy nodes are few by their definition.  They come last, as
one more shard that starts from the sums of the subtrees below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.stored import stored

#: A busy node has more conversations than this, and more than one in ``BUSY_SHARE`` of all.
LEAST_BUSY = 2_000
BUSY_SHARE = 50_000
#: Nodes that a worker handles at a time, apart from the rest of the subtree it is in.
SHARD_ROWS = 200_000
PIECE_BITS = 16
NODE = ["d1", "d2"]
PARENT = ["p1", "p2"]
SHARD = ["s1", "s2"]
COUNTS = ["depth", "n_convs", "size", "conv_id", "children_below", "leaves_below", "saved_below"]
FOUND = [*NODE, *PARENT, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


class SlotTable:
    """A minimal perfect hash: n distinct keys (pairs of 64-bit integers) get the slots 0 to n - 1.

    Keys alone in their place of a level take the next free slots, and the others go to
    the next level.  Every slot remembers its key, so a key that is not in the table is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, taken = keys, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.zeros_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xC2B2AE3D27D4EB4F) + keys[:, 1]
        mixed ^= mixed >> np.uint64(32)
        return ((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(11)) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.levels):
            place = self._place(keys[left], level, len(alone))
            here = alone[place]
            slots[left[here]] = ranks[place[here]]
            left = left[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        slots = self._find(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(1), slots, -1) if len(self.keys) else slots


def fold(nodes: np.ndarray, parents: np.ndarray, counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Sums over the subtree of each node, given whole subtrees and what was summed below them before."""
    table = SlotTable(nodes)
    own, up = table.slots(nodes), table.slots(parents)
    flat = {name: np.empty(len(own), np.int64) for name in counts}
    for name, values in counts.items():
        flat[name][own] = values
    above = np.empty(len(own), np.int64)
    above[own] = up
    inner = above >= 0
    children = flat["children_below"] + np.bincount(above[inner], minlength=len(own))
    leaves = flat["leaves_below"] + (children == 0)
    saved = flat["saved_below"] + (flat["n_convs"] - 1) * flat["size"]
    deepest_first = np.argsort(-flat["depth"], kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(flat["depth"][deepest_first])) + 1):
        level = level[inner[level]]
        np.add.at(leaves, above[level], leaves[level])
        np.add.at(saved, above[level], saved[level])
    parent_conv = np.where(inner, flat["conv_id"][above], 0)
    return {"parent_conv_id": parent_conv[own], "inner": inner[own], "n_children": children[own], "n_leaves": leaves[own], "saved_tokens": saved[own]}


def _folded(nodes: DataFrame) -> DataFrame:
    """``fold`` over every shard; ``parent_conv_id`` is null where the parent lies outside."""

    def result(rows: pa.Table) -> pa.RecordBatch:
        keys = lambda names: np.stack([rows[n].to_numpy() for n in names], 1).view(np.uint64)
        out = fold(keys(NODE), keys(PARENT), {n: rows[n].to_numpy() for n in COUNTS})
        parent = pa.array(out.pop("parent_conv_id"), mask=~out.pop("inner"))
        known = {n: rows[n].combine_chunks() for n in rows.column_names} | {"parent_conv_id": parent} | {n: pa.array(v) for n, v in out.items()}
        return pa.RecordBatch.from_arrays([known[n] for n in FOUND], FOUND)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            shard = np.stack([batch[n].to_numpy() for n in SHARD])
            ends = np.flatnonzero((np.diff(shard) != 0).any(0)) + 1
            last = waiting[-1].slice(waiting[-1].num_rows - 1) if waiting else None
            if last is not None and any(last[n][0] != batch[n][0] for n in SHARD):
                ends = np.append(0, ends)
            if len(ends) and sum(b.num_rows for b in waiting) + ends[-1] >= SHARD_ROWS:
                yield result(pa.Table.from_batches([*waiting, batch.slice(0, ends[-1])]))
                waiting, batch = [], batch.slice(ends[-1])
            if batch.num_rows:
                waiting.append(batch)
        if waiting:
            yield result(pa.Table.from_batches(waiting))

    return nodes.select(*SHARD, *NODE, *PARENT, *COUNTS).mapInArrow(run, ", ".join(f"{n} long" for n in FOUND))


def _ends(last: DataFrame) -> DataFrame:
    """For each node at which conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in pieces first.  The hash then reads the pieces one after the other, so memory stays
    bounded however many conversations end at one node.
    """
    pieces = last.groupBy(*NODE, F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(F.concat_ws(",", F.sort_array(F.collect_list("conv_id"))).alias("ids"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for d1, d2, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (d1, d2) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (d1, d2), hashlib.sha256(ids.encode())
            yield _hashes(done)
        if node:
            yield _hashes([(*node, state.hexdigest())])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece")
    return ordered.select(*NODE, "ids").mapInArrow(run, "d1 long, d2 long, ends_sha256 string")


def _hashes(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.string()))], [*NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, nulls first, then by ``role`` and ``text``.  A null role
    or text counts as empty, and rows without a ``conv_id`` are left out.  ``conversations`` may name
    conversations (``conv_id``) that have no turn: they end at the root.  No conversations give no rows,
    and other columns are ignored.  Columns:

    * ``conv_id``: the smallest conversation with this beginning; with ``depth``, its number of turns, it names the node;
    * ``parent_conv_id``: the same for the beginning without its last turn, null for the root;
    * ``n_convs``, ``n_children``: conversations and distinct next turns; ``n_leaves``: nodes in the subtree without a next turn;
    * ``saved_tokens``: UTF-8 bytes of text in the subtree that need no second processing, as they are shared;
    * ``ends_sha256``: hash of the ids of the conversations that end here.

    A conversation is put in order by one task, which spills to disk, and its unshared rest is held by one task.
    """
    text = F.coalesce("text", F.lit(""))
    content = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = content.withColumn("depth", F.row_number().over(in_order).cast("long")).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("size"),
        F.xxhash64("depth", "role", "text").alias("k1"), F.xxhash64("text", "depth", "role").alias("k2"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = stored(placed.withColumns({"d1": F.expr("bit_xor(k1)").over(so_far), "d2": F.expr("bit_xor(k2)").over(so_far)}).select(
        "conv_id", "depth", "size", *NODE, F.col("d1").bitwiseXOR(F.col("k1")).alias("p1"), F.col("d2").bitwiseXOR(F.col("k2")).alias("p2")), "conversation-paths")
    ids = paths.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()

    nothing = F.lit(0).cast("long")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        *(nothing.alias(n) for n in NODE), F.lit(0).cast("long").alias("p1"), F.lit(1).cast("long").alias("p2"), nothing.alias("depth"), nothing.alias("size"), "n_convs", "conv_id")
    nodes = stored(paths.groupBy(*NODE).agg(*(F.first(c).alias(c) for c in (*PARENT, "depth", "size")), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
                   .unionByName(root), "trie-nodes")
    total = (nodes.where("depth = 0").select("n_convs").first() or [0])[0]
    is_busy = (F.col("n_convs") > max(LEAST_BUSY, total // BUSY_SHARE)) | (F.col("depth") == 0)
    busy = nodes.where(is_busy)

    tops = paths.join(busy.select(*NODE), NODE, "left_anti").groupBy("conv_id").agg(F.min_by(F.struct(*NODE), "depth").alias("top"))
    below = {name: nothing for name in COUNTS[4:]}
    few = nodes.where(~is_busy).join(tops, "conv_id").withColumns({"s1": F.col("top.d1"), "s2": F.col("top.d2"), **below})
    subtrees = stored(_folded(few.repartition(*SHARD).sortWithinPartitions(*SHARD)), "trie-subtrees")
    sums = subtrees.where("parent_conv_id is null").groupBy(F.col("p1").alias("d1"), F.col("p2").alias("d2")).agg(
        F.count("*").alias("children_below"), F.sum("n_leaves").alias("leaves_below"), F.sum("saved_tokens").alias("saved_below"))
    crown = busy.join(sums, NODE, "left").fillna(0, COUNTS[4:]).withColumns({"s1": nothing, "s2": nothing})
    parents = busy.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("busy_parent"))
    known = subtrees.join(parents, PARENT, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "busy_parent")).select(*FOUND)

    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node"))
    last = ids.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"node.{n}", nothing).alias(n) for n in NODE))
    return known.union(_folded(crown.coalesce(1))).join(_ends(last), NODE, "left").select(
        *FOUND[4:], F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
