"""The tree of shared conversation beginnings, with what a model saves by reading each beginning once.

A node is a distinct sequence of first turns. Conversations are reduced to numbers for their turns and
dealt to tasks by ranges of these sequences. A task sorts its share as padded matrices of turn numbers.
Column by column, a conversation that differs from the one before it starts new nodes; everything said
of a node is then a sum or minimum over neighbouring rows, taken for all nodes of a depth at once.

All these figures add up over tasks as well. A task is told how many turns its first conversation
shares with the one before it, in another task, and its last one with the one after it. The few nodes
that lie across such a border are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.texts import mix
from riskframe.sources.workspace import checkpointed, stored

#: Turns that a task should sort at once; it takes about 100 bytes for each.
TURNS_PER_TASK = 2_000_000
_FIRST_WIDTH = 16
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends string, node long, parent long, shared boolean, part int"
)
_ADDED_UP = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "node long, parent long, ends_sha256 string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_lists(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``turns`` and ``words``: a number for each turn in order, and its words.

    Equal turns (role and text) have equal numbers, of 63 bits.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    number = F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("number")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
    place = [F.col("turn").isNotNull().alias("known"), F.col("turn").cast("long").alias("turn"), role.alias("role")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(*place, number, words).alias("t"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    lists = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return lists.select("conv_id", F.col("t.number").alias("turns"), F.col("t.words").alias("words"))


def _shared(one: str, two: str) -> Column:
    """How many first turns two sequences share; -1 if one of them is null."""
    differs = F.array_position(F.zip_with(one, two, lambda a, b: a.eqNullSafe(b)), False)
    return F.coalesce(F.when(differs == 0, F.size(one)).otherwise(differs - 1), F.lit(-1)).cast("long")


def _padded(ids: np.ndarray, bounds: np.ndarray, rows: np.ndarray, at: int, width: int) -> np.ndarray:
    """Turns ``at`` to ``at + width`` of some sequences, filled up with -1."""
    place = bounds[rows, None] + at + np.arange(width)
    inside = place < bounds[rows + 1, None]
    return np.where(inside, ids[np.where(inside, place, 0)], -1)


def _blocks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Column ranges that get wider, so that one long sequence doesn't make the matrix of all wide."""
    at, width = 0, _FIRST_WIDTH
    while at < lengths.max(initial=0):
        yield at, width
        at, width = at + width, at + width


def in_order(ids: np.ndarray, bounds: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of sequences, and how many turns each shares with the one before it in that order."""
    lengths = np.diff(bounds)
    rank = np.zeros(len(lengths), dtype=np.int64)
    for at, width in _blocks(lengths):
        rows = np.flatnonzero(lengths > at)
        matrix = _padded(ids, bounds, rows, at, width)
        order = np.lexsort((*matrix.T[::-1], rank[rows]))
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1) | (np.diff(rank[rows[order]]) != 0)
        own = np.zeros(len(lengths), dtype=np.int64)
        own[rows[order]] = np.cumsum(new)
        order = np.lexsort((own, rank))
        steps = (np.diff(rank[order], prepend=0) != 0) | (np.diff(own[order], prepend=0) != 0)
        rank[order] = np.cumsum(steps)
    order = np.lexsort((tie, rank))

    shared = np.zeros(len(order), dtype=np.int64)
    shorter = np.minimum(lengths[order][1:], lengths[order][:-1])
    open_pairs = np.arange(1, len(order))
    for at, width in _blocks(lengths):
        open_pairs = open_pairs[(shared[open_pairs] == at) & (shorter[open_pairs - 1] > at)]
        one, two = (_padded(ids, bounds, order[open_pairs - k], at, width) for k in (0, 1))
        changed = np.logical_or.accumulate(one != two, axis=1) | (one < 0)
        shared[open_pairs] += width - changed.sum(axis=1)
    return order, shared


def _nodes(conv: np.ndarray, ids: np.ndarray, words: np.ndarray, bounds: np.ndarray, before: int, after: int, part: int):
    """A record batch of the nodes of each depth, from all sequences of one task."""
    order, shared = in_order(ids, bounds, conv)
    shared[0] = before
    conv, first, length = conv[order], bounds[:-1][order], np.diff(bounds)[order]
    leaf = np.append(shared[1:], after) < length
    read = np.concatenate([[0], np.cumsum(words)])
    # Conversations that end at the same node follow one another, in the order of their numbers.
    heads = np.flatnonzero((shared < length) | (np.arange(len(conv)) == 0))
    ends = np.full(len(conv), "", dtype=object)
    ends[heads] = [",".join(map(str, g)) for g in np.split(conv, heads[1:])]

    state = np.zeros(len(conv), dtype=np.uint64)
    above = np.zeros(len(conv), dtype=np.int64)
    above_known = np.ones(len(conv), dtype=bool)
    rows = np.arange(len(conv))
    for depth in range(int(length.max()) + 1):
        rows = rows[length[rows] >= depth]
        parent = state[rows]
        if depth:
            state[rows] = mix(parent * _STEP + ids[first[rows] + depth - 1].astype(np.uint64))
        starts = np.flatnonzero((shared[rows] < depth) | (np.arange(len(rows)) == 0))
        last = np.append(starts[1:], len(rows)) - 1
        total = lambda x: np.add.reduceat(x.astype(np.int64), starts)
        least = np.minimum.reduceat(conv[rows], starts)
        # Words of the turns from this depth on that the conversation before has as well.
        again = np.where(shared[rows] >= depth, read[first[rows] + np.maximum(shared[rows], 0)] - read[first[rows] + max(depth - 1, 0)], 0)
        top = rows[starts]
        across = ((top == 0) & (before >= depth)) | ((rows[last] == len(conv) - 1) & (after >= depth))
        yield pa.RecordBatch.from_arrays([
            pa.array(least),
            pa.array(np.full(len(starts), depth)),
            pa.array(above[top], mask=~above_known[top] | (depth == 0)),
            pa.array(np.diff(np.append(starts, len(rows)))),
            pa.array(total((length[rows] > depth) & (shared[rows] <= depth))),
            pa.array(total(leaf[rows])),
            pa.array(total(again)),
            pa.array(np.where(length[top] == depth, ends[top], "").tolist(), pa.string()),
            pa.array(state[top].view(np.int64)),
            pa.array(parent[starts].view(np.int64)),
            pa.array(across),
            pa.array(np.full(len(starts), part, dtype=np.int32)),
        ], names=[f.split()[0] for f in _NODES.split(", ")])
        above[rows] = np.repeat(least, last - starts + 1)
        above_known[rows] = np.repeat(~across, last - starts + 1)


def _nodes_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    column = lambda name: table.column(name).combine_chunks()
    lists = column("turns")
    bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    flat = [np.append(x.flatten().to_numpy(zero_copy_only=False), 0)[:-1].astype(np.int64) for x in (lists, column("words"))]
    edge = [table.column(c)[0].as_py() for c in ("before", "after", "part")]
    yield from _nodes(column("conv_id").to_numpy(), *flat, bounds, *edge)


def _added_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each node that several tasks have parts of; the parts follow one another in order."""
    names = [f.split()[0] for f in _ADDED_UP.split(", ")]
    node, digest = None, None
    for frame in frames:
        done = []
        for row in frame.to_dict("records"):
            if node and (row["node"], row["depth"]) == (node["node"], node["depth"]):
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += row[c]
            else:
                if node:
                    done.append(node | {"ends_sha256": digest.hexdigest()})
                node, digest, comma = row, hashlib.sha256(), b""
            if row["ends"]:
                digest.update(comma + row["ends"].encode())
                comma = b","
        if done:
            yield pd.DataFrame(done, columns=names)
    if node:
        yield pd.DataFrame([node | {"ends_sha256": digest.hexdigest()}], columns=names)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns are taken in the order
    of ``turn``, null first, then of role; a null role or text is an empty one, and a repeated row is a turn
    of its own. ``members`` names conversations by ``conv_id`` that count even if they have no turns. Rows
    without a ``conv_id`` are left out; without conversations there are no nodes. Other columns are ignored.

    Returns ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (that of the node
    above), ``n_convs``, ``n_children``, ``n_leaves`` (nodes below it, or itself, that go no further),
    ``saved_tokens`` (words that needn't be read again if each node of the subtree is read once) and
    ``ends_sha256`` (of the numbers of the conversations that end here, ascending, joined by commas).

    A single conversation must fit in a task, at 24 bytes a turn. Numbers of conversations that end at a
    node are hashed as a stream, however many there are.
    """
    lists = stored(turn_lists(turns, members), "turn-lists")
    spark = lists.sparkSession
    total = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // turns_per_task))
    dealt = checkpointed(lists.repartitionByRange(tasks, "turns", "conv_id").withColumn("part", F.spark_partition_id()))

    by_part = Window.orderBy("part")  # one row for each partition
    edges = dealt.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    edges = edges.select("part", "low", "high", F.lag("high").over(by_part).alias("previous"), F.lead("low").over(by_part).alias("next"))
    edges = edges.select("part", _shared("previous", "low").alias("before"), _shared("high", "next").alias("after"))
    nodes = stored(dealt.join(F.broadcast(edges), "part").mapInArrow(_nodes_of_task, _NODES), "trie-nodes")

    parts = nodes.where("shared").repartition("node", "depth").sortWithinPartitions("node", "depth", "part")
    across = stored(parts.drop("parent_conv_id", "shared").mapInPandas(_added_up, _ADDED_UP), "trie-border-nodes")
    inner = nodes.where("NOT shared").withColumn("ends_sha256", F.sha2("ends", 256))
    names = across.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_conv_id IS NULL").drop("parent_conv_id").select(across.columns).union(across)
    named = below.join(names, ["parent", "depth"], "left")
    return inner.where("parent_conv_id IS NOT NULL").select(COLUMNS).union(named.select(COLUMNS))
