"""The trie of conversation beginnings: which first turns do conversations share, and what does sharing save?

Conversations are sorted by their turns, so those that begin alike are
neighbours and a trie node is a run of them. In blocks of sorted conversations,
the number of turns shared with the neighbour before (LCP) is put into a sparse
table of range minima. Each beginning searches the two ends of its run in it,
independently of all others. Everything else about a node is a difference of
running sums between these ends.

Runs that reach the edge of a block go on in others. There are at most two per
turn of depth and block, and their sums are added up over the blocks by a key of
the beginning; what two blocks both counted is taken off. So a beginning shared
by any number of conversations needs no task of its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import fresh_dir
from tessera.sources.text import snapshot

KEY_BYTES = 16
NODES = ("block long, key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
         "n_children long, n_leaves long, saved long, own long, at_start boolean, at_end boolean, tip boolean, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, path, sizes)``: a 16-byte key for each turn, joined in order, and the UTF-8 size of each text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * KEY_BYTES)
    rows = turns.select("conv_id", F.struct(F.col("turn"), key.alias("key"), F.octet_length(text).alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.key", "")).alias("path"), F.col("t.size").alias("sizes")))


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4, ... values, by first position."""
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def range_minimum(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last``, both included."""
    level, out = np.frexp((last - first + 1).astype(np.float64))[1] - 1, np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << int(k)) + 1])
    return out


def right_ends(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last row that shares its first ``depth`` turns with ``row``."""
    end = row.copy()
    for k in range(len(table) - 1, -1, -1):
        can = np.flatnonzero(end + 1 < len(table[k]))
        end[can[table[k][end[can] + 1] >= depth[can]]] += 1 << k
    return end


def left_ends(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first row that shares its first ``depth`` turns with ``row``."""
    start = row.copy()
    for k in range(len(table) - 1, -1, -1):
        can = np.flatnonzero(start - (1 << k) >= 0)
        start[can[table[k][start[can] - (1 << k) + 1] >= depth[can]]] -= 1 << k
    return start


def shared_turns(keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    turns = np.diff(start)
    both = np.minimum(turns[1:], turns[:-1])
    row = np.repeat(np.arange(1, len(turns)), both)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((keys[start[row] + turn] != keys[start[row - 1] + turn]).any(axis=1))
    rows, first = np.unique(row[differ], return_index=True)
    lcp = np.concatenate([[-1], both])
    lcp[rows] = turn[differ[first]]
    return lcp


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    digest = hashlib.sha256()
    keys = [digest.digest()[:KEY_BYTES]]
    for at in range(0, len(path), KEY_BYTES):
        digest.update(path[at:at + KEY_BYTES])
        keys.append(digest.copy().digest()[:KEY_BYTES])
    return keys


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def block_nodes(block: int, conv: np.ndarray, paths: pa.Array, sizes: pa.Array) -> pa.RecordBatch:
    """All trie nodes of sorted conversations, as if there were no others."""
    n = len(conv)
    paths = paths.cast(pa.large_binary())
    offsets = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset:paths.offset + n + 1]
    start = (offsets - offsets[0]) // KEY_BYTES
    turns = np.diff(start)
    data = paths.buffers()[2]
    keys = np.frombuffer(data, np.uint64, 2 * int(start[-1]), int(offsets[0])).reshape(-1, 2) if start[-1] else np.empty((0, 2), np.uint64)
    lcp = shared_turns(keys, start)
    table = sparse_table(lcp)

    # A node is where its beginning occurs first: in row order, then by depth, which lists a subtree in one piece.
    new = turns - lcp
    first = _running(new)
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - first[row] + lcp[row] + 1
    end = right_ends(table, row, depth)
    heads = np.flatnonzero(new[1:] > 0) + 1
    above = left_ends(table, heads, lcp[heads])
    parent = np.arange(len(row)) - 1
    parent[first[heads]] = first[above] + lcp[heads] - lcp[above] - 1

    text = _running(sizes.flatten().to_numpy(zero_copy_only=False))
    own = np.where(depth > 0, text[start[row] + depth] - text[start[row] + np.maximum(depth - 1, 0)], 0)
    before = text[start[row] + np.maximum(depth - 1, 0)] - text[start[row]]
    convs = end - row + 1
    all_texts = _running(text[start[1:]] - text[start[:-1]])
    each_once = _running(own)
    closing = _running(np.append(lcp[1:], -1) < turns)
    saved = all_texts[end + 1] - all_texts[row] - convs * before - (each_once[first[end + 1]] - each_once[:-1])

    names = pa.array(conv).cast(pa.string()).to_pylist()
    ends = [""] * len(row)
    runs = np.flatnonzero(new > 0)
    # Conversations equal to the one before add no node; they end where it does.
    for k, following in zip(runs.tolist(), np.append(runs[1:], n).tolist()):
        ends[first[k + 1] - 1] = ",".join(names[k:following])

    at_start, at_end = row == 0, end == n - 1
    edge = at_start | at_end
    left, right = _prefix_keys(paths[0].as_py()), _prefix_keys(paths[n - 1].as_py())
    key = [None] * len(row)
    for k in np.flatnonzero(edge).tolist():
        key[k] = (left if at_start[k] else right)[depth[k]]
    parent_key = [key[p] if p >= 0 else None for p in parent.tolist()]
    conv_id = range_minimum(sparse_table(conv), row, end)
    inner = (parent >= 0) & ~edge[parent]
    columns = [np.full(len(row), block), pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), conv_id,
               pa.array(conv_id[parent], mask=~inner), depth, convs, np.bincount(parent[1:], minlength=len(row)),
               closing[end + 1] - closing[row], saved, own, at_start, at_end, at_end & (depth == turns[-1]), ends]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in NODES.split(", ")])


def _nodes_by_block(batches):
    """Arrow batches of a sorted partition to nodes; blocks are numbered in the order of the sort."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if batch.num_rows:
            yield block_nodes(number, batch["conv_id"].to_numpy(), batch["path"], batch["sizes"])
            number += 1


def _digests(batches):
    """SHA-256 of each key's texts, joined by commas in the order they come in, one text in memory at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if k != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                         names=["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])


def _joined_edges(nodes: DataFrame) -> DataFrame:
    """Nodes at the edge of a block, added up over all blocks."""
    spans = nodes.groupBy("key").agg(F.min("block").alias("first_block"), F.max("block").alias("last_block"))
    block = Window.partitionBy("block")
    again = F.col("first_block") < F.col("block")
    deeper = F.sum(F.when(again, F.col("own")).otherwise(0)).over(block.orderBy(F.col("depth").desc()))
    known_depth = F.max(F.when(again, F.col("depth"))).over(block)
    goes_on = F.max(F.col("tip") & (F.col("last_block") > F.col("block"))).over(block)
    parts = (nodes.join(spans, "key")
             .withColumn("seen_text", F.when(F.col("at_start"), deeper).otherwise(0))
             .withColumn("seen_child", (F.col("at_start") & (F.coalesce(known_depth, F.lit(-1)) > F.col("depth"))).cast("long"))
             .withColumn("open_leaf", (F.col("at_end") & goes_on).cast("long")))
    whole = parts.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"), F.sum(F.col("n_children") - F.col("seen_child")).alias("n_children"),
        F.sum(F.col("n_leaves") - F.col("open_leaf")).alias("n_leaves"),
        F.sum(F.col("saved") + F.col("seen_text")).alias("saved_tokens"))
    rows = nodes.where("ends != ''").select("key", "block", "ends")
    digests = (rows.repartition("key").sortWithinPartitions("key", "block").select("key", "ends")
               .mapInArrow(_digests, "key binary, ends_sha256 string"))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(parents, "parent_key", "left").join(digests, "key", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns in ``turns(conv_id, turn, role, text)``.

    A turn is its role and text, missing ones being empty. A conversation is a
    member of the node of each of its beginnings, the empty one (the root)
    included. Columns: ``conv_id``, the smallest member; ``depth`` in turns;
    ``parent_conv_id``; ``n_convs`` members; ``n_children``; ``n_leaves``, nodes
    without children in the subtree, itself included; ``saved_tokens``, the bytes
    of text in the subtree that need not be stored or read again; ``ends_sha256``,
    a digest of the ids of members that end at the node.

    Turns are ordered by ``turn``, a missing one first, ties by a hash of role and
    text. Rows without a conversation id are left out. ``conversations(conv_id)``
    adds conversations without turns. No conversation, no node. The keys and
    sizes of the turns of one conversation, 20 bytes each, must fit in a task.
    """
    run = fresh_dir(turns.sparkSession, "prefix_trie")
    ordered = conversation_paths(turns, conversations).orderBy("path", "conv_id")
    nodes = snapshot(ordered.mapInArrow(_nodes_by_block, NODES), f"{run}/nodes")
    whole = snapshot(_joined_edges(nodes.where("key is not null")), f"{run}/edges")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    edges = (nodes.where("key is not null").select("block", F.col("key").alias("parent_key"))
             .join(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    inner = (nodes.where("key is null").withColumnRenamed("saved", "saved_tokens")
             .withColumn("ends_sha256", F.sha2("ends", 256)))
    below = inner.where("parent_key is not null").drop("parent_conv_id").join(edges, ["block", "parent_key"])
    return (inner.where("parent_key is null").select(columns).unionByName(below.select(columns))
            .unionByName(whole.select(columns)))
