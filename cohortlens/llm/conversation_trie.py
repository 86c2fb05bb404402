"""The trie of conversation prefixes, from intervals of sorted conversations.

Conversations are sorted by their turns, so those that share a prefix lie side by side. For each
neighbour pair we take the number of first turns they share. A sparse table of range minima over these
numbers lets every prefix find the ends of its interval on its own, by binary search: as far as no
neighbours share fewer turns than it has.

Tasks do this for blocks of sorted conversations. Only the prefixes of a block's first and last
conversation can go on in other blocks. Their counts are added up afterwards; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.source_mixing import n_words
from cohortlens.llm.work import saved

#: Turns and conversations in a block, about.
BLOCK = 500_000
#: Bytes that stand for a turn: a 128-bit digest of role and text, then the number of words.
WIDTH = 24

_VALUES = [("conv_id", pa.int64()), ("depth", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]
#: side: null for a final node, else 0 or 1 for a prefix of the block's first or last conversation. Final
#: nodes below such a prefix name its side in parent_side.
BLOCKS = pa.schema([*_VALUES, ("parent_conv_id", pa.int64()), ("ends_sha256", pa.string()), ("block", pa.int64()), ("side", pa.int64()), ("parent_side", pa.int64()), ("node", pa.binary()), ("parent_node", pa.binary()), ("words", pa.int64()), ("first_end", pa.int64()), ("ends", pa.binary())])
_SQL = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


class Minima:
    """Minimum of any range of an array, from a table with one row per power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, step = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-step], last[step:]))

    def between(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of values[first..last], both included."""
        level, out = np.frexp(last - first + 1)[1] - 1, np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return out

    def right_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Largest r with values[at + 1..r] all >= least."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row = self.rows[k]
            nearby = np.minimum(at + 1, len(row) - 1)
            at += np.where((at + 1 < len(row)) & (row[nearby] >= least), 1 << k, 0)
        return at

    def left_end(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest l with values[l + 1..at] all >= least."""
        at = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            low = at - (1 << k) + 1
            at -= np.where((low > 0) & (self.rows[k][np.clip(low, 0, len(self.rows[k]) - 1)] >= least), 1 << k, 0)
        return at


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counts[i] - 1 for every i, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """First turns that each conversation shares with the one before; -1 for the first conversation."""
    common = np.minimum(lengths[1:], lengths[:-1])
    place = _within(common)
    same = (turns[np.repeat(starts[:-1], common) + place, :2] == turns[np.repeat(starts[1:], common) + place, :2]).all(axis=1)
    owner = np.repeat(np.arange(len(common)), common)
    np.minimum.at(common, owner[~same], place[~same])
    return np.concatenate([[-1], common])


def _digests(path: np.ndarray) -> list[bytes]:
    """Digest of every prefix of a conversation, the empty one first."""
    running, out = hashlib.md5(usedforsecurity=False), []
    out.append(running.digest())
    for turn in path:
        running.update(turn.tobytes())
        out.append(running.digest())
    return out


def block_nodes(ids: np.ndarray, turns: np.ndarray, lengths: np.ndarray, block: int) -> pa.RecordBatch:
    """All prefixes of a block of sorted conversations, as rows of BLOCKS.

    `turns` has one row of three numbers per turn. Prefixes are listed where they first occur, shorter ones
    first, so the nodes below any node follow it without a gap.
    """
    n, starts = len(ids), np.cumsum(lengths) - lengths
    shared = shared_turns(turns, starts, lengths)
    table = Minima(shared)
    new = lengths - shared
    base = np.cumsum(new) - new
    at = np.repeat(np.arange(n), new)
    depth = shared[at] + 1 + _within(new)
    last = table.right_end(at, depth)
    words = np.where(depth > 0, turns[np.maximum(starts[at] + depth - 1, 0), 2], 0) if len(turns) else np.zeros(len(at), np.int64)
    n_convs, conv_id = last - at + 1, Minima(ids).between(at, last)

    parent = np.arange(len(at)) - 1
    branch = np.flatnonzero((depth == shared[at] + 1) & (depth > 0))
    left = table.left_end(at[branch], depth[branch] - 1)
    parent[branch] = base[left] + depth[branch] - 2 - shared[left]

    final_turns = np.arange(lengths[-1] + 1)
    left = table.left_end(np.full(len(final_turns), n - 1), final_turns)
    chains = [np.arange(lengths[0] + 1), base[left] + final_turns - 1 - shared[left]]
    side = np.full(len(at), -1)
    side[chains[1]], side[chains[0]] = 1, 0

    closed = side < 0
    n_children = np.bincount(parent[closed], minlength=len(at))[: len(at)]
    below = np.append(base, len(at))[last + 1]
    leaves = np.concatenate([[0], np.cumsum(closed & (n_children == 0))])
    saving = np.concatenate([[0], np.cumsum(np.where(closed, (n_convs - 1) * words, 0))])
    own = np.arange(len(at))

    first = np.flatnonzero(~((shared == lengths) & (np.concatenate([[-1], lengths[:-1]]) == lengths)))
    ends = {int(base[i] + new[i] - 1): ids[i:j] for i, j in zip(first, [*first[1:], n], strict=True)}
    nothing = hashlib.sha256().hexdigest()
    hashed = [nothing] * len(at)
    for node, members in ends.items():
        if closed[node]:
            hashed[node] = hashlib.sha256(_listed(members)).hexdigest()

    values = [conv_id, depth, n_convs, n_children, leaves[below] - leaves[own], saving[below] - saving[own]]
    keep = np.flatnonzero(closed)
    above = parent[keep]
    known = side[above] < 0
    rows = [pa.array(v[keep]) for v in values]
    rows += [pa.array(conv_id[above], mask=~known), pa.array([hashed[i] for i in keep], pa.string()), pa.array(np.full(len(keep), block))]
    rows += [pa.nulls(len(keep), pa.int64()), pa.array(side[above], mask=known), *(pa.nulls(len(keep), t) for t in BLOCKS.types[11:])]
    out = [pa.RecordBatch.from_arrays(rows, schema=BLOCKS)]
    for number, (chain, conversation) in enumerate(zip(chains, (0, n - 1), strict=True)):
        keys = _digests(turns[starts[conversation] : starts[conversation] + lengths[conversation]])
        for d, node in enumerate(chain):
            counted = side[node] == number
            members = ends.get(int(node), ids[:0]) if counted else ids[:0]
            row = [int(v[node]) for v in values[:2]] + [int(v[node]) if counted else 0 for v in values[2:]]
            row += [None, None, block, number, None, keys[d], keys[d - 1] if d else None, int(words[node])]
            row += [int(members[0]), _listed(members)] if len(members) else [None, None]
            out.append(pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCKS.types, strict=True)], schema=BLOCKS))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0]


def _listed(members: np.ndarray) -> bytes:
    return ",".join(map(str, members.tolist())).encode()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's sorted conversations into blocks."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def nodes() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        paths = table.column("path").to_pylist()
        lengths = np.array([len(p) // WIDTH for p in paths])
        turns = np.frombuffer(b"".join(paths), ">i8").astype(np.int64).reshape(-1, 3)
        return block_nodes(table.column("conv_id").to_numpy(), turns, lengths, number)

    for batch in batches:
        held.append(batch)
        size += len(batch) + batch.column("path").nbytes // WIDTH
        if size >= BLOCK:
            yield nodes()
            held, size, number = [], 0, number + 1
    if size:
        yield nodes()


def _end_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash lists of ids that come in parts; the parts of a node follow each other."""
    node, running = None, None
    for batch in batches:
        out = []
        for key, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == node:
                running.update(b"," + part)
            else:
                if node is not None:
                    out.append((node, running.hexdigest()))
                node, running = key, hashlib.sha256(part)
        yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], t) for i, t in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])


def _joined_sides(sides: DataFrame) -> DataFrame:
    """Add up the prefixes that blocks have in common: node and the values of the result.

    A prefix that reaches the edge of a block saves tokens, and may be a leaf, only once all blocks are
    counted. One of the conversations that have it hands this on to all shorter prefixes.
    """
    q = F.struct("block", "side")
    nodes = sides.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.first("parent_node").alias("parent_node"), F.first("words").alias("words"), F.min(q).alias("holder"))
    children = nodes.groupBy(F.col("parent_node").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).drop("more")
    own = nodes.select("node", F.col("holder.*"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    upwards = Window.partitionBy("block", "side").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = sides.select("node", "block", "side", "depth").join(own, ["node", "block", "side"], "left")
    handed = handed.select("node", F.sum("leaf").over(upwards).alias("leaves"), F.sum("saving").over(upwards).alias("savings"))
    handed = handed.groupBy("node").agg(F.coalesce(F.sum("leaves"), F.lit(0)).alias("leaves"), F.coalesce(F.sum("savings"), F.lit(0)).alias("savings"))
    parts = sides.where("ends is not null").select("node", "ends", "first_end").repartition("node").sortWithinPartitions("node", "first_end")
    ends = parts.select("node", "ends").mapInArrow(_end_hashes, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(handed, "node").join(ends, "node", "left").join(parents, "parent_node", "left")
    return found.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"), (F.col("saved_tokens") + F.col("savings")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different sequence of first turns, from the empty one on.

    `turns` has conv_id, turn, role and text; two turns are equal if role and text are. Null roles and texts are
    empty, null turns come first, and turns with equal numbers are ordered by their content. `conversations`
    may list further conv_id that have no turns. Rows without a conv_id are left out. No rows give an empty
    result; other columns are ignored.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in the subtree, itself included), saved_tokens (words of last turns that a cache of the subtree's
    prefixes spares: all but one copy of each) and ends_sha256 (hash of the ids, ascending and joined by commas, of
    the conversations that end there). The hash of an id list is one stream by definition, so the list of a
    node passes through one task, in parts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    token = F.concat(digest, F.lpad(F.hex(n_words(text)), 16, "0"))
    items = turns.select("conv_id", F.struct("turn", token.alias("token")).alias("item"))
    if conversations is not None:
        items = items.unionByName(conversations.select("conv_id", F.lit(None).cast(items.schema["item"].dataType).alias("item")))
    whole = items.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    paths = whole.select("conv_id", F.unhex(F.array_join(F.transform("items", lambda i: i["token"]), "")).alias("path"))
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = paths.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = saved(ordered.mapInArrow(_blocks, ", ".join(f"{f.name} {_SQL[f.type]}" for f in BLOCKS)), "trie-blocks")
    sides = found.where("side is not null")
    joined = saved(_joined_sides(sides), "trie-sides")
    columns = [c for c in joined.columns if c != "node"]
    above = sides.select("block", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), "node").join(joined.select("node", F.col("conv_id").alias("found_parent")), "node").drop("node")
    final = found.where("side is null").join(above, ["block", "parent_side", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found_parent"))
    return final.select(*columns).unionByName(joined.select(*columns))
