"""Links between similar items that share buckets, and connected components of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.work import saved

#: Edges that a task connects at a time, and about as many as it reads.
CHUNK = 1_000_000


def smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids connected by the edges (u, v), without the smallest of each component, and that smallest id."""
    ids, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    low, (a, b) = np.arange(len(ids)), np.split(at, 2)
    while (low[a] != low[b]).any():
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, low[a], least)
        np.minimum.at(low, low[b], least)
        while (low != low[low]).any():
            low = low[low]
    moved = low != np.arange(len(ids))
    return ids[moved], ids[low[moved]]


def _connected_by_task(edges: DataFrame, chunk: int) -> DataFrame:
    """Replace the edges that a task reads together by stars around the smallest ids; no more edges than before."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= chunk:
                yield stars(held)
                held, size = [], 0
        if held:
            yield stars(held)

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        u, v = (np.concatenate([batch.column(i).to_numpy() for batch in held]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_reachable(u, v)], names=["u", "v"])

    return edges.coalesce(1 + edges.count() // chunk).mapInArrow(connect, "u long, v long").distinct()


def components(links: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The smallest id that every linked item can reach: id, component; the smallest ids have no row themselves.

    `links` has long columns a and b and is read twice. In every round, tasks first connect the edges they
    read, up to `chunk` at a time. Large-star and small-star steps then join what different tasks found: each
    only moves edges towards the smallest neighbour, so their number never grows and a component of any size
    takes a logarithmic number of rounds. Every round is written to the shared folder.
    """
    edges = saved(_connected_by_task(links.select("a", "b"), chunk), "links")
    while not _are_stars(edges):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        moved = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e")).select("e.u", "e.v")
        edges = saved(_connected_by_task(saved(moved.where("u > v").distinct(), "moved"), chunk), "links")
    return edges.toDF("id", "component")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every u has a single edge and no v is the u of another: then each v is the smallest of its component."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("end")).select("end.*")
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > least").count() == 0


def shared_rows(buckets: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of buckets that hold several items: bucket, id, weight and the sketch of the item.

    `buckets` has long columns bucket and id, `items` has id and sketch. Items that share many large buckets
    weigh most: they are central to their group, so most of its copies are similar to them.
    """
    shared = buckets.groupBy("bucket").agg(F.count("id").alias("size")).where("size > 1")
    rows = saved(buckets.join(shared, "bucket"), "shared")
    weights = rows.groupBy("id").agg(F.sum("size").alias("weight"))
    return rows.select("bucket", "id").join(weights.join(items, "id"), "id").select("bucket", "id", "weight", "sketch")


def unsettled(rows: DataFrame, groups: DataFrame | None, promising: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Rows, with their component, of the buckets whose items are not all connected.

    `groups` comes from components. Without it, components stay as they are; at the start every item is its own.
    `promising` may first drop rows that cannot be similar to any of another component in their bucket.
    """
    if groups is not None:
        rows = rows.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    elif "component" not in rows.columns:
        rows = rows.withColumn("component", F.col("id"))
    if promising is not None:
        rows = promising(saved(rows, "labelled"))
    open_ = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return saved(rows.join(open_.select("bucket"), "bucket", "left_semi"), "buckets")


def group_in_buckets(
    rows: DataFrame,
    plausible: Callable[[Column, Column], Column],
    confirm: Callable[[DataFrame], DataFrame],
    groups: DataFrame | None = None,
    promising: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Components of similar items that share a bucket, as components gives them; None if no items are similar.

    `rows` comes from shared_rows. `plausible` tells from two sketches, inside the join, whether items can be
    similar at all. `confirm` keeps the truly similar rows of a frame of pairs (a, b). `groups` are the
    components known before, and `promising` is as in unsettled.

    Instead of all pairs of a bucket, each round compares its items with a few centres and then retires
    the centres. Items already connected are not compared again, and a bucket is done when its items form
    one component, so a large group of near copies costs about one comparison per copy. The rounds end
    only when no unconnected items are left to compare, so no link between components is missed; each
    round takes 64 times as many centres as the last. New links join the components found so far, so no
    round goes through older links again.
    """
    rows, centres = unsettled(rows, groups, promising), 1
    while not rows.isEmpty():
        slot = F.pmod(F.xxhash64("id", F.lit(centres)), F.lit(centres))
        rank = F.struct("weight", (-F.col("id")).alias("minus_id"), F.col("component").alias("centre_component"), F.col("sketch").alias("centre_sketch"))
        picked = rows.groupBy("bucket", slot.alias("slot")).agg(F.max(rank).alias("top"))
        picked = picked.select("bucket", (-F.col("top.minus_id")).alias("centre"), "top.centre_component", "top.centre_sketch")
        worth = (F.col("component") != F.col("centre_component")) & plausible(F.col("sketch"), F.col("centre_sketch"))
        pairs = rows.alias("r").join(picked.alias("p"), (F.col("r.bucket") == F.col("p.bucket")) & worth)
        pairs = pairs.select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()
        found = saved(confirm(pairs), "confirmed")
        rows = rows.join(picked.select("bucket", F.col("centre").alias("id")), ["bucket", "id"], "left_anti")
        if found.isEmpty():
            rows = unsettled(rows, None, promising)
        else:
            groups = components(found if groups is None else found.union(groups))
            rows = unsettled(rows, groups, promising)
        centres *= 64
    return groups
