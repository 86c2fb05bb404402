"""Exact deduplication of new documents against stored snapshots and among themselves.

A snapshot never changes once it is written, so its digests fit a static binary-fuse filter: about
nine bits a document, no false negatives. Digests are dealt into ranges, and each range has its own
small filter. New digests meet the filter of their range first; only positives are joined with the
snapshot's rows, where texts are compared byte by byte. New documents that equal each other are
grouped among themselves and need no snapshot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import mix
from cohortlens.llm.work import saved

#: Digests that meet in one range on average.
RANGE_ROWS = 20_000


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Three places in neighbouring segments for every key."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    inner = [(mix(h + np.uint64(i)) % np.uint64(segment)).astype(np.int64) for i in (1, 2, 3)]
    return np.stack([(first + i) * segment + x for i, x in enumerate(inner)], axis=1)


def _prints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5DEECE66D)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> dict:
    """A binary-fuse filter over distinct unsigned 64-bit keys: seed, segment, segments, prints.

    Keys that are alone in a slot are peeled off, all at once per round, until none is left; the slots
    are then filled in reverse, so that the three slots of a key combine to its 8-bit print.
    """
    n = len(keys)
    segment = 1 << max(4, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    slots_wanted = int(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3)))) + segment
    segments = max(1, -(-slots_wanted // segment))
    for seed in range(1000):
        slots = _slots(keys, seed, segment, segments)
        size, alive, order = (segments + 2) * segment, np.ones(n, bool), []
        while alive.any():
            live = np.flatnonzero(alive)
            count = np.bincount(slots[live].ravel(), minlength=size)
            alone = count[slots[live]] == 1
            free = alone.any(axis=1)
            if not free.any():
                break
            order.append((live[free], slots[live[free], alone[free].argmax(axis=1)]))
            alive[live[free]] = False
        if not alive.any():
            prints, table = _prints(keys), np.zeros(size, np.uint8)
            for rows, own in reversed(order):
                table[own] = 0
                table[own] = prints[rows] ^ np.bitwise_xor.reduce(table[slots[rows]], axis=1)
            return {"seed": seed, "segment": segment, "segments": segments, "prints": table.tobytes()}
    raise ValueError("keys of a filter must be distinct")


def may_contain(fuse: dict, keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter and for about one other key in 256."""
    table = np.frombuffer(fuse["prints"], np.uint8)
    return np.bitwise_xor.reduce(table[_slots(keys, fuse["seed"], fuse["segment"], fuse["segments"])], axis=1) == _prints(keys)


def snapshot_filters(digests: DataFrame, ranges: int) -> DataFrame:
    """One filter per range of a snapshot's distinct `short` digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([{"range": rows["range"].iloc[0], **build_filter(rows["short"].to_numpy().view(np.uint64))}])

    keys = digests.select("short", F.pmod("short", F.lit(ranges)).alias("range")).distinct()
    return keys.groupBy("range").applyInPandas(build, "range long, seed int, segment int, segments int, prints binary")


def _screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(rows) or not len(filters):
        return rows[["short"]].iloc[:0]
    return rows.loc[may_contain(filters.iloc[0].to_dict(), rows["short"].to_numpy().view(np.uint64)), ["short"]]


def screened(incoming: DataFrame, filters: DataFrame, ranges: int) -> DataFrame:
    """The distinct `short` digests of `incoming` that a snapshot may hold."""
    keys = incoming.select("short", F.pmod("short", F.lit(ranges)).alias("range")).distinct()
    return keys.groupBy("range").cogroup(filters.groupBy("range")).applyInPandas(_screen, "short long")


def _digests(documents: DataFrame) -> DataFrame:
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return documents.select("doc_id", digest.alias("digest")).withColumn("short", F.xxhash64("digest"))


def _groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest", "short").agg(F.max("doc_id").alias("keep_id"), F.count("doc_id").alias("group_size"))


def duplicate_groups(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Groups of equal texts over a stored snapshot and a batch of new documents.

    Texts are equal when their bytes are; null counts as empty. Returns for every document of both
    inputs doc_id, keep_id (the largest doc_id of its group), group_size, kept and text_sha256. doc_id
    is unique over both inputs; other columns are ignored. Two empty inputs give no rows.
    """
    old, new = saved(_digests(snapshot), "snapshot"), saved(_digests(incoming), "incoming")
    old_groups, new_groups = _groups(old), _groups(new)
    ranges = 1 + (old.count() + new.count()) // RANGE_ROWS
    positives = screened(new_groups, snapshot_filters(old, ranges), ranges)
    shared = (
        new_groups.join(positives, "short", "left_semi")
        .join(old_groups.select("digest", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size")), "digest")
        .select("digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("group_size") + F.col("old_size")).alias("group_size"))
    )
    groups = (
        old_groups.select("digest", "keep_id", "group_size")
        .union(new_groups.select("digest", "keep_id", "group_size"))
        .union(shared)
        .groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    )
    members = saved(old.union(new).join(groups, "digest").select("doc_id", "digest", "keep_id", "group_size"), "groups")
    return _byte_checked(snapshot.select("doc_id", "text").union(incoming.select("doc_id", "text")), members)


def _byte_checked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Split groups whose texts share a digest but not all bytes."""
    text = F.coalesce("text", F.lit(""))
    copies = members.where("group_size > 1")
    held = saved(texts.join(copies, "doc_id").select("doc_id", "keep_id", text.alias("text")), "copies")
    kept = held.where("doc_id = keep_id").select("keep_id", F.col("text").alias("kept_text"))
    different = saved(held.join(kept, "keep_id").where("text != kept_text").select("doc_id", "text"), "collisions")
    result = members
    if not different.isEmpty():
        again = different.groupBy("text").agg(F.max("doc_id").alias("own_id"), F.count("doc_id").alias("own_size"))
        own = different.join(again, "text").select("doc_id", "own_id", "own_size")
        lost = own.join(members, "doc_id").groupBy("keep_id").agg(F.count("doc_id").alias("lost"))
        result = members.join(own, "doc_id", "left").join(lost, "keep_id", "left")
        size = F.coalesce("own_size", F.col("group_size") - F.coalesce("lost", F.lit(0)))
        result = result.select("doc_id", "digest", F.coalesce("own_id", "keep_id").alias("keep_id"), size.alias("group_size"))
    return result.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
