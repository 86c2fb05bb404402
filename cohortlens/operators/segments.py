"""Customer segments, their stability across periods, and segment descriptions.

Segments are fitted once on the baseline period and then frozen: later periods
are labelled with the same centroids, and stability is the adjusted Rand index
between a person's baseline label and their label in each later period, over
the persons present in both. Only centroids (k small vectors) and fit costs
ever reach the driver; labelling compares batches of rows with all centroids
at once, so no row is paired with every centroid through a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.stats import adjusted_rand, pairs
from cohortlens.operators.features import FEATURES_12, STUDY_CONFIGS

UID = "customer_unique_id"
Centroids = list[list[float]]
#: Vectors in a block, which a task compares with all centroids at once.
BLOCK = 4096
#: Rows nearest to the borders of segments that a pass brings to the driver for each start.
BORDER = 10_000


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with every feature present; segments reject incomplete rows."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return df.where(cond)


def nearest_segment(features: Sequence[str], centroids: Centroids) -> Column:
    """Index of the nearest centroid by Euclidean distance; ties go to the lower index."""
    table = np.array(centroids, dtype=float)

    @F.arrow_udf("int")
    def nearest(*columns: pa.Array) -> pa.Array:
        distances = sum((column.to_numpy(zero_copy_only=False)[:, None] - table[:, j]) ** 2 for j, column in enumerate(columns))
        return pa.array(distances.argmin(axis=1), pa.int32())

    return nearest(*[F.col(f).cast("double") for f in features])


def assign_segments(scaled: DataFrame, features: Sequence[str], centroids: Centroids,
                    keys: Sequence[str] = ("period",)) -> DataFrame:
    """Label every complete row with its nearest centroid."""
    return complete_rows(scaled, features).select(
        *keys, UID, nearest_segment(features, centroids).cast("int").alias("segment"))


def smallest_id_centroids(scaled: DataFrame, features: Sequence[str], k: int,
                          baseline: int = 0) -> Centroids:
    """Baseline vectors of the ``k`` persons with the smallest ids (segment i = i-th smallest).

    A bounded top-k; used to make every label and score reproducible.
    """
    rows = (complete_rows(scaled.where(F.col("period") == baseline), features)
            .orderBy(UID).limit(k).select(*features).collect())
    return [[float(r[f]) for f in features] for r in rows]


@dataclass
class SegmentFit:
    features: list[str]
    centroids: Centroids
    cost: float
    costs: list[float]

    def table(self, spark) -> DataFrame:
        rows = [(i, c) for i, c in enumerate(self.centroids)]
        return spark.createDataFrame(rows, "segment int, centroid array<double>")


def vector_blocks(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """The vectors of ``rows`` in blocks of doubles, which later steps read without unpacking single rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([column.to_numpy() for column in batch.columns])
            blocks = [table[i:i + BLOCK].tobytes() for i in range(0, len(table), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    return rows.select(*[F.col(f).cast("double") for f in features]).mapInArrow(pack, "block binary")


def _squared_distances(rows: np.ndarray, starts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each start, the squared distances of its centroids (down) to the rows (across).

    A single start is compared as exactly as the labels are. Several share one matrix
    product, with errors too small to matter before the last pass.
    """
    if len(starts) == 1:
        yield sum((rows[:, j] - starts[0][:, j:j + 1]) ** 2 for j in range(rows.shape[1]))
        return
    centroids = np.concatenate(starts)
    found = centroids @ (-2 * rows.T)
    found += (centroids ** 2).sum(axis=1)[:, None]
    found += (rows ** 2).sum(axis=1)
    yield from np.split(np.maximum(found, 0, out=found), np.cumsum([len(start) for start in starts])[:-1])


def _collected(blocks: DataFrame, width: int, task: Callable[[Iterator[np.ndarray]], np.ndarray]) -> list[np.ndarray]:
    """What ``task`` makes of the blocks of each partition: one small array from every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = task(np.frombuffer(block.as_buffer()).reshape(-1, width) for batch in batches for block in batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["found"])

    return [np.frombuffer(r[0]) for r in blocks.mapInArrow(run, "found binary").collect()]


def spread_starts(blocks: DataFrame, width: int, k: int, seeds: Sequence[int]) -> list[Centroids]:
    """Up to ``k`` rows for each seed, by k-means++ over all rows: far rows are likelier to be next.

    A row is drawn with a chance in proportion to its squared distance from the rows
    already drawn: an exponential waiting time over that distance is shortest for it.
    One pass draws the next row of all starts.
    """
    drawn: list[np.ndarray] = [np.zeros((0, width)) for _ in seeds]
    for step in range(k):

        def draw(parts: Iterator[np.ndarray], step: int = step) -> np.ndarray:
            first = np.full((len(seeds), 1 + width), np.inf)
            context = TaskContext.get()
            random = np.random.default_rng([*seeds, step, context.partitionId() if context else 0])
            for rows in parts:
                every = _squared_distances(rows, drawn) if step else (np.ones((1, len(rows))) for _ in seeds)
                # What is left of the distance of equal rows is a rounding error.
                least = 1e-12 * np.maximum(1.0, (rows ** 2).sum(axis=1)) if step else 0.0
                for i, distances in enumerate(every):
                    weight = distances.min(axis=0)
                    weight[weight <= least] = 0
                    with np.errstate(divide="ignore"):
                        wait = random.exponential(size=len(rows)) / weight
                    at = wait.argmin()
                    if wait[at] < first[i, 0]:
                        first[i] = wait[at], *rows[at]
            return first

        found = np.stack([x.reshape(len(seeds), -1) for x in _collected(blocks, width, draw)])
        for i, task in enumerate(found[:, :, 0].argmin(axis=0)):
            if np.isfinite(found[task, i, 0]):
                drawn[i] = np.vstack([drawn[i], found[task, i, 1:]])
            elif step:
                # No other row is left: the first one again changes nothing.
                drawn[i] = np.vstack([drawn[i], drawn[i][:1]])
    return [np.unique(rows, axis=0).tolist() for rows in drawn]


def _nearest_totals(blocks: DataFrame, starts: list[np.ndarray], k: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """One pass over all blocks for all ``starts``: totals of the rows nearest to each centroid, and the rows at borders.

    Returns an array by start and centroid: number of rows, cost, distance of the
    farthest row, sums of the features, and the farthest row. Then, for each start, the rows
    that change their segment first when centroids move: how far centroids may move before any
    row beyond these can change, then the segment and the features. Each task sends one small array.
    """
    width = starts[0].shape[1]
    kept = 1 + BORDER // (2 * blocks.sparkSession.sparkContext.defaultParallelism)

    def total(parts: Iterator[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(starts), k, 3 + 2 * width))
        borders = np.full((len(starts), kept, 2 + width), np.inf)
        for rows in parts:
            for i, distances in enumerate(_squared_distances(rows, starts)):
                start, found = starts[i], out[i, :len(starts[i])]
                # Ties go to the lower centroid.
                segment = distances.argmin(axis=0)
                at = segment, np.arange(len(rows))
                own = np.zeros(distances.shape)
                own[at] = 1
                found[:, 0] += own.sum(axis=1)
                found[:, 3:3 + width] += own @ rows
                nearest = distances[at]
                own[at] = nearest
                found[:, 1] += own.sum(axis=1)
                far = own.argmax(axis=1)
                distance = np.where(own.max(axis=1) > 0, ((rows[far] - start) ** 2).sum(axis=1), 0.0)
                farther = distance > found[:, 2]
                found[farther, 2], found[farther, 3 + width:] = distance[farther], rows[far[farther]]
                # A row keeps its segment while no centroid moves by half of what the next one is farther away.
                distances[at] = np.inf
                reach = (np.sqrt(distances.min(axis=0)) - np.sqrt(nearest)) / 2
                close = np.flatnonzero(reach < borders[i, -1, 0])
                both = np.concatenate([borders[i], np.column_stack([reach[close], segment[close], rows[close]])])
                borders[i] = both[np.argsort(both[:, 0], kind="stable")[:kept]]
        return np.concatenate([out.ravel(), borders.ravel()])

    found, size = _collected(blocks, width, total), len(starts) * k * (3 + 2 * width)
    parts = np.stack([x[:size].reshape(len(starts), k, -1) for x in found])
    whole = parts.sum(axis=0)
    farthest = parts[:, :, :, 2].argmax(axis=0)[None, :, :, None]
    for columns in (slice(2, 3), slice(3 + width, None)):
        whole[:, :, columns] = np.take_along_axis(parts[:, :, :, columns], farthest, axis=0)[0]
    borders = []
    for tasks in np.stack([x[size:].reshape(len(starts), kept, -1) for x in found], axis=1):
        # The last row of a task only tells how far its others reach.
        rows = tasks[:, :-1].reshape(-1, 2 + width)
        borders.append(np.column_stack([np.full(len(rows), tasks[:, -1, 0].min()), rows[:, 1:]])[np.isfinite(rows[:, 0])])
    return whole, borders


def _steps_at_borders(before: np.ndarray, totals: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Centroids after all steps in which only rows of ``border`` can change their segment.

    ``totals`` holds the number and the sums of the rows nearest to each centroid of ``before``.
    All other rows are in the segments they would be in after a pass over all rows.
    """
    moved = totals[:, 1:] / totals[:, :1]
    if not len(border):
        return moved
    segment, rows = border[:, 1].astype(int), np.column_stack([np.ones(len(border)), border[:, 2:]])

    def sums(segment: np.ndarray) -> np.ndarray:
        return (segment == np.arange(len(before))[:, None]).astype(float) @ rows

    others, columns = totals - sums(segment), np.asfortranarray(border[:, 2:])
    while np.sqrt(((moved - before) ** 2).sum(axis=1)).max() < border[0, 0]:
        nearest = next(_squared_distances(columns, [moved])).argmin(axis=0)
        now = others + sums(nearest)
        if (nearest == segment).all() or now[:, 0].min() < 0.5:
            break
        segment, moved = nearest, now[:, 1:] / now[:, :1]
    return moved


def settle_starts(blocks: DataFrame, starts: Sequence[Centroids], k: int, max_steps: int = 300) -> list[tuple[float, Centroids]]:
    """Move centroids until each is the mean of its nearest rows, with ``k`` segments and none empty.

    While segments are missing or empty, the rows farthest from their centroids
    become centroids of their own, at most one from each segment at a time.
    Only then do all centroids move to the means of their rows. Either step
    lowers the cost, so this ends. With fewer than ``k`` distinct rows, fewer
    centroids are left. One pass over the blocks moves all starts, and those that
    stand still drop out. Late steps move centroids so little that only rows at the
    borders of segments can change, so one pass serves many of them; a start only
    stands still after a pass over all rows. Returns the cost and the centroids of each.
    """
    settled = [(float("inf"), np.array(start, dtype=float)) for start in starts]
    moving = list(range(len(starts)))
    for _ in range(max_steps):
        if not moving:
            break
        found, borders = _nearest_totals(blocks, [settled[i][1] for i in moving], k)
        width, going_on = settled[0][1].shape[1], []
        for i, totals, border in zip(moving, found, borders, strict=True):
            before, full = settled[i][1], totals[:, 0] > 0
            distance, far = totals[:, 2], totals[:, 3 + width:]
            apart = np.flatnonzero(distance > 1e-18 * np.maximum(1.0, (far ** 2).sum(axis=1)))
            apart = apart[np.argsort(-distance[apart], kind="stable")][:k - full.sum()]
            if len(apart):
                moved = np.concatenate([before[full[:len(before)]], far[apart]])
            else:
                moved = totals[full, 3:3 + width] / totals[full, :1]
            if moved.shape != before.shape or not np.allclose(moved, before, rtol=1e-12, atol=1e-12):
                going_on.append(i)
                if not len(apart) and full[:len(before)].all():
                    moved = _steps_at_borders(before, totals[full][:, [0, *range(3, 3 + width)]], border)
            settled[i] = float(totals[:, 1].sum()), moved
        moving = going_on
    return [(cost, centroids.tolist()) for cost, centroids in settled]


def fit_segments(scaled: DataFrame, features: Sequence[str] = FEATURES_12, k: int = 12,
                 seed: int = 42, restarts: int = 10, baseline: int = 0,
                 max_iter: int = 300) -> SegmentFit:
    """K-means on the baseline period, keeping the cheapest of ``restarts`` starts.

    Each start is drawn by k-means++ (seeds from ``seed`` on) and is run to a fixed
    point with ``k`` full segments. All starts are drawn and move together, so
    a step reads the vectors once, however many starts there are.
    Segments are numbered in ascending lexicographic order of centroid. With fewer
    than ``k`` distinct rows, the last centroid is repeated and stays empty.
    """
    features = list(features)
    base = complete_rows(scaled.where(F.col("period") == baseline), features)
    # One period may be saved in few files, so its rows are dealt out to all cores. Every task
    # sends its totals to the driver in each step, so there are only a few for each core.
    tasks = 2 * scaled.sparkSession.sparkContext.defaultParallelism
    blocks = vector_blocks(base.select(*features).repartition(tasks), features).persist()
    try:
        starts = spread_starts(blocks, len(features), k, range(seed, seed + restarts))
        results = settle_starts(blocks, starts, k, max_iter)
        costs = [r[0] for r in results]
        best = min(range(len(results)), key=lambda i: (costs[i], i))
        cost, centroids = settle_starts(blocks, [sorted(results[best][1])], k, max_iter)[0]
        centroids = sorted(centroids)
        centroids += centroids[-1:] * (k - len(centroids))
        costs[best] = min(cost, costs[best])
    finally:
        blocks.unpersist()
    return SegmentFit(features, centroids, costs[best], costs)


def segment_sizes(scaled: DataFrame, fit: SegmentFit, baseline: int = 0) -> DataFrame:
    """Fitted centroids with the number of baseline rows nearest to each."""
    labels = assign_segments(scaled.where(F.col("period") == baseline), fit.features,
                             fit.centroids)
    sizes = labels.groupBy("segment").agg(F.count(F.lit(1)).alias("size"))
    return (fit.table(scaled.sparkSession).join(sizes, "segment", "left")
            .select("segment", "centroid",
                    F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size")))


def baseline_cohort(scaled: DataFrame, baseline: int = 0) -> DataFrame:
    """Rows of persons who also have a row in the baseline period."""
    base = scaled.where(F.col("period") == baseline).select(UID).distinct()
    return scaled.join(base, UID, "left_semi")


def adjusted_rand_index(labels_a: DataFrame, labels_b: DataFrame,
                        by: Sequence[str] = ("period",)) -> DataFrame:
    """Agreement of two labelings of the same persons, per ``by`` group.

    ``labels_a`` is ``(uid, segment)``; ``labels_b`` is ``(by, uid, segment)``.
    They are aligned by person (inner join); only the k-by-k contingency counts
    per group are aggregated further.
    """
    by = list(by)
    cells = (labels_b.select(*by, UID, F.col("segment").alias("sb"))
             .join(labels_a.select(UID, F.col("segment").alias("sa")), UID)
             .groupBy(*by, "sa", "sb").agg(F.count(F.lit(1)).alias("c")))
    s = cells.groupBy(*by).agg(F.sum(pairs(F.col("c"))).alias("s"),
                               F.sum("c").alias("n"))
    a = (cells.groupBy(*by, "sa").agg(F.sum("c").alias("r"))
         .groupBy(*by).agg(F.sum(pairs(F.col("r"))).alias("a")))
    b = (cells.groupBy(*by, "sb").agg(F.sum("c").alias("r"))
         .groupBy(*by).agg(F.sum(pairs(F.col("r"))).alias("b")))
    return s.join(a, by).join(b, by).select(
        *by, F.col("n").cast("long").alias("n"),
        adjusted_rand(F.col("s"), F.col("a"), F.col("b"), F.col("n")).alias("ari"))


def stability_from_centroids(scaled: DataFrame, features: Sequence[str], centroids: Centroids,
                             baseline: int = 0) -> DataFrame:
    """``(period, n, ari)``: frozen-centroid labels of each period against the baseline's."""
    labels = assign_segments(scaled, features, centroids)
    base = labels.where(F.col("period") == baseline).select(UID, "segment")
    return adjusted_rand_index(base, labels, ["period"]).select(
        F.col("period").cast("int").alias("period"), "n", "ari")


def segment_stability(scaled: DataFrame, features: Sequence[str] = FEATURES_12, k: int = 12,
                      seed: int = 42, restarts: int = 10, baseline: int = 0,
                      fit: SegmentFit | None = None) -> tuple[DataFrame, SegmentFit]:
    """Fit on the baseline (or take ``fit``), then score every period against it."""
    fit = fit or fit_segments(scaled, features, k, seed, restarts, baseline)
    return stability_from_centroids(scaled, fit.features, fit.centroids, baseline), fit


def stability_sweep(scaled: DataFrame, configs=STUDY_CONFIGS, seed: int = 42,
                    restarts: int = 10, baseline: int = 0) -> DataFrame:
    """Segment stability for each ``(name, features, k)`` configuration."""
    out = None
    for name, feats, k in configs:
        stab, _ = segment_stability(scaled, feats, k, seed, restarts, baseline)
        tagged = stab.select(F.lit(name).alias("config"), F.lit(k).cast("int").alias("k"),
                             "period", "n", "ari")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def segment_stability_fixed(scaled: DataFrame, configs=STUDY_CONFIGS,
                            baseline: int = 0) -> DataFrame:
    """Stability per configuration with the smallest-id centroids: fully reproducible."""
    out = None
    for name, feats, k in configs:
        cents = smallest_id_centroids(scaled, feats, k, baseline)
        stab = stability_from_centroids(scaled, feats, cents, baseline)
        tagged = stab.select(F.lit(name).alias("config"), F.lit(k).cast("int").alias("k"),
                             "period", "n", "ari")
        out = tagged if out is None else out.unionByName(tagged)
    return out


def retrain_horizon(stability: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per configuration, the first period whose agreement falls below ``threshold``."""
    first = F.min(F.when(F.col("ari") < threshold,
                         F.struct(F.col("period").alias("p"), F.col("ari").alias("a"))))
    return stability.groupBy("config").agg(first.alias("_f")).select(
        "config", F.col("_f.p").cast("int").alias("period"), F.col("_f.a").alias("ari"))


def segment_profiles(labels: DataFrame, unscaled: DataFrame,
                     features: Sequence[str] = FEATURES_12) -> DataFrame:
    """Per period and segment: size, share of the period's labelled rows, mean of each feature."""
    sizes = labels.groupBy("period", "segment").agg(F.count(F.lit(1)).alias("size"))
    totals = labels.groupBy("period").agg(F.count(F.lit(1)).alias("_tot"))
    joined = labels.join(unscaled.select("period", UID, *features), ["period", UID])
    means = (joined.select("period", "segment", *[F.col(f).cast("double").alias(f)
                                                  for f in features])
             .unpivot(["period", "segment"], list(features), "feature", "value")
             .groupBy("period", "segment", "feature").agg(F.avg("value").alias("mean")))
    return (means.join(sizes, ["period", "segment"]).join(F.broadcast(totals), "period")
            .select("period", "segment", "feature", F.col("size").cast("long").alias("size"),
                    (F.col("size") / F.col("_tot")).alias("share"), "mean"))


def segment_migration(labels: DataFrame, baseline: int = 0) -> DataFrame:
    """Persons labelled in the baseline and a later period, counted by (from, to) segment."""
    base = labels.where(F.col("period") == baseline).select(
        UID, F.col("segment").alias("from_segment"))
    later = labels.where(F.col("period") != baseline).select(
        "period", UID, F.col("segment").alias("to_segment"))
    return (later.join(base, UID).groupBy("period", "from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_count_scan(scaled: DataFrame, features: Sequence[str] = FEATURES_12,
                       ks: Sequence[int] = (9, 12), seed: int = 42, restarts: int = 10,
                       baseline: int = 0) -> DataFrame:
    """Stability and baseline fit cost for each cluster count in ``ks``."""
    out = None
    for k in ks:
        stab, fit = segment_stability(scaled, features, k, seed, restarts, baseline)
        tagged = stab.select(F.lit(k).cast("int").alias("k"), "period", "n", "ari",
                             F.lit(float(fit.cost)).cast(T.DoubleType()).alias("cost"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def segment_retention(labels: DataFrame, baseline: int = 0) -> DataFrame:
    """Per later period and baseline segment, the share of its members still in it.

    Members are baseline persons also labelled in the period; ``stayed`` counts
    those with the same segment as in the baseline. Built on the migration
    counts, so the person-level join happens once and the rest is a small
    aggregation of (period, from, to) cells.
    """
    moves = segment_migration(labels, baseline)
    same = F.col("from_segment") == F.col("to_segment")
    return (
        moves.groupBy("period", F.col("from_segment").alias("segment")).agg(
            F.sum("customers").alias("members"),
            F.coalesce(F.sum(F.when(same, F.col("customers"))), F.lit(0)).alias("stayed"),
        )
        .select("period", "segment", F.col("members").cast("long"),
                F.col("stayed").cast("long"),
                (F.col("stayed") / F.col("members")).alias("stayed_share"))
    )
