"""A mixture of whole documents in which every source holds its target share of the words.

Each source has a rate, the copies that every one of its documents should have on average. The documents
of a source stand in the order of their sizes, and the rates are summed up along it from one random
offset. A document is taken once for every whole number that the sum passes at it. Neighbours have about
the same size, so the words taken come close to the target whichever documents the offset picks. Where one
copy more or less of a single document brings a source closer still, that copy is added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.work import saved

#: Random offsets tried for every source; the one that comes nearest to the target counts.
OFFSETS = 16


def n_words(text: Column) -> Column:
    """Words of a text, divided by white space of ASCII; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Give the sources, in code-point order with null last, these weights in turn: source, weight."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.lit(list(weights)), place % len(weights)).cast("double").alias("weight"))


def source_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Share all words among the sources by weight, none above `most` times its own size.

    `sources` has one row for each source: source, source_size, weight (above 0). What a source cannot take is
    shared by the others, so there is one level such that every source gets the lesser of its limit and
    level x weight. Assuming that the sources with the tightest limits, and no others, are full gives a level
    that is never too high, and the right one for the right number of them. Adds target.
    """
    limit, everyone = F.col("source_size") * most, Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everyone) - full) / others)
    target = F.least(limit.cast("double"), F.max("level").over(everyone) * F.col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def _placed(sizes: DataFrame) -> DataFrame:
    """Add place, the number of documents of the same source before each, by size and then doc_id.

    A global sort numbers the rows of its partitions; only the counts of partitions are summed up.
    """
    ordered = saved(sizes.orderBy("source", "size", "doc_id").withColumn("row", F.monotonically_increasing_id()), "ordered-sizes")
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("source", "part").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_row")).alias("shift"))
    joined = ordered.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return joined.select(*sizes.columns, (F.col("row") + F.col("shift")).alias("place"))


def _copies(place: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers passed by offset + rate x places at this place. Decimals keep large places exact."""
    rate, place = rate.cast("decimal(20,18)"), place.cast("decimal(16,0)")
    return (F.floor((place + 1) * rate + offset) - F.floor(place * rate + offset)).cast("long")


def plan_mixture(documents: DataFrame, weights: DataFrame | None = None, most: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often the mixture takes every document: doc_id, source, size, source_size, target, copies.

    Sizes are words. `weights` has source and weight; without it, cycled_weights gives them. No document is
    taken more than `most` times, and the same documents always give the same plan. Null and blank texts have
    size 0; a null source is a source of its own. Repeated rows count like different documents. An empty table
    gives an empty plan. Needs doc_id, source and text; other columns are ignored.
    """
    sizes = saved(documents.select("doc_id", "source", n_words(F.col("text")).alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (cycled_weights(sources) if weights is None else weights).select(F.col("source").alias("of"), "weight")
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = source_targets(sources, most).select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    placed = _placed(sizes).join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    offsets = [(F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(10**9)) / F.lit(10**9)).cast("decimal(9,9)") for i in range(OFFSETS)]
    taken = [F.sum(F.col("size") * _copies(F.col("place"), F.col("rate"), offset)) for offset in offsets]
    misses = placed.groupBy("source").agg(F.array_min(F.array(*(F.struct(F.abs(t - F.first("target")).alias("miss"), F.lit(i).alias("i"), (t - F.first("target")).alias("excess")) for i, t in enumerate(taken)))).alias("best"))
    chosen = misses.select(F.col("source").alias("of"), F.get(F.array(*offsets), F.col("best.i")).alias("offset"), "best.excess")
    planned = placed.join(chosen, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("copies", _copies(F.col("place"), F.col("rate"), F.col("offset")))
    return _corrected(planned, most).select("doc_id", "source", "size", "source_size", "target", "copies")


def _corrected(planned: DataFrame, most: int) -> DataFrame:
    """Take one copy less, or more, of the document of each source whose size is nearest to the excess, if that helps."""
    off = F.abs(F.abs("excess") - F.col("size"))
    possible = F.when(F.col("excess") > 0, F.col("copies") > 0).otherwise(F.col("copies") < most)
    best = planned.where(possible & (off < F.abs("excess"))).groupBy("source").agg(F.min(F.struct(off.alias("off"), "place")).alias("best"))
    rows = planned.join(best.select(F.col("source").alias("of"), F.col("best.place").alias("changed")), F.col("source").eqNullSafe(F.col("of")), "left")
    change = F.when(F.col("place") == F.col("changed"), -F.signum("excess").cast("long")).otherwise(0)
    return rows.withColumn("copies", F.col("copies") + change)


def mix(documents: DataFrame, weights: DataFrame | None = None, most: int = 3, seed: int = 7) -> DataFrame:
    """The mixture itself: every document as often as plan_mixture takes it, with all its columns.

    Needs unique doc_id; documents without one are left out.
    """
    plan = plan_mixture(documents, weights, most, seed).where("copies > 0").select("doc_id", F.sequence(F.lit(1), "copies").alias("each"))
    rows = documents.select("doc_id", F.struct("*").alias("document")).join(plan, "doc_id")
    return rows.select("document", F.explode("each")).select("document.*")
