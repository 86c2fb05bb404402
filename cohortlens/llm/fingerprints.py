"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

A short text may have no hash there; it keeps its smallest one, so only texts without words have none.

Because the threshold is the same for all documents, fingerprints can be merged by union and compared
by containment even when one document is a thousand times longer than the other. Everything here is
a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of the hash range that is kept.
FRACTION = 0.25


def sketch(text: Column, words: int = 5, fraction: float = FRACTION) -> Column:
    """Sorted distinct retained hashes of a text's word shingles; empty for a null or blank text.

    Every word ends one shingle of up to `words` words, so texts of fewer words have shingles too.
    """
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")
    hashes = F.transform(parts, lambda w: F.xxhash64(w))

    def kept(ids: Column) -> Column:
        grams = F.transform(ids, lambda h, i: F.xxhash64(h, *(F.get(ids, i - F.lit(k)) for k in range(1, words))))
        return F.transform(F.array(grams), lowest)[0]

    def lowest(grams: Column) -> Column:
        limit = int(-(2**63) + fraction * 2**64)
        below = F.filter(grams, lambda g: g < F.lit(limit).cast("long"))
        # The smallest hash is among those below the limit, if there are any.
        return F.array_sort(F.array_distinct(F.array_compact(F.concat(below, F.array(F.array_min(grams))))))

    # One-element transforms bind the hashes to names, so that they are computed once.
    return F.transform(F.array(hashes), kept)[0]


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches; two texts without words are alike (1), one is not (0)."""
    common, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(common / F.greatest(total - common, F.lit(1)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second one has; a text without words has 0.

    A text too short for a hash below the limit is found only in texts with the same smallest hash.
    """
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0)), F.lit(0.0))


def as_text(hashes: Column) -> Column:
    """A sketch as one string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(documents: DataFrame, columns: dict[str, Column], ranges: int) -> DataFrame:
    """Every document's doc_id, the given columns, and as next_<column> those of the next larger doc_id.

    The last document gets the first one's; a single one gets its own. Values may be null, and an empty
    table stays empty. doc_id is unique and never null; other columns are ignored, whatever their names.

    Documents are dealt into ranges of doc_id by approximate quantiles, so no task sorts them all.
    """
    cuts = documents.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000).alias("cuts")).first().cuts or []
    part = F.size(F.filter(F.lit(sorted(set(cuts))).cast("array<long>"), lambda c: c < F.col("doc_id"))).alias("part")
    row = F.struct(*(value.alias(name) for name, value in columns.items())).alias("row")
    # One doc_id a range reaches the driver: its first, which follows the last one of the range before.
    firsts = dict(documents.select("doc_id", part).groupBy("part").agg(F.min("doc_id")).collect())
    parts = sorted(firsts)
    before = dict(zip(parts, parts[-1:] + parts[:-1], strict=True))
    part_before = F.get(F.lit([before.get(p) for p in range(len(cuts) + 1)]).cast("array<int>"), part)
    following = documents.where(F.col("doc_id").isin(list(firsts.values()))).select(part_before.alias("part"), row.alias("first_row"))
    within = Window.partitionBy("part").orderBy("doc_id")
    rows = documents.select("doc_id", row, part).select("*", F.lead("row").over(within).alias("next"))
    # The window has dealt the rows by range, so this join does not move them again.
    rows = rows.join(following, "part", "left").withColumn("next", F.coalesce("next", "first_row"))
    return rows.select("doc_id", *(F.col(f"row.`{c}`").alias(c) for c in columns), *(F.col(f"next.`{c}`").alias(f"next_{c}") for c in columns))
