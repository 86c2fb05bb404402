"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graph import components, group_in_buckets, shared_rows, unsettled
from cohortlens.llm.words import mix, range_hashes, shingles, word_hashes
from cohortlens.llm.work import saved

UNIVERSE = 1 << 20
BANDS, ROWS = 42, 6
#: Two sets with a Jaccard similarity of 0.8 differ in 26 of 256 one-bit MinHash values; 4 deviations more is 45.
MOST_BITS = 45
COORDINATES = 256
#: Shingle hashes that a task keeps for documents it may meet again.
MOST_HELD = 4_000_000
_tables: dict[int, np.ndarray] = {}


def _circulant(coordinates: int) -> np.ndarray:
    """Row i holds the values that the second permutation gives place i under each circular shift."""
    if coordinates not in _tables:
        order = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
        _tables[coordinates] = np.lib.stride_tricks.sliding_window_view(np.append(order, order[: coordinates - 1]), coordinates)
    return _tables[coordinates]


def signature(grams: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash values of a set: one permutation places its members, shifts of another rank them."""
    places = (mix(grams ^ np.uint64(0xA5A5A5A5)) & np.uint64(UNIVERSE - 1)).astype(np.int64)
    rows, lowest = _circulant(coordinates), np.full(coordinates, UNIVERSE, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(lowest, rows[places[i : i + 2048]].min(axis=0), out=lowest)
    return lowest


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_high and set_low (128-bit digest of the set), bits, buckets.

    42 bands of 6 values miss a pair with a similarity of 0.8 three times in a million.
    """
    starts = np.arange(BANDS) * ROWS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                grams = shingles(word_hashes(text.as_py(), fold_case=True), words)
                if len(grams):
                    values = signature(grams, COORDINATES).astype(np.uint64)
                    keys = mix(range_hashes(mix(values + np.uint64(1)), starts, starts + ROWS) + np.arange(BANDS, dtype=np.uint64))
                    digest = [int(mix(grams + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
                    bits = np.packbits((mix(values) & np.uint64(1)).astype(np.uint8)).view(np.int64)
                    out.append((doc_id.as_py(), len(grams), *digest, bits, keys.view(np.int64)))
                else:
                    out.append((doc_id.as_py(), 0, None, None, None, None))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_high", pa.int64()), ("set_low", pa.int64()), ("bits", pa.list_(pa.int64())), ("buckets", pa.list_(pa.int64()))])
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(build, "doc_id long, n_shingles long, set_high long, set_low long, bits array<long>, buckets array<long>")


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole shingle sets of pairs (a, b): a, b, common, linked and rest.

    `rest` has shingles of a outside b: so many of them, in hash order, that any set similar to a which
    shares more with a than b explains has one of them too (prefix filtering).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: dict[int, np.ndarray] = {}
        held = 0

        def grams(doc_id: int, text: pa.Scalar) -> np.ndarray:
            nonlocal held
            if doc_id not in recent:
                recent[doc_id] = shingles(word_hashes(text.as_py(), fold_case=True), words)
                held += len(recent[doc_id])
                while held > MOST_HELD and len(recent) > 2:
                    held -= len(recent.pop(next(iter(recent))))
            return recent[doc_id]

        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = []
            for i in range(len(a)):
                y, x = grams(b[i], batch.column(3)[i]), grams(a[i], batch.column(2)[i])
                outside = x[y[np.minimum(np.searchsorted(y, x), len(y) - 1)] != x]
                common = len(x) - len(outside)
                least = max(1, -(-percent * len(x) // 100) - common)
                out.append((common, 100 * common >= percent * (len(x) + len(y) - common), outside[: max(0, len(outside) - least + 1)].view(np.int64)))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.bool_(), pa.list_(pa.int64())), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["a", "b", "common", "linked", "rest"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long, common long, linked boolean, rest array<long>")


def _promising(rows: DataFrame, percent: int) -> DataFrame:
    """Rows that may be similar to one of another component in their bucket.

    Judged by the smallest set, and the largest overlap with the centre, that other components have there. A
    large group whose copies are connected leaves only the few rows that could still connect it to others.
    """
    size, common = F.col("sketch.size"), F.col("sketch.common")
    best = rows.groupBy("bucket").agg(F.max(F.struct(common.alias("common"), "component")).alias("widest"), F.min(F.struct(size.alias("size"), "component")).alias("shortest"))
    rows = rows.join(best, "bucket")
    others = [F.col("component") != F.col(f"{b}.component") for b in ("widest", "shortest")]
    second = rows.groupBy("bucket").agg(F.max(F.when(others[0], common)).alias("common_2"), F.min(F.when(others[1], size)).alias("size_2"))
    rows = rows.join(second, "bucket")
    most = F.least(common, F.when(others[0], F.col("widest.common")).otherwise(F.col("common_2")))
    least = F.when(others[1], F.col("shortest.size")).otherwise(F.col("size_2"))
    return rows.where(F.col("common_2").isNotNull() & (100 * most >= percent * (size + least - most))).drop(*best.columns[1:], "common_2", "size_2")


def _components(classes: DataFrame, buckets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame | None:
    """Components of similar classes of equal sets: id, component; None if no classes are similar.

    First every bucket's items are compared with its centre. Sets s and m that share nothing outside the
    centre c have at most min(|s & c|, |m & c|) shingles in common, which settles nearly all other pairs of a
    large group of edited copies without a look at their texts. Pairs that do share something outside the
    centre meet in a bucket of that shingle.
    """
    bits = [F.col("bits")[i].alias(f"bits_{i}") for i in range(4)]
    items = classes.select(F.col("class_id").alias("id"), F.struct("size", *bits, F.col("size").alias("common")).alias("sketch"))
    rows = saved(shared_rows(buckets, items), "rows")
    top = rows.groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus_id"))).alias("top"))
    rows = rows.join(top.select("bucket", (-F.col("top.minus_id")).alias("centre")), "bucket").where("id != centre")
    pairs = rows.select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct()
    compared = saved(_compared(pairs, texts, words, percent), "compared-sets")
    links = compared.where("linked").select("a", "b")
    groups = None if links.isEmpty() else components(links)
    rows = unsettled(rows, groups)
    seen = compared.select(F.col("a").alias("id"), F.col("b").alias("centre"), "common", "rest")
    bounded = rows.join(seen.drop("rest"), ["id", "centre"]).withColumn("sketch", F.col("sketch").withField("common", F.col("common")))
    outside = seen.join(rows.select("id", "centre").distinct(), ["id", "centre"]).select("id", F.explode("rest").alias("shingle"), "centre")
    outside = outside.select(F.xxhash64("centre", "shingle").alias("bucket"), "id")

    def plausible(a: Column, b: Column) -> Column:
        differing = sum((F.bit_count(a[f"bits_{i}"].bitwiseXOR(b[f"bits_{i}"])) for i in range(1, 4)), F.bit_count(a["bits_0"].bitwiseXOR(b["bits_0"])))
        most = F.least(a["common"], b["common"])
        return (100 * most >= percent * (a["size"] + b["size"] - most)) & (differing <= MOST_BITS)

    def confirm(pairs: DataFrame) -> DataFrame:
        return _compared(pairs, texts, words, percent).where("linked").select("a", "b")

    rows = bounded.select("bucket", "id", "weight", "sketch").union(shared_rows(outside, items))
    return group_in_buckets(rows, plausible, confirm, groups, lambda labelled: _promising(labelled, percent))


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of their word shingles.

    A to Z are lower-cased first. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (true for that document). Null, empty and blank texts have no
    shingles and stay alone; equal sets are one class from the start, however many rows hold them.
    Needs unique, non-null doc_id; other columns are ignored.
    """
    sketches = saved(sketch(documents, words), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_high", "set_low").agg(F.min("doc_id").alias("class_id"), F.first("buckets").alias("buckets"), F.first("bits").alias("bits"), F.first("n_shingles").alias("size"))
    buckets = saved(classes.select(F.explode("buckets").alias("bucket"), F.col("class_id").alias("id")), "classes")
    shared = buckets.groupBy("bucket").agg(F.count("id").alias("size")).where("size > 1")
    compared = buckets.join(shared, "bucket", "left_semi").select(F.col("id").alias("doc_id")).distinct()
    texts = saved(documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(compared, "doc_id", "left_semi"), "compared")
    groups = _components(classes, buckets, texts, words, percent)
    found = sketches.join(classes.select("set_high", "set_low", "class_id"), ["set_high", "set_low"], "left")
    if groups is None:
        found = found.withColumn("component", F.lit(None).cast("long"))
    else:
        found = found.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    group = F.coalesce("component", "class_id", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept"))
