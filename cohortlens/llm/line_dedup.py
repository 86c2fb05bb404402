"""Removal of lines that repeat, exactly or with small edits, across all documents.

Lines are compared in a normal form: lower case, digits as 0, other marks as spaces. Edits leave runs of
characters between them unchanged, so lines are compared if they share a sampled run: of the runs of each
line, whose length grows with the line's, those with the smallest hash in each of sixteen parts of the hash
range are its keys. Very short lines allow one edit at most and have a key for every place of it. The edit
similarity of the lines decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.graph import group_in_buckets, shared_rows
from cohortlens.llm.words import mix, range_hashes
from cohortlens.llm.work import saved

SIMILARITY = 0.8
#: Keys of a line for each length of runs.
KEYS = 16
#: Lines of fewer characters than the first number share runs of the second; longer ones share LONGEST_RUN.
RUNS = [(20, 4), (40, 7), (80, 10)]
LONGEST_RUN = 12
#: Similar lines of fewer characters differ by one edit at most.
ONE_EDIT = 10
#: Pairs of lines that are measured together at most, and at least for each 64 characters of the shorter one.
BATCH, WORTH_BATCH = 2048, 16
#: Words that hold the places of letters in the lines measured together.
MOST_PLACES = 1 << 22
#: Counts of characters by code point, modulo their number.
_COUNTS = [f"c{i}" for i in range(16)]
#: Characters of text that are put into normal form at a time.
CHUNK = 1_000_000


def _plain_characters() -> np.ndarray:
    """For every code point the one that stands for it: 0 for digits, itself for letters and line feeds, else a space."""
    every = np.arange(0x110000, dtype=np.uint32).tobytes().decode("utf-32-le", "surrogatepass")
    plain = re.sub(r"[^\w\n]+|_", lambda found: " " * len(found[0]), re.sub(r"\d", "0", every))
    return np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32)


_PLAIN = _plain_characters()


def normal_form(text: str) -> str:
    """The text with every line in its normal form; line feeds stay."""
    return _PLAIN[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)].tobytes().decode("utf-32-le")


def run_lengths(sizes: np.ndarray) -> np.ndarray:
    """Characters in the runs that lines of these sizes share."""
    return np.array([*(run for _, run in RUNS), LONGEST_RUN])[np.searchsorted([size for size, _ in RUNS], sizes, side="right")]


def line_keys(letters: np.ndarray, starts: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lines in turn, and how many each has.

    `letters` has one hash for every character but spaces; a line has `counts` of them from `starts`. A line
    that is similar to a longer one also has keys for the longer one's runs.
    """
    partner = np.floor(sizes / SIMILARITY + 1e-6)
    runs, longer = run_lengths(sizes), run_lengths(partner)
    times = np.where(partner < ONE_EDIT, 0, 1 + (runs != longer))
    owners = np.repeat(np.arange(len(sizes)), times)
    lengths = np.where(np.diff(owners, append=-1) != 0, longer[owners], runs[owners])
    positions = np.maximum(counts[owners] - lengths + 1, 1)
    part = np.repeat(np.arange(len(owners)), positions)
    first = starts[owners][part] + np.arange(len(part)) - np.repeat(np.cumsum(positions) - positions, positions)
    hashes = range_hashes(letters, first, np.minimum(first + lengths[part], (starts + counts)[owners][part]))
    none = np.uint64(2**64 - 1)
    least = np.full(len(owners) * KEYS, none)
    np.minimum.at(least, part * KEYS + (hashes % np.uint64(KEYS)).astype(np.int64), hashes)
    found = least != none
    short = np.flatnonzero(sizes < ONE_EDIT)
    # What is before and after each place, with the character there and without it.
    places = 2 * counts[short] + 1
    at = np.arange(places.sum()) - np.repeat(np.cumsum(places) - places, places)
    start, end = np.repeat(starts[short], places), np.repeat((starts + counts)[short], places)
    middle = start + at // 2
    sides = mix(range_hashes(letters, start, middle)) + range_hashes(letters, middle + at % 2, end)
    owners = np.concatenate([np.repeat(owners, KEYS)[found], np.repeat(short, places)])
    order = np.argsort(owners, kind="stable")
    return np.concatenate([least[found], sides])[order], np.bincount(owners, minlength=len(sizes))


def edit_similarity(a: str, b: str) -> float:
    """One minus the edit distance over the longer length; Myers' bit-parallel distance between the ends that agree."""
    longest = max(len(a), len(b), 1)
    for turn in (1, -1):
        low, high = 0, min(len(a), len(b))
        a, b = a[::turn], b[::turn]
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        a, b = a[low:][::turn], b[low:][::turn]
    if len(a) < len(b):
        a, b = b, a
    if not b:
        return 1 - len(a) / longest
    where: dict[str, int] = {}
    for i, c in enumerate(b):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << len(b)) - 1, 1 << (len(b) - 1)
    up, down, distance = full, 0, len(b)
    for c in a:
        same = where.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | 1) & full, fall << 1 & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
    return 1 - distance / longest


def are_similar(a: str, b: str) -> bool:
    """Whether the edit similarity is high enough."""
    return bool(similar_pairs([a], [b])[0])


def similar_pairs(left: list[str], right: list[str]) -> np.ndarray:
    """Whether the edit similarity of each pair of texts is high enough.

    Pairs whose shorter texts fill equally many 64-bit words are measured together; pairs too few for that, one by one.
    """
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right, strict=True)], np.int64).reshape(-1, 2)
    longest, shortest = np.maximum(sizes.max(axis=1), 1), sizes.min(axis=1)
    similar = 1 - np.ptp(sizes, axis=1) / longest >= SIMILARITY
    words = -(-shortest // 64)
    for n_words in np.unique(words[similar]):
        rows = np.flatnonzero(similar & (words == n_words))
        if n_words == 0 or len(rows) < WORTH_BATCH * n_words:
            similar[rows] = [edit_similarity(left[i], right[i]) >= SIMILARITY for i in rows]
            continue
        rows = rows[np.argsort(-longest[rows], kind="stable")]
        for part in np.array_split(rows, -(-len(rows) // BATCH)):
            long = [left[i] if len(left[i]) >= len(right[i]) else right[i] for i in part]
            short = [right[i] if len(left[i]) >= len(right[i]) else left[i] for i in part]
            similar[part] = 1 - edit_distances(long, short) / longest[part] >= SIMILARITY
    return similar


def edit_distances(long: list[str], short: list[str]) -> np.ndarray:
    """Edit distance of each pair: Myers' bit-parallel steps for all pairs at once.

    The first texts stand from long to short; the second ones are not empty and fill equally many 64-bit words.
    """
    n, one, top = len(long), np.uint64(1), np.uint64(63)
    columns, rows = (np.array([len(x) for x in texts]) for texts in (long, short))
    points = np.frombuffer("".join([*long, *short]).encode("utf-32-le", "surrogatepass"), np.uint32)
    known = np.bincount(points) > 0
    n_letters, points = int(known.sum()), (np.cumsum(known) - 1)[points]
    n_words = -(-int(rows[0]) // 64)
    if n > 1 and n_letters * n_words * n > MOST_PLACES:
        return np.concatenate([edit_distances(long[: n // 2], short[: n // 2]), edit_distances(long[n // 2 :], short[n // 2 :])])
    # For every letter, word and pair the places of the letter in the second text.
    where = np.zeros(n_letters * n_words * n, np.uint64)
    at = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    np.add.at(where, (points[columns.sum():] * n_words + at // 64) * n + np.repeat(np.arange(n), rows), one << (at % 64).astype(np.uint64))
    starts, pairs = np.cumsum(columns) - columns, np.arange(n)
    last = ((rows - 1) % 64).astype(np.uint64)
    up, down = np.full((n_words, n), 2**64 - 1, np.uint64), np.zeros((n_words, n), np.uint64)
    distances = rows.copy()
    for column in range(columns[0]):
        active = np.searchsorted(-columns, -column)
        letter = points[starts[:active] + column] * (n_words * n) + pairs[:active]
        # What the word before hands on: the distance rises along the first row.
        rises, falls = np.ones(active, np.uint64), np.zeros(active, np.uint64)
        for word in range(n_words):
            same, u, d = where[letter + word * n], up[word, :active], down[word, :active]
            beside = same | d
            same |= falls
            level = (((same & u) + u) ^ u) | same
            rise, fall = d | ~(level | u), u & level
            edge = top if word < n_words - 1 else last[:active]
            next_rises, next_falls = (rise >> edge) & one, (fall >> edge) & one
            rise, fall = rise << one | rises, fall << one | falls
            up[word, :active], down[word, :active] = fall | ~(beside | rise), rise & beside
            rises, falls = next_rises, next_falls
        distances[:active] += rises.astype(np.int64) - falls.astype(np.int64)
    return distances


def _line_rows(documents: DataFrame) -> DataFrame:
    """Every line that has a word: doc_id, line, form (hash of the normal form), size, counts of characters, keys."""
    names = ["doc_id", "line", "form", "size", *_COUNTS, "keys"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, lengths = batch.column(0).to_numpy(), pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy()
            chunks = np.cumsum(lengths) // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1), len(chunks)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                texts = [text or "" for text in batch.column(1)[low:high].to_pylist()]
                owners, lines, forms, sizes, counts, keys, n_keys = _lines(texts)
                columns = [doc_ids[low:high][owners], lines.astype(np.int32), forms.view(np.int64), sizes.astype(np.int32), *counts.astype(np.int32).T]
                ends = pa.array(np.append(0, np.cumsum(n_keys)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))], names=names)

    schema = ["doc_id long, line int, form long, size int", *(f"{c} int" for c in _COUNTS), "keys array<long>"]
    return documents.select("doc_id", "text").mapInArrow(split, ", ".join(schema))


def _lines(texts: list[str]) -> tuple[np.ndarray, ...]:
    """For every line with a word: the position of its text, its number there, form, size, counts of characters; all keys, and how many each line has."""
    data = np.frombuffer(normal_form("\n".join(texts)).encode("utf-32-le"), np.uint32)
    solid = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return (*(np.zeros(0, np.int64) for _ in range(4)), np.zeros((0, len(_COUNTS)), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    points = data[solid]
    letters = mix(points.astype(np.uint64) + np.uint64(1))
    after = np.cumsum(ends - starts)
    words = range_hashes(letters, after - (ends - starts), after)
    at = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    n_words = np.diff(np.append(first, len(words)))
    begin = (after - (ends - starts))[first]
    n_letters = np.diff(np.append(begin, len(letters)))
    sizes = n_letters + n_words - 1
    classes = np.repeat(np.arange(len(first)) * len(_COUNTS), n_letters) + points % len(_COUNTS)
    counts = np.bincount(classes, minlength=len(first) * len(_COUNTS)).reshape(-1, len(_COUNTS))
    before = np.cumsum([0, *(text.count("\n") + 1 for text in texts)])
    owners = np.searchsorted(before, at[first], side="right") - 1
    return owners, at[first] - before[owners], range_hashes(words, first, first + n_words), sizes, counts, *line_keys(letters, begin, n_letters, sizes)


def _similar(forms: DataFrame):
    """Keeps pairs (a, b) of forms whose edit similarity is high enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(similar_pairs(batch.column(2).to_pylist(), batch.column(3).to_pylist())))

    def confirm(pairs: DataFrame) -> DataFrame:
        left, right = forms.toDF("a", "text_a"), forms.toDF("b", "text_b")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    return confirm


def _forms(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Normal forms of the wanted lines (form, doc_id, line): form, text."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                lines = normal_form(text.as_py()).split("\n")
                out += [(p["form"], " ".join(lines[p["line"]].split())) for p in places]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["form", "text"])

    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("form", "line")).alias("places"))
    return documents.join(places, "doc_id").select("text", "places").mapInArrow(pick, "form long, text string")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Keep one occurrence of every group of like lines: the first in the document with the smallest doc_id.

    Returns doc_id, n_lines, n_removed and text (the lines kept, otherwise unchanged). Lines without any
    letter or digit are never removed. A null text has no lines and stays null. doc_id is unique; other
    columns are ignored.
    """
    lines = saved(_line_rows(documents), "lines")
    place = F.struct("doc_id", "line")
    forms = saved(lines.groupBy("form").agg(F.min(place).alias("place")), "forms")
    firsts = lines.join(forms.select("place.*"), ["doc_id", "line"], "left_semi").withColumnRenamed("form", "id")
    buckets = firsts.select(F.explode(F.array_distinct("keys")).alias("bucket"), "id")
    # Most keys belong to one line only; they go before anything else is done with them.
    shared = buckets.withColumn("size", F.count("id").over(Window.partitionBy("bucket"))).where("size > 1")
    buckets = saved(shared.select("bucket", "id"), "buckets")
    rows = saved(shared_rows(buckets, firsts.select("id", F.struct("size", *_COUNTS).alias("sketch"))), "rows")
    compared = rows.select(F.col("id").alias("form")).distinct()
    texts = saved(_forms(documents, forms.join(compared, "form").select("form", "place.doc_id", "place.line")), "line-texts")

    def plausible(a: Column, b: Column) -> Column:
        # Every edit adds one character at most to those that either line has more of.
        more, less = (sum((F.greatest(x[c] - y[c], F.lit(0)) for c in _COUNTS), F.lit(0)) for x, y in ((a, b), (b, a)))
        unmatched = F.greatest(more, less, F.abs(a["size"] - b["size"]))
        return 1 - unmatched / F.greatest(a["size"], b["size"]) >= SIMILARITY

    found = group_in_buckets(rows, plausible, _similar(texts))
    group = F.col("form")
    if found is not None:
        forms = forms.join(found.withColumnRenamed("id", "form"), "form", "left")
        group = F.coalesce("component", "form")
    groups = forms.select("form", "place", group.alias("line_group"))
    first = groups.groupBy("line_group").agg(F.min("place").alias("first_place"))
    firsts = groups.join(first, "line_group").select("form", "first_place")
    removed = lines.join(firsts, "form").where((F.col("doc_id") != F.col("first_place.doc_id")) | (F.col("line") != F.col("first_place.line")))
    removed = removed.groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    parts, gone = F.split("text", "\n"), F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.transform(parts, lambda x, i: F.when(~F.array_contains(gone, i), x)), lambda x: x.isNotNull()), "\n")
    return documents.select("doc_id", "text").join(removed, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size(parts), F.lit(0)).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_removed"), kept.alias("text")
    )
