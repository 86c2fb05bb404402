"""Phrases whose words stand together more often than their counts suggest, by language.

All texts form one weighted graph. Its nodes are pairs of neighbouring words, and every run of three words is
an edge between two nodes that overlap. Only edges are counted over the corpus: each word starts exactly one,
and where a piece of text ends, the missing words of its last edges are zeros. What flows out of a pair, ends
of pieces included, is the count of the pair; what flows out of a word is the count of the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import mix, span_hashes
from cohortlens.llm.work import saved

#: Bytes of text whose words are found at once, and edges that a task adds up at a time.
TEXT_BYTES, EDGES = 1 << 20, 1_000_000
#: Rows that leave a task at once.
ROWS = 100_000
#: Tasks that may share the pairs of one first word.
SPREAD = 16
#: What a byte does: 0 is part of a word, 1 ends a word, 2 ends a piece as well.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = 1
_KINDS[list(b".,;:!?\n\v\f\r")] = 2


def _language_id(lang: str) -> np.uint64:
    name = np.frombuffer(b"lang " + lang.encode(), np.uint8)
    return span_hashes(name, np.array([0]), np.array([len(name)]))[0]


def find_words(text: bytes, language: np.uint64) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes of a text, then start, end, id and piece of every word; ids differ between languages."""
    data = np.frombuffer(text, np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    kinds = _KINDS[data]
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = kinds == 0
    turns = np.flatnonzero(np.diff(solid))
    starts, ends = turns[0::2], turns[1::2]
    return data, starts, ends, mix(span_hashes(data, starts, ends) + language), np.cumsum(kinds == 2)[starts]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of a language joined, with a line feed between documents, to about TEXT_BYTES."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= TEXT_BYTES:
                yield lang, b"\n".join(held.pop(lang))
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, b"\n".join(texts)


def added_up(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Sort rows x, y, z, n by x, y and z, and add up n where these are equal."""
    x, y, z, n = columns
    if not len(x):
        return columns
    order = np.lexsort((z, y, x))
    x, y, z, n = (c[order] for c in columns)
    first = np.flatnonzero(np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1]) | (z[1:] != z[:-1])]))
    return [x[first], y[first], z[first], np.add.reduceat(n, first)]


def _joined(held: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Add up the rows of several parts, and empty the list so that they don't stay in memory."""
    columns = [np.concatenate(c) for c in zip(*held, strict=True)]
    held.clear()
    return added_up(columns)


def _row_batches(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(columns[0]), ROWS):
        yield pa.RecordBatch.from_arrays([pa.array(c[i : i + ROWS].view(np.int64)) for c in columns], names=["x", "y", "z", "n"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges (x, y, z) of texts with their number n. A language is a word that starts an edge for each of its words."""
    held, size = [], 0
    for lang, text in _texts(batches):
        language = _language_id(lang)
        *_, words, pieces = find_words(text, language)
        if not len(words):
            continue
        following = np.concatenate([words, np.zeros(2, np.uint64)])
        pieces = np.concatenate([pieces, [-1, -1]])
        second, third = (np.where(pieces[k : len(words) + k] == pieces[:-2], following[k : len(words) + k], 0).astype(np.uint64) for k in (1, 2))
        nothing = np.zeros(1, np.uint64)
        held += [[words, second, third, np.ones(len(words), np.int64)], [np.array([language]), nothing, nothing, np.array([len(words)])]]
        size += len(words)
        if size >= EDGES:
            yield from _row_batches(_joined(held))
            size = 0
    if held:
        yield from _row_batches(_joined(held))


def _flows(least: int):
    """Turn sorted edges into counts: of runs of three words and pairs with at least `least`, and shares of words.

    Rows are x, y, z, n again, with z = 0 for a pair and y = 0 for a share of a word's count. A task holds the
    edges of one pair and of a stretch of others.
    """

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += len(batch)
            if size >= EDGES // 2:
                rows = _joined(held)
                x, y = rows[:2]
                last = len(x) - np.argmin(np.append(((x == x[-1]) & (y == y[-1]))[::-1], False))
                yield from _row_batches(counts([c[:last] for c in rows]))
                held, size = [[c[last:].copy() for c in rows]], len(x) - last
        if held:
            yield from _row_batches(counts(_joined(held)))

    def counts(edges: list[np.ndarray]) -> list[np.ndarray]:
        x, y, z, n = edges
        none = np.zeros_like(x)
        pairs, words = added_up([x, y, none, n]), added_up([x, none, none, n])
        kept = [[c[(e[3] >= least) & (e[k] != 0)] for c in e] for k, e in ((2, edges), (1, pairs))]
        return [np.concatenate(c) for c in zip(*kept, words, strict=True)]

    return flow


def _names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, language and text of every different word, about once a task."""
    known: dict[str, np.ndarray] = {}
    for lang, text in _texts(batches):
        language = _language_id(lang)
        data, starts, ends, words, _ = find_words(text, language)
        ids, first = np.unique(words, return_index=True)
        seen = known.get(lang, ids[:0])
        new = ~np.isin(ids, seen, assume_unique=True)
        known[lang] = ids if len(seen) > EDGES else np.union1d(seen, ids)
        starts, lengths = starts[first[new]], (ends - starts)[first[new]]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        taken = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
        names = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])
        count = len(starts)
        yield pa.RecordBatch.from_arrays([pa.array(ids[new].view(np.int64)), pa.array([lang] * count, pa.string()), pa.array(np.full(count, language).view(np.int64)), names], names=["id", "lang", "language", "word"])


def _scored(a: str, l: str, r: str) -> str:
    """floor(1,000,000 a a / (l r)), in whole numbers of up to 38 digits."""
    wide = {c: f"CAST({c} AS DECIMAL(16, 0))" for c in (a, l, r)}
    return f"CAST({wide[a]} * {wide[a]} * 1000000 DIV ({wide[l]} * {wide[r]}) AS BIGINT)"


def mine_phrases(documents: DataFrame, least: int = 10, share: int = 50, best: int = 2000) -> DataFrame:
    """The `best` phrases of two and three words of every language.

    A to Z are lower-cased. Texts fall into pieces at . , ; : ! ? and line ends, and pieces into words at spaces
    and tabs. A phrase that occurs a >= `least` times is cut in two, and scores 1,000,000 a a / (l r), rounded
    down, for parts that occur l and r times; the cut with the lowest score counts, ties go to the shorter first
    part. A pair goes if a run of three words holds at least `share` percent of its occurrences: that edge then
    stands for the path through the pair.

    Returns lang, rank (by score, then a, then phrase), phrase, a, l, r, n (words of the language) and score.
    A null lang is `und`; null, empty and blank texts, and an empty table, have no phrases. Needs lang and text;
    other columns are ignored. Words are told apart by 64-bit ids.
    """
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    edges = texts.mapInArrow(_edges, "x long, y long, z long, n long")
    dealt = edges.repartition("x", F.pmod("y", F.lit(SPREAD))).sortWithinPartitions("x", "y", "z")
    flows = saved(dealt.mapInArrow(_flows(least), "x long, y long, z long, n long"), "phrase-flows")
    words = saved(flows.where("y = 0").groupBy(F.col("x").alias("id")).agg(F.sum("n").alias("f")).where(F.col("f") >= least), "phrase-words")
    pairs, runs = flows.where("y != 0 and z = 0").drop("z"), flows.where("z != 0")

    def of(names: str, count: str, table: DataFrame) -> DataFrame:
        """A table of counts with its keys and count under other names."""
        return table.toDF(*names.split(), count)

    heaviest = runs.select("x", "y", "n").union(runs.select("y", "z", "n")).groupBy("x", "y").agg(F.max("n").alias("through"))
    alone = pairs.join(heaviest, ["x", "y"], "left").where(F.coalesce(100 * F.col("through") < share * F.col("n"), F.lit(True)))
    two = alone.join(of("x", "l", words), "x").join(of("y", "r", words), "y").selectExpr("x", "y", "0L AS z", "n AS a", "l", "r", f"{_scored('n', 'l', 'r')} AS score")
    three = runs.join(of("x", "l1", words), "x").join(of("y z", "r1", pairs), ["y", "z"]).join(of("x y", "l2", pairs), ["x", "y"]).join(of("z", "r2", words), "z")
    three = three.selectExpr("x", "y", "z", "n AS a", "l1", "r1", "l2", "r2", f"{_scored('n', 'l1', 'r1')} AS s1", f"{_scored('n', 'l2', 'r2')} AS s2")
    three = three.selectExpr("x", "y", "z", "a", "IF(s1 <= s2, l1, l2) AS l", "IF(s1 <= s2, r1, r2) AS r", "LEAST(s1, s2) AS score")
    scored = saved(two.unionByName(three), "phrases")

    wanted = scored.select(F.explode(F.array("x", "y", "z")).alias("id")).where("id != 0").distinct()
    names = texts.mapInArrow(_names, "id long, lang string, language long, word string").repartition("id").distinct()
    names = saved(names.join(wanted, "id", "left_semi"), "phrase-names")
    named = scored.join(names.toDF("x", "lang", "language", "first"), "x")
    named = named.join(names.select(F.col("id").alias("y"), F.col("word").alias("second")), "y")
    named = named.join(names.select(F.col("id").alias("z"), F.col("word").alias("third")), "z", "left")
    named = named.join(of("language", "n", words), "language").withColumn("phrase", F.concat_ws(" ", "first", "second", "third"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
