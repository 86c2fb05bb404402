"""Removal of long passages that an earlier document already holds.

Documents are factored against all others in the manner of relative Lempel-Ziv parsing. Every
window of 50 words belongs to the phrase chosen by the smallest word-gram hash inside it, so two
texts that share a window also share that phrase's anchor, wherever the window lies. The anchors of
the whole corpus are the index:

1. A phrase whose exact words an earlier document also holds extends a long factor: all its
   windows are copies.
2. Where a factor ends, phrases share an anchor but not all words. Only there are single windows
   looked up by their own hash.

Both steps are aggregations and joins on hashes, so a passage in a third of all documents is
reduced before it is shuffled, and adaptive execution can split it in the joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import range_hashes, word_hashes, word_spans

WINDOW = 50
GRAM = 10


def _window_anchors(words: np.ndarray, window: int, gram: int) -> np.ndarray:
    """For each window, the smallest hash of the word grams inside it."""
    starts = np.arange(len(words) - gram + 1)
    lowest, width, wanted = range_hashes(words, starts, starts + gram), 1, window - gram + 1
    while 2 * width <= wanted:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    rest = wanted - width
    return np.minimum(lowest[: len(lowest) - rest], lowest[rest:])


def _phrases(words: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor, hash of all words, first window and window count of each phrase."""
    anchors = _window_anchors(words, window, gram)
    firsts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    counts = np.diff(np.append(firsts, len(anchors)))
    return anchors[firsts], range_hashes(words, firsts, firsts + counts + window - 1), firsts, counts


def phrases(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """The index entries of every document: doc_id, anchor, phrase, first, windows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "anchor", "phrase", "first", "windows"]
        for batch in batches:
            ids, parts, held = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = word_hashes(text.as_py())
                if len(words) < window:
                    continue
                part = _phrases(words, window, gram)
                ids.append(np.full(len(part[0]), doc_id))
                parts.append(part)
                held += len(part[0])
                if held > 200_000:
                    yield _arrow(ids, parts, names)
                    ids, parts, held = [], [], 0
            if held:
                yield _arrow(ids, parts, names)

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(split, "doc_id long, anchor long, phrase long, first int, windows int")


def _arrow(ids: list[np.ndarray], parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    anchor, phrase, first, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    columns = [np.concatenate(ids), anchor.view(np.int64), phrase.view(np.int64), first.astype(np.int32), count.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=names)


def factors(entries: DataFrame) -> DataFrame:
    """Phrases that share an anchor with another document, per document.

    `copied` ones lie in an earlier document word by word; the others end a factor and need a
    check window by window.
    """
    anchors = (
        entries.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            F.min_by("phrase", "doc_id").alias("first_phrase"),
            (F.min("phrase") != F.max("phrase")).alias("differs"),
        )
        .where("first_doc < last_doc")
    )
    copied = (F.col("doc_id") > F.col("first_doc")) & (F.col("phrase") == F.col("first_phrase"))
    return (
        entries.join(anchors, "anchor")
        .select("doc_id", "first", "windows", copied.alias("copied"), "differs")
        .where("copied or differs")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "windows", "copied")).alias("factors"))
    )


def _boundary_windows(documents: DataFrame, factored: DataFrame, window: int) -> DataFrame:
    """Hash of each window that a factor does not settle: passage, doc_id, at."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for doc_id, text, parts in zip(*(batch.column(i) for i in range(3)), strict=True):
                open_parts = [p for p in parts.as_py() or () if not p["copied"]]
                if not open_parts:
                    continue
                at = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in open_parts])
                words = word_hashes(text.as_py())
                out.append((range_hashes(words, at, at + window).view(np.int64), np.full(len(at), doc_id.as_py()), at.astype(np.int32)))
                if sum(len(x[0]) for x in out[-64:]) > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["passage", "doc_id", "at"])
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], names=["passage", "doc_id", "at"])

    return documents.join(factored, "doc_id", "left").select("doc_id", "text", "factors").mapInArrow(look, "passage long, doc_id long, at int")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Drop every word covered by a window of `window` words that a document with a smaller doc_id holds.

    Windows are judged on the input texts. Returns doc_id, n_words, n_removed, text (the words kept,
    joined by one space) and kept_sha256. A text that is null, empty or shorter than a window keeps
    all its words. Other columns of the input are ignored; doc_id must be unique.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    factored = factors(phrases(documents, window, gram))
    windows = _boundary_windows(texts, factored, window)
    earliest = windows.groupBy("passage").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    repeated = (
        windows.join(earliest.where("first_doc < last_doc"), "passage")
        .where("doc_id > first_doc")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("windows"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, parts, single in zip(*(batch.column(i) for i in range(4)), strict=True):
                out.append((doc_id.as_py(), *_without(text.as_py() or b"", parts.as_py() or (), single.as_py() or (), window)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], names=["doc_id", "n_words", "n_removed", "text", "kept_sha256"])

    return (
        texts.join(factored, "doc_id", "left")
        .join(repeated, "doc_id", "left")
        .select("doc_id", "text", "factors", "windows")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")
    )


def _without(text: bytes, parts: list[dict], single: list[int], window: int) -> tuple[int, int, str, str]:
    starts, ends = word_spans(np.frombuffer(text, np.uint8))
    change = np.zeros(len(starts) + 1, np.int64)
    for p in parts:
        if p["copied"]:
            change[p["first"]] += 1
            change[p["first"] + p["windows"] - 1 + window] -= 1
    np.add.at(change, np.asarray(single, np.int64), 1)
    np.add.at(change, np.asarray(single, np.int64) + window, -1)
    kept = np.cumsum(change[:-1]) == 0
    words = b" ".join([text[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist(), strict=True)])
    return len(starts), int(len(starts) - kept.sum()), words.decode(), hashlib.sha256(words).hexdigest()
