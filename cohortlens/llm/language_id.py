"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three letters in order. A text gets the language
whose profile has its own most frequent n-grams at the closest ranks (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile; one that is missing counts as this many places off.
PROFILE = 400
#: N-grams are counted in this many hash slots.
SLOTS = 1 << 16
#: Labelled documents a language's profile is learned from; more are thinned out evenly by a hash of their id.
TRAINING_DOCUMENTS = 5_000
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(SLOTS)]))
    letter, rare = _letters[0][np.minimum(codes, SLOTS - 1)], codes >= SLOTS
    if rare.any():
        found, at = np.unique(codes[rare], return_inverse=True)
        letter[rare] = np.array([chr(c).isalpha() for c in found])[at]
    return letter


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each n-gram slot occurs in a text; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter(codes)
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    codes = np.concatenate(([32], codes[letter | np.append(True, letter[:-1])], [32])).astype(np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = one[:-1] * np.uint32(0x85EBCA6B) + one[1:]
    three = two[:-1] * np.uint32(0xC2B2AE35) + one[2:]
    return np.bincount(np.concatenate((one[codes != 32], two, three)) >> np.uint32(16), minlength=SLOTS)


def ranked(counts: np.ndarray) -> np.ndarray:
    """The most frequent slots first; equal counts go by slot."""
    used = np.flatnonzero(counts)
    order = np.sort((-counts[used] << 16) | used)[:PROFILE] if len(used) <= 4 * PROFILE else np.sort(np.partition((-counts[used] << 16) | used, PROFILE)[:PROFILE])
    return order & (SLOTS - 1)


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """Ranked n-gram slots of every language in `labelled` (doc_id, text, lang); other columns are ignored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = gram_counts(text.as_py())
                if counts is not None:
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots)), pa.array(slots), pa.array(counts[slots])], names=["lang", "slot", "n"])

    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("doc_id").alias("documents"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("documents") < TRAINING_DOCUMENTS)
    slots = sample.select("lang", "text").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "slot"))
    profiles: dict[str, list[int]] = {}
    for row in slots.withColumn("rank", first).where(F.col("rank") <= PROFILE).orderBy("lang", "rank").select("lang", "slot").collect():
        profiles.setdefault(row["lang"], []).append(row["slot"])
    return profiles


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score.

    The score is 1 for a text whose n-grams rank exactly as in the profile and 0 if none is in it. A
    null text, a text without letters, or an empty set of profiles gives `und` with score 0; equal
    distances go to the first language by name. Only doc_id and text are read.
    """
    names = sorted(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.full((len(names), SLOTS), PROFILE + PROFILE, np.int64)
        for row, name in zip(places, names, strict=True):
            row[profiles[name]] = np.arange(len(profiles[name]))
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                counts = gram_counts(text.as_py()) if names else None
                if counts is None:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                top = ranked(counts)
                off = np.minimum(np.abs(places[:, top] - np.arange(len(top))), PROFILE).sum(axis=1)
                found.append(names[int(off.argmin())])
                scores.append(float(1 - off.min() / (PROFILE * len(top))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
