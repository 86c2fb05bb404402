"""Toxicity scores from weak supervision.

Many weak voters look at a text: lexicon voters (a word or word stem that toxic texts use more than
others) and pattern voters (shouting, runs of marks and the like). A generative model estimates how
often each voter fires in either class and how strongly voters repeat each other, and turns the votes
into posterior labels. A linear classifier learned on these labels scores texts by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import _BYTE, range_hashes

#: Labelled documents that the models are fitted on; more are thinned out evenly by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Stems are the first 4 to 7 bytes of a word; a whole word counts as well.
STEMS = (4, 5, 6, 7)
#: Hash slots of words and stems.
SLOTS = 1 << 22
VOTERS, FEATURES = 300, 4_000
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[ord("a") : ord("z") + 1] = True
_WORD_BYTE[128:] = True


@dataclass
class Model:
    """Weights of the linear classifier by feature slot."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def features(text: str | None) -> np.ndarray:
    """Sorted distinct slots of a text's words and word stems, and of the patterns that it shows."""
    text = text or ""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD_BYTE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    values = _BYTE[data]
    parts = [range_hashes(values, starts, ends) ^ np.uint64(1)]
    for size in STEMS:
        long = ends - starts >= size
        parts.append(range_hashes(values, starts[long], starts[long] + size))
    return np.unique(np.append(np.concatenate(parts) % np.uint64(SLOTS - len(_PATTERNS)) + np.uint64(len(_PATTERNS)), np.flatnonzero([p(text) for p in _PATTERNS]).astype(np.uint64)))


_PATTERNS = (
    lambda t: "!!" in t,
    lambda t: "***" in t,
    lambda t: t.isupper(),
    lambda t: "http" in t,
    lambda t: t.count("\n") > 20,
    lambda t: len(t) < 50,
)


def _votes_to_posteriors(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Probability of the toxic class for each row of a document-by-voter table of 0 and 1.

    The latent classes start at the given labels and are refined by expectation maximisation. A voter
    that fires together with others, within the classes, counts only for its own share of the evidence.
    """
    belief = np.where(toxic == 1, 0.95, 0.05)
    votes = votes.astype(np.float32)
    for _ in range(10):
        rates = [(votes.T @ b + 0.5) / (b.sum() + 1) for b in (1 - belief, belief)]
        residual = votes - np.outer(1 - belief, rates[0]) - np.outer(belief, rates[1])
        spread = np.sqrt((residual**2).mean(axis=0)) + 1e-6
        together = np.abs(residual.T @ residual / len(votes) / np.outer(spread, spread))
        own = 1 / np.maximum(together.clip(0, 1).sum(axis=1) - 0.05 * len(spread), 1)
        fired = own * np.log(rates[1] / rates[0])
        silent = own * np.log((1 - rates[1]) / (1 - rates[0]))
        prior = np.log((belief.sum() + 1) / (len(belief) - belief.sum() + 1))
        evidence = prior + votes @ (fired - silent) + silent.sum()
        # The marked label is one more voter, whose accuracy is estimated like the others'.
        right = np.clip([1 - (toxic * (1 - belief)).sum() / max((1 - belief).sum(), 1), (toxic * belief).sum() / max(belief.sum(), 1)], 0.6, 0.995)
        evidence += np.where(toxic == 1, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        belief = 1 / (1 + np.exp(-evidence.clip(-30, 30)))
    return belief


def fit(labelled: DataFrame) -> Model:
    """Learn from `labelled` (doc_id, text, toxic); rows without a label are ignored."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [features(text.as_py()).astype(np.int32) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.list_(pa.int32()))], names=["toxic", "slots"])

    known = labelled.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text")
    share = TRAINING_DOCUMENTS / max(known.count(), 1)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    slots = sample.select("toxic", "text").mapInArrow(extract, "toxic int, slots array<int>")
    counts = slots.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("toxic").alias("n"), F.sum("toxic").alias("bad"))
    size, bad = sample.agg(F.count("doc_id"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < size:
        return Model(np.empty(0, np.int64), np.empty(0), 3.0 if size and bad == size else -3.0)
    surplus = (F.col("bad") - F.col("n") * F.lit(bad / size)) / F.sqrt(F.col("n") + F.lit(1.0))
    chosen = counts.where("n >= 3").select("slot", surplus.alias("surplus")).orderBy(F.abs("surplus").desc(), "slot").limit(FEATURES).collect()
    columns = {row["slot"]: i for i, row in enumerate(chosen)}
    lexicon = np.array([i for i, row in enumerate(chosen) if row["surplus"] > 0 or row["slot"] < len(_PATTERNS)][:VOTERS], np.int64)
    wanted = F.array_intersect("slots", F.lit(list(columns)).cast("array<int>"))
    rows = slots.select("toxic", wanted.alias("slots")).collect()
    toxic = np.array([row["toxic"] for row in rows])
    at = np.repeat(np.arange(len(rows)), [len(row["slots"]) for row in rows])
    column = np.array([columns[s] for row in rows for s in row["slots"]], np.int64)
    votes = np.zeros((len(rows), len(columns)), np.uint8)
    votes[at, column] = 1
    belief = _votes_to_posteriors(votes[:, lexicon], toxic)
    weights, bias = _logistic(at, column, belief, len(columns))
    return Model(np.array(list(columns), np.int64), weights, bias)


def _logistic(rows: np.ndarray, columns: np.ndarray, wanted: np.ndarray, size: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse 0/1 features and soft labels, by Adam on the whole sample."""
    w, first, second = (np.zeros(size + 1) for _ in range(3))
    n = len(wanted)
    for step in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-(np.bincount(rows, w[columns], n) + w[-1]).clip(-30, 30))) - wanted
        slope = np.append(np.bincount(columns, miss[rows], size), miss.sum()) / n + 1e-5 * w
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from a score of 0.5).

    A null or empty text has the score of a text without any known word. Only doc_id and text are read.
    """
    order = np.argsort(model.slots)
    slots, weights = model.slots[order], model.weights[order]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(SLOTS, np.float32)
        table[slots] = weights
        for batch in batches:
            total = np.array([table[features(text.as_py()).astype(np.int64)].sum(dtype=np.float64) for text in batch.column(1)]) + model.bias
            found = 1 / (1 + np.exp(-total.clip(-30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double, predicted int")
