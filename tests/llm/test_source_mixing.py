"""The source mixture: exact targets, words near them, bounded copies; on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from cohortlens.llm.source_mixing import mix, plan_mixture

SCHEMA = "doc_id long, text string, source string, size long, copies string, target double"


def plain_targets(sizes: dict[str | None, int], most: int = 3) -> dict[str | None, float]:
    """Share by weight, fill sources that are above their limit, and share the excess until none is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / total for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(9)
    sources = ["big"] * 500 + ["Ä", "z", "a\u0000b", ""] * 60 + [None] * 40 + ["tiny"] * 3 + ["blank"] * 2
    rows = [(i, None if s == "blank" else " \n".join(["w"] * min(int(rng.paretovariate(0.9) * 8), 4000)), s, 5, "clash", 0.0) for i, s in enumerate(sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_words_come_near_exact_targets(documents):
    rows = plan_mixture(documents).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    text = {r.doc_id: r.text for r in documents.collect()}
    for r in rows:
        assert r.size == len((text[r.doc_id] or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    wanted = plain_targets(sizes)
    assert len(rows) == len(text) and len({r.source for r in rows}) == 8
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= max(largest[source] / 8, 0.01 * target), source


def test_plan_does_not_depend_on_partitions(documents):
    first = {r.doc_id: r.copies for r in plan_mixture(documents).collect()}
    assert first == {r.doc_id: r.copies for r in plan_mixture(documents.orderBy("text").coalesce(2)).collect()}


def test_mixture_repeats_whole_rows(documents):
    plan = {r.doc_id: r.copies for r in plan_mixture(documents).collect() if r.copies}
    mixed = mix(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == plan


def test_given_weights_and_odd_tables(spark, documents):
    only = spark.createDataFrame([("big", 1.0)], "source string, weight double")
    assert {r.source for r in plan_mixture(documents, only).collect()} == {"big"}
    assert plan_mixture(documents.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, None, None), (1, " ", None), (None, "", "a")], "doc_id long, text string, source string")
    assert [(r["size"], r.target) for r in plan_mixture(blank).collect()] == [(0, 0.0)] * 3
