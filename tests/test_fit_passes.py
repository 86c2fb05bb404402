"""All starts of a fit share their passes over the rows, which are made up for the test."""

import random

from cohortlens.operators import segments as S


def test_all_starts_move_in_the_same_passes(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(0, i, rng.gauss(i % 5, 0.4), rng.gauss(i % 3, 0.4)) for i in range(300)]
    df = spark.createDataFrame(rows, "period int, customer_unique_id long, a double, b double")
    moved, once = [], S._nearest_totals

    def counted(blocks, starts, k):
        moved.append(len(starts))
        return once(blocks, starts, k)

    monkeypatch.setattr(S, "_nearest_totals", counted)
    fit = S.fit_segments(df, ["a", "b"], 5, restarts=4)
    assert moved[0] == 4 and moved == sorted(moved, reverse=True)
    assert len(fit.costs) == 4 and fit.cost == min(fit.costs)


def test_all_centroids_are_compared_in_one_step_per_batch(spark):
    rows = spark.createDataFrame([(0, i, float(i), -float(i)) for i in range(50)], "period int, customer_unique_id long, a double, b double")
    centroids = [[10.0, -10.0], [30.0, -30.0], [10.0, -10.0]]
    labels = S.assign_segments(rows, ["a", "b"], centroids)
    assert "ArrowEvalPython" in labels._jdf.queryExecution().executedPlan().toString()
    # Row 20 is as far from both, and the last centroid equals the first.
    assert {r["customer_unique_id"]: r["segment"] for r in labels.collect()} == {i: int(i > 20) for i in range(50)}


def _scattered_blocks(spark):
    rng = random.Random(5)
    rows = spark.createDataFrame([(rng.gauss(i % 4, 0.7), rng.gauss(i % 3, 0.7)) for i in range(3000)], "a double, b double")
    return rows, S.vector_blocks(rows, ["a", "b"]).persist()


def test_one_pass_draws_the_next_row_of_all_starts(spark, monkeypatch):
    rows, blocks = _scattered_blocks(spark)
    passes, once = [], S._collected
    monkeypatch.setattr(S, "_collected", lambda *args: passes.append(1) or once(*args))
    starts = S.spread_starts(blocks, 2, 6, range(9))
    assert len(passes) == 6
    known = {(r["a"], r["b"]) for r in rows.collect()}
    assert len(starts) == 9 and all(len({tuple(c) for c in start} & known) == 6 for start in starts)


def test_steps_at_borders_end_where_passes_over_all_rows_end(spark, monkeypatch):
    _, blocks = _scattered_blocks(spark)
    starts = S.spread_starts(blocks, 2, 6, range(2))
    passes, once = [], S._nearest_totals
    monkeypatch.setattr(S, "_nearest_totals", lambda *args: passes.append(1) or once(*args))
    fast = S.settle_starts(blocks, starts, 6)
    n_fast = len(passes)
    monkeypatch.setattr(S, "BORDER", 0)
    plain = S.settle_starts(blocks, starts, 6)
    assert n_fast < (len(passes) - n_fast) / 2
    for (cost, centroids), (plain_cost, plain_centroids) in zip(fast, plain, strict=True):
        assert abs(cost - plain_cost) < 1e-6
        assert all(abs(x - y) < 1e-9 for c, d in zip(centroids, plain_centroids, strict=True) for x, y in zip(c, d, strict=True))
