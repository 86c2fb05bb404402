"""Segments that stay full, and their upkeep over periods, on rows made up for the tests."""

import random

import pytest
from cohortlens.operators import segments as S

SCHEMA = "period int, customer_unique_id long, a double, b double"


def nearest(row, centroids):
    return min(range(len(centroids)), key=lambda i: (sum((x - y) ** 2 for x, y in zip(row, centroids[i])), i))


def check_laws(spark, points, k, restarts=3):
    df = spark.createDataFrame([(0, i, *map(float, p)) for i, p in enumerate(points)], SCHEMA)
    fit = S.fit_segments(df, ["a", "b"], k, restarts=restarts)
    members = [[] for _ in range(k)]
    for p in points:
        members[nearest(p, fit.centroids)].append(p)
    assert len(fit.centroids) == k and fit.centroids == sorted(fit.centroids)
    if len(set(points)) >= k:
        assert all(members)
    for rows, centroid in zip(members, fit.centroids):
        if rows:
            assert centroid == pytest.approx([sum(v) / len(rows) for v in zip(*rows)])
    cost = sum(sum((x - y) ** 2 for x, y in zip(p, fit.centroids[nearest(p, fit.centroids)])) for p in points)
    assert fit.cost == pytest.approx(cost) and cost <= min(fit.costs) * (1 + 1e-9) + 1e-9
    sizes = {r["segment"]: r["size"] for r in S.segment_sizes(df, fit).collect()}
    assert sizes == {i: len(m) for i, m in enumerate(members)}


def test_outliers_leave_no_segment_empty(spark):
    rng = random.Random(2)
    crowd = [(rng.random(), rng.random()) for _ in range(40)]
    check_laws(spark, [*crowd, (1e6, 1e6), (-1e6, 1e6)], 12)


def test_repeated_rows_and_few_distinct_ones(spark):
    check_laws(spark, [(0.1, 0.2)] * 30 + [(0.3, 0.1)] * 5 + [(5, 5), (6, 5), (7, 9)], 5)
    check_laws(spark, [(0.1, 0.7)] * 9 + [(1 / 3, 2)] * 9, 4)


@pytest.fixture(scope="module")
def drifting(spark):
    """Three groups; in period 2 customers are dealt to them anew, period 4 has only new customers."""
    rows = []
    for period in range(5):
        rng = random.Random(5)
        for uid in range(90):
            group = uid % 3 if period < 2 else uid // 30
            rows.append((period, uid + (1000 if period == 4 else 0), group * 10 + rng.random(), rng.random()))
    return spark.createDataFrame(rows, SCHEMA).cache()
