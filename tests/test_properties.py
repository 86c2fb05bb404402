"""Distributed statistics against brute-force versions on small generated inputs."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cohortlens.operators import segments as S

values = st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=40)


def brute_ks(a, b):
    pts = sorted(set(a) | set(b))
    return max(abs(sum(x <= p for x in a) / len(a) - sum(x <= p for x in b) / len(b)) for p in pts)


def c2(x):
    return x * (x - 1) / 2


def brute_ari(a, b):
    n = len(a)
    cells, ra, rb = {}, {}, {}
    for x, y in zip(a, b):
        cells[(x, y)] = cells.get((x, y), 0) + 1
        ra[x] = ra.get(x, 0) + 1
        rb[y] = rb.get(y, 0) + 1
    s = sum(c2(v) for v in cells.values())
    sa, sb = sum(c2(v) for v in ra.values()), sum(c2(v) for v in rb.values())
    if n < 2:
        return 1.0
    e = sa * sb / c2(n)
    den = (sa + sb) / 2 - e
    return 1.0 if den == 0 else (s - e) / den


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), min_size=1, max_size=40),
       st.permutations([0, 1, 2, 3]))
def test_ari_matches_brute_force_symmetric_and_relabel_invariant(spark, pairs, perm):
    a = [p[0] for p in pairs]
    b = [p[1] for p in pairs]
    la = spark.createDataFrame(list(enumerate(a)), "customer_unique_id long, segment int")
    lb = spark.createDataFrame([(1, i, s) for i, s in enumerate(b)],
                               "period int, customer_unique_id long, segment int")
    lb_perm = spark.createDataFrame([(1, i, perm[s]) for i, s in enumerate(b)],
                                    "period int, customer_unique_id long, segment int")
    la_as_b = spark.createDataFrame([(1, i, s) for i, s in enumerate(a)],
                                    "period int, customer_unique_id long, segment int")
    lb_as_a = spark.createDataFrame(list(enumerate(b)), "customer_unique_id long, segment int")
    got = S.adjusted_rand_index(la, lb).collect()[0]["ari"]
    assert got == pytest.approx(brute_ari(a, b))
    assert S.adjusted_rand_index(la, lb_perm).collect()[0]["ari"] == pytest.approx(got)
    assert S.adjusted_rand_index(lb_as_a, la_as_b).collect()[0]["ari"] == pytest.approx(got)
