"""Payments, features and segment scores step by step against plain loops, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from math import comb
from statistics import fmean, pstdev

import pytest

from cohortlens.operators import cleaning as K
from cohortlens.operators import features as E
from cohortlens.operators import segments as S

UID = "customer_unique_id"
CLEAN = (f"period int, {UID} long, LastOrderDate timestamp_ntz, TotalOrders long, TotalSpent decimal(28,2), TotalFreight decimal(28,2), nb_item long, "
         "AverageReviewScore double, NumberOfReviews long, NumberOfCommentTitles long, NumberOfComments long, DeliveryDelay double, AvgWeight double, "
         "TotalInstallments long, ActualDeliveryTime double, boleto_pct double, voucher_pct double")


@pytest.fixture(scope="module")
def payments(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(30), rng.choice([*K.SHARE_TYPES, "not_defined"]), rng.randrange(5), Decimal(rng.randrange(5000)) / 100) for _ in range(70)]
    rows += [(40, "boleto", None, None), (41, "voucher", 0, Decimal(0)), (None, "voucher", 1, Decimal(5))]
    return rows, spark.createDataFrame(rows, f"{UID} long, payment_type string, TotalInstallments long, TotalPaymentValue decimal(28,2)")


def test_payment_totals_pivot_and_shares(payments):
    rows, frame = payments
    total, installments, by_type = defaultdict(list), defaultdict(list), defaultdict(Decimal)
    for uid, kind, n, value in rows:
        total[uid] += [value] if value is not None else []
        installments[uid] += [n] if n is not None else []
        by_type[uid, kind] += value or 0
    expected = {u: (sum(total[u]) if total[u] else None, sum(installments[u]) if installments[u] else None) for u in total}
    assert {r[0]: (r[1], r[2]) for r in K.payment_totals(frame).collect()} == expected
    pivot = {r[UID]: tuple(r[k] for k in K.SHARE_TYPES) for r in K.payment_pivot(frame).collect()}
    assert pivot == {u: tuple(by_type[u, k] for k in K.SHARE_TYPES) for u in total}
    for r in K.payment_shares(frame).collect():
        paid = expected[r[UID]][0]
        for kind in K.SHARE_TYPES:
            assert r[f"{kind}_pct"] == (pytest.approx(float(100 * by_type[r[UID], kind] / paid)) if paid else None)


def test_category_count_is_repaired_and_incomplete_rows_go(spark):
    rows = spark.createDataFrame([(1, 0, 1.0, 5.0), (2, None, 1.0, 5.0), (3, 4, 1.0, None)], f"{UID} long, DifferentCategories long, TotalPaymentValue double, AvgWeight double")
    repaired = K.repair_category_count(rows)
    assert [tuple(r) for r in K.drop_incomplete(repaired).orderBy(UID).collect()] == [(1, 1, 5.0), (2, None, 5.0)]


@pytest.fixture(scope="module")
def clean(spark):
    rng, rows = random.Random(2), []
    for period in range(4):
        for uid in rng.sample(range(60), 40):
            day = dt.datetime(2017, 1 + 3 * period, 1) + dt.timedelta(hours=rng.randrange(1000))
            # All reviews of period 3 have the same score, and some customers have no delivery time.
            rows.append((period, uid, day, rng.randrange(1, 4), Decimal(rng.randrange(1, 9999)) / 100, Decimal(rng.randrange(999)) / 100, rng.randrange(6),
                         4.0 if period == 3 else float(rng.randrange(1, 6)), rng.randrange(3), rng.randrange(2), rng.randrange(2), rng.uniform(-9, 9),
                         rng.uniform(10, 900), rng.randrange(9), rng.choice([None, rng.uniform(1, 30)]), rng.uniform(0, 100), 0.0))
    return [dict(zip([c.split()[0] for c in CLEAN.split(", ")], r, strict=True)) for r in rows], spark.createDataFrame(rows, CLEAN)


@pytest.fixture(scope="module")
def features(clean):
    """The twelve features by period and customer, from plain loops."""
    rows, last, found = clean[0], {}, {}
    for r in rows:
        last[r["period"]] = max(last.get(r["period"], r["LastOrderDate"]), r["LastOrderDate"])
    for r in rows:
        weighted = r["NumberOfReviews"] / 2 + r["NumberOfCommentTitles"] / 4 + r["NumberOfComments"] / 4
        found[r["period"], r[UID]] = r | {
            "Recency": (last[r["period"]] - r["LastOrderDate"]).days, "Frequency": r["TotalOrders"],
            "AvgBasket": float(r["TotalSpent"] + r["TotalFreight"]) / r["TotalOrders"], "EngagementIndex": weighted / r["nb_item"] if r["nb_item"] else None}
    return {key: {f: None if row[f] is None else float(row[f]) for f in E.FEATURES_12} for key, row in found.items()}


@pytest.fixture(scope="module")
def scaled(clean):
    return E.standardize(E.prepare_features(clean[1])).cache()


def close(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert [name for name, x in found[key].items() if x is None] == [name for name, x in values.items() if x is None]
        known = {name: x for name, x in values.items() if x is not None}
        assert {name: found[key][name] for name in known} == pytest.approx(known, rel=1e-9, abs=1e-9), key


def by_period(features, name):
    values = defaultdict(list)
    for (period, _), row in features.items():
        if row[name] is not None:
            values[period].append(row[name])
    return values


def test_features_and_their_scaling(clean, features, scaled):
    def table(df):
        return {(r["period"], r[UID]): {f: r[f] for f in E.FEATURES_12} for r in df.collect()}

    close(table(E.prepare_features(clean[1])), features)
    expected = {key: {} for key in features}
    for name in E.FEATURES_12:
        values = by_period(features, name)
        for (period, uid), row in features.items():
            spread = pstdev(values[period]) if len(set(values[period])) > 1 else None
            expected[period, uid][name] = None if row[name] is None else (row[name] - fmean(values[period])) / spread if spread else 0.0
    close(table(scaled), expected)


def agreement(a, b):
    """Adjusted Rand index from all pairs of the customers in both."""
    both = [(a[u], b[u]) for u in a.keys() & b.keys()]
    same = sum(comb(n, 2) for n in Counter(both).values())
    left, right = (sum(comb(n, 2) for n in Counter(x[i] for x in both).values()) for i in (0, 1))
    expected, most = left * right / comb(len(both), 2), (left + right) / 2
    return len(both), 1.0 if most == expected else (same - expected) / (most - expected)


def labelled(scaled, names, centroids):
    labels = defaultdict(dict)
    for r in scaled.collect():
        if all(r[f] is not None for f in names):
            labels[r["period"]][r[UID]] = min(range(len(centroids)), key=lambda i: (sum((r[f] - c) ** 2 for f, c in zip(names, centroids[i], strict=True)), i))
    return labels


def test_segment_stability_of_fitted_and_fixed_models(scaled):
    names = list(E.FEATURES_7)
    found, fit = S.segment_stability(scaled, names, 4, restarts=2)
    labels = labelled(scaled, names, fit.centroids)
    expected = {p: agreement(labels[0], own) for p, own in labels.items()}
    assert {r["period"]: (r["n"], r["ari"]) for r in found.collect()} == {p: (n, pytest.approx(a)) for p, (n, a) in expected.items()}
    configs = [("seven", names, 4), ("three", names[:3], 2)]
    sweep = S.stability_sweep(scaled, configs, restarts=2).collect()
    assert Counter((r["config"], r["k"]) for r in sweep) == {("seven", 4): 4, ("three", 2): 4}
    assert {r["period"]: (r["n"], r["ari"]) for r in sweep if r["k"] == 4} == {p: (n, pytest.approx(a)) for p, (n, a) in expected.items()}
    scan = S.segment_count_scan(scaled, names, [4], restarts=2).collect()
    assert {r["period"]: r["ari"] for r in scan} == pytest.approx({p: a for p, (_, a) in expected.items()})
    assert [r["cost"] for r in scan] == pytest.approx([fit.cost] * 4)


def test_cohort_profiles_and_moves(clean, features, scaled):
    base = {u for p, u in features if p == 0}
    assert sorted((r["period"], r[UID]) for r in S.baseline_cohort(scaled).collect()) == sorted((p, u) for p, u in features if u in base)
    names = list(E.FEATURES_7)
    centroids = S.smallest_id_centroids(scaled, names, 3)
    labels, frame = labelled(scaled, names, centroids), S.assign_segments(scaled, names, centroids)
    moves = Counter((p, labels[0][u], s) for p, own in labels.items() if p for u, s in own.items() if u in labels[0])
    assert {tuple(r)[:3]: r["customers"] for r in S.segment_migration(frame).collect()} == moves
    profiles = S.segment_profiles(frame, E.prepare_features(clean[1]), names).collect()
    assert len(profiles) == len(names) * len({(p, s) for p, own in labels.items() for s in own.values()})
    for r in profiles:
        own = [u for u, s in labels[r["period"]].items() if s == r["segment"]]
        mean = fmean(features[r["period"], u][r["feature"]] for u in own)
        assert (r["size"], r["share"], r["mean"]) == (len(own), pytest.approx(len(own) / len(labels[r["period"]])), pytest.approx(mean))


def test_first_period_that_calls_for_a_new_model(spark):
    rows = [("a", 0, 1.0), ("a", 3, 0.2), ("a", 2, 0.79), ("a", 1, 0.8), ("b", 0, 1.0), ("b", 1, None)]
    found = S.retrain_horizon(spark.createDataFrame(rows, "config string, period int, ari double"))
    assert sorted(map(tuple, found.collect())) == [("a", 2, 0.79), ("b", None, None)]
