"""Reports and extracts against plain loops over the rows of the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean

import pyarrow.parquet as pq
import pytest

from cohortlens.operators import customers, orders, periods, reports, validation
from cohortlens.sources.tables import load_tables
from tests.conftest import sf

DAY = dt.timedelta(days=1)


class Rows:
    """The odd tables as lists of dicts, with the lookups that the loops share."""

    def __init__(self) -> None:
        for name in ("shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
                     "products", "sellers", "geolocation", "category_translation"):
            setattr(self, name, pq.read_table(f"{sf('odd')}/{name}.parquet").to_pylist())
        self.order = {o["order_id"]: o for o in self.shop_orders}
        self.customer = {c["customer_id"]: c for c in self.shop_customers}
        self.product = {p["product_id"]: p for p in self.products}
        self.anchor = max(o["order_purchase_timestamp"] for o in self.shop_orders)

    def person(self, order_id: int) -> int | None:
        order = self.order.get(order_id)
        found = self.customer.get(order["customer_id"]) if order else None
        return found["customer_unique_id"] if found else None

    def valid(self, order_id: int) -> bool:
        return self.order[order_id]["order_status"] not in (None, "cancelled", "unavailable")


@pytest.fixture(scope="module")
def rows():
    return Rows()


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, sf("odd"))


def test_high_revenue_sellers(rows, tables):
    known, total = {s["seller_id"] for s in rows.sellers}, defaultdict(Decimal)
    for item in rows.order_items:
        if item["seller_id"] in known and rows.order.get(item["order_id"], {}).get("order_status") == "delivered":
            total[item["seller_id"]] += item["price"]
    limit = sorted(total.values())[len(total) // 2]
    found = reports.high_revenue_sellers(tables.sellers, tables.items, tables.orders, float(limit))
    assert {r[0]: r[1] for r in found.collect()} == {s: x for s, x in total.items() if x > limit}


def test_new_active_sellers(rows, tables):
    first, sold = {}, defaultdict(int)
    for item in rows.order_items:
        order, seller = rows.order.get(item["order_id"]), item["seller_id"]
        if order and order["order_approved_at"]:
            first[seller] = min(first.get(seller, order["order_approved_at"]), order["order_approved_at"])
        sold[seller] += bool(order and item["product_id"] is not None and order["order_status"] == "delivered")
    found = reports.new_active_sellers(tables.orders, tables.items, 400, 2)
    wanted = {s: (t, sold[s]) for s, t in first.items() if t >= rows.anchor - 400 * DAY and sold[s] > 2}
    assert wanted and {r[0]: (r[1], r[2]) for r in found.collect()} == wanted


def test_worst_rated_zips(rows, tables):
    cutoff = dt.datetime(rows.anchor.year - 1, rows.anchor.month, rows.anchor.day)
    scores = defaultdict(list)
    for review in rows.order_reviews:
        order = rows.order.get(review["order_id"])
        if order and order["order_status"] not in (None, "cancelled") and order["order_approved_at"] \
                and cutoff <= order["order_approved_at"] <= rows.anchor and order["customer_id"] in rows.customer:
            scores[rows.customer[order["customer_id"]]["customer_zip_code_prefix"]].append(review["review_score"])
    ranked = sorted((mean(x), -len(x), z) for z, x in scores.items() if len(x) > 1)[:5]
    found = reports.worst_rated_zips(tables.customers, tables.orders, tables.reviews, 12, 1, 5).collect()
    assert [(r.customer_zip_code_prefix, r.total_orders) for r in sorted(found, key=lambda r: r["rank"])] == [(z, -n) for _, n, z in ranked]


def test_category_spend(rows, tables):
    english = {c["product_category_name"]: c["product_category_name_english"] for c in rows.category_translation}
    wanted = defaultdict(lambda: [0, Decimal(0)])
    for item in rows.order_items:
        person = rows.person(item["order_id"])
        if person is not None and rows.valid(item["order_id"]) and item["product_id"] in rows.product:
            name = english.get(rows.product[item["product_id"]]["product_category_name"], "Miscellaneous")
            wanted[person, name][0] += 1
            wanted[person, name][1] += item["price"]
    assert {(r[0], r[1]): [r[2], r[3]] for r in customers.category_spend(tables).collect()} == wanted


def test_payment_extract(rows, tables):
    wanted = defaultdict(lambda: [0, 0, Decimal(0)])
    for payment in rows.order_payments:
        person = rows.person(payment["order_id"])
        if person is not None:
            cell = wanted[person, payment["payment_type"]]
            cell[0], cell[1], cell[2] = cell[0] + 1, cell[1] + payment["payment_installments"], cell[2] + payment["payment_value"]
    assert {(r[0], r[1]): [r[2], r[3], r[4]] for r in customers.payment_extract(tables).collect()} == wanted


def test_customer_extract(rows, tables):
    spent, categories, matched = defaultdict(list), defaultdict(set), defaultdict(list)
    for item in rows.order_items:
        person = rows.person(item["order_id"])
        if person is None or not rows.valid(item["order_id"]):
            continue
        spent[person].append((item["price"], item["freight_value"]))
        if item["product_id"] in rows.product:
            product = rows.product[item["product_id"]]
            categories[person].add(product["product_category_name"])
            matched[item["order_id"]].append(product["product_weight_g"])
    delivered, reviews, last, orders = defaultdict(list), defaultdict(list), {}, defaultdict(int)
    for order_id, order in rows.order.items():
        person = rows.person(order_id)
        if person is None or not rows.valid(order_id):
            continue
        orders[person] += 1
        last[person] = max(last.get(person, order["order_purchase_timestamp"]), order["order_purchase_timestamp"])
        if order["order_delivered_customer_date"] and order_id in matched:
            delivered[person].append(order)
    for review in rows.order_reviews:
        person = rows.person(review["order_id"])
        if person is not None and rows.valid(review["order_id"]):
            reviews[person].append(review)
    found = {r.customer_unique_id: r for r in customers.customer_extract(tables).collect()}
    assert found.keys() == delivered.keys()
    for person, row in found.items():
        own = delivered[person]
        assert (row.TotalOrders, row.LastOrderDate) == (orders[person], last[person])
        assert (row.TotalSpent, row.TotalFreight) == tuple(map(sum, zip(*spent[person], strict=True)))
        assert row.DifferentCategories == len(categories[person] - {None})
        assert row.nb_item == sum(len(matched[o["order_id"]]) for o in own)
        late = mean((o["order_delivered_customer_date"] - o["order_estimated_delivery_date"]) / DAY for o in own)
        assert row.DeliveryDelay == pytest.approx(late) and row.AvgItems == pytest.approx(row.nb_item / len(own))
        scores = [r["review_score"] for r in reviews[person] if r["review_score"] is not None]
        assert row.AverageReviewScore == (pytest.approx(mean(scores)) if scores else None)
        assert row.NumberOfComments == (sum(r["review_comment_message"] is not None for r in reviews[person]) if reviews[person] else None)


def test_payment_mix(tables, rows):
    found = {(r.period, r.payment_type): r for r in periods.payment_mix(tables).collect()}
    ends = periods.half_month_ends(periods.DEFAULT_END, periods.DEFAULT_PERIODS)
    start, keys = dt.datetime.fromisoformat(periods.DEFAULT_START), set()
    for period, end in enumerate(ends):
        paid = [p for p in rows.order_payments
                if p["order_id"] in rows.order and start <= rows.order[p["order_id"]]["order_purchase_timestamp"] < end]
        everyone, total = {p["order_id"] for p in paid}, sum(p["payment_value"] for p in paid)
        for kind in {p["payment_type"] for p in paid}:
            mine = [p for p in paid if p["payment_type"] == kind]
            row, value = found[period, kind], sum(p["payment_value"] for p in mine)
            keys.add((period, kind))
            assert (row.orders, row.value_paid) == (len({p["order_id"] for p in mine}), value)
            assert row.orders_pct == pytest.approx(100 * row.orders / len(everyone))
            assert row.value_pct == pytest.approx(float(100 * value / total))
    assert keys == set(found)


def test_repeat_purchase_rate(tables, rows):
    found = {r.period: (r.persons, r.repeat_persons, r.repeat_share) for r in periods.repeat_purchase_rate(tables).collect()}
    start, expected = dt.datetime.fromisoformat(periods.DEFAULT_START), {}
    for period, end in enumerate(periods.half_month_ends(periods.DEFAULT_END, periods.DEFAULT_PERIODS)):
        counts = Counter(rows.customer[o["customer_id"]]["customer_unique_id"] for o in rows.shop_orders
                         if o["customer_id"] in rows.customer and rows.valid(o["order_id"]) and start <= o["order_purchase_timestamp"] < end)
        repeated = sum(n > 1 for n in counts.values())
        expected[period] = (len(counts), repeated, repeated / len(counts))
    assert found == expected


def test_state_delivery_times(tables, rows):
    times = defaultdict(list)
    for o in rows.shop_orders:
        arrived, due = o["order_delivered_customer_date"], o["order_estimated_delivery_date"]
        if o["customer_id"] in rows.customer and rows.valid(o["order_id"]) and arrived and due:
            state = rows.customer[o["customer_id"]]["customer_state"]
            times[state].append(((arrived - o["order_purchase_timestamp"]) / DAY, (arrived - due) / DAY))
    found = reports.state_delivery_times(tables.customers, tables.orders).collect()
    assert {r.customer_state for r in found} == set(times)
    for r in found:
        days, delays = zip(*times[r.customer_state], strict=True)
        assert (r.orders, r.late_orders) == (len(days), sum(d >= 3 for d in delays))
        assert (r.ActualDeliveryTime, r.DeliveryDelay) == pytest.approx((mean(days), mean(delays)))


def test_approximate_category_diversity(tables):
    exact = {r[0]: r.DifferentCategories for r in customers.customer_category_diversity(tables).collect()}
    found = {r[0]: r.DifferentCategories for r in customers.category_diversity_approx(tables).collect()}
    assert exact.keys() == found.keys()
    assert all(abs(found[k] - n) <= math.ceil(0.05 * n) and (n > 1 or found[k] == n) for k, n in exact.items())


def test_zip_centroids_and_unknown_zips(rows, tables):
    places = defaultdict(list)
    for g in rows.geolocation:
        places[g["geolocation_zip_code_prefix"]].append((g["geolocation_lat"], g["geolocation_lng"]))
    places.pop(None, None)

    def centre(values):
        known = [v for v in values if v is not None]
        return pytest.approx(mean(known)) if known else None

    found = {r[0]: tuple(r)[1:] for r in customers.zip_centroids(tables.geolocation).collect()}
    assert found == {z: tuple(centre(v) for v in zip(*points, strict=True)) for z, points in places.items()}

    expected = defaultdict(lambda: [0, 0, set()])
    for c in rows.shop_customers:
        state = expected[c["customer_state"]]
        state[0] += 1
        if c["customer_zip_code_prefix"] not in places:
            state[1] += 1
            state[2] |= {c["customer_unique_id"]} - {None}
    unknown = validation.unknown_zip_customers(tables).collect()
    assert {r[0]: tuple(r)[1:] for r in unknown} == {s: (n, u, len(p)) for s, (n, u, p) in expected.items()}


def test_source_duplicates(rows, tables):
    for r in validation.source_duplicates(tables).collect():
        table = getattr(rows, r["table_name"])
        key = next(iter(table[0]))
        distinct = len({tuple(map(repr, row.values())) for row in table}), len({row[key] for row in table})
        assert tuple(r)[1:] == (len(table), len(table) - distinct[0], len(table) - distinct[1]), r["table_name"]


def test_order_fact(rows, tables):
    """Items, reviews and payments of an order never multiply one another."""
    def grouped(table):
        found = defaultdict(list)
        for row in table:
            found[row["order_id"]].append(row)
        return found

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    items, reviews, paid, repeats = grouped(rows.order_items), grouped(rows.order_reviews), grouped(rows.order_payments), Counter(p["product_id"] for p in rows.products)
    repeats.pop(None, None)
    expected = []
    for order in rows.shop_orders:
        key = order["order_id"]
        own = [i for i in items.get(key, []) for _ in range(max(1, repeats[i["product_id"]]))] if key is not None else []
        opinions, money = ([] if key is None else x.get(key, []) for x in (reviews, paid))
        expected.append((key, order["customer_id"], len(own), sum(repeats[i["product_id"]] > 0 for i in own), total(i["price"] for i in own), total(i["freight_value"] for i in own),
                         len(opinions), total(r["review_score"] for r in opinions), total(p["payment_value"] for p in money)))
    found = orders.order_fact(tables).drop("valid").collect()
    assert Counter(map(tuple, found)) == Counter(expected)
