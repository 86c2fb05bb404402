"""Hand-worked cases for the semantic rules of the operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.dates import fractional_days
from cohortlens.operators import cleaning as K
from cohortlens.operators import customers as C
from cohortlens.operators import features as X
from cohortlens.operators import periods as P
from cohortlens.operators import reports as R
from cohortlens.operators import segments as S
from tests.builders import bundle, ts

UID = "customer_unique_id"


def _order(oid, cid, status="delivered", purchase="2018-01-10 10:00:00", **kw):
    row = {"order_id": oid, "customer_id": cid, "order_status": status,
           "order_purchase_timestamp": ts(purchase),
           "order_approved_at": ts(purchase),
           "order_estimated_delivery_date": ts("2018-01-20 00:00:00"),
           "order_delivered_customer_date": ts("2018-01-18 12:00:00")}
    row.update({k: (ts(v) if isinstance(v, str) else v) for k, v in kw.items()})
    return row


def _cust(cid, uid, city="A", zip_="00001", state="SP"):
    return {"customer_id": cid, "customer_unique_id": uid, "customer_city": city,
            "customer_state": state, "customer_zip_code_prefix": zip_}


def _item(oid, n=1, pid=1, price="10.00", freight="1.00", seller=7):
    return {"order_id": oid, "order_item_id": n, "product_id": pid, "seller_id": seller,
            "price": Decimal(price), "freight_value": Decimal(freight),
            "shipping_limit_date": ts("2018-01-12 00:00:00")}


PRODUCT = {"product_id": 1, "product_category_name": "cat_a", "product_weight_g": 100.0,
           "product_length_cm": 1.0, "product_height_cm": 2.0, "product_width_cm": 3.0}


def test_valid_statuses_are_exact(spark):
    statuses = ["cancelled", "canceled", "unavailable", None, "delivered"]
    t = bundle(spark, shop_orders=[_order(i, 1, s) for i, s in enumerate(statuses)],
               shop_customers=[_cust(1, 100)])
    row = C.customer_rfm_basics(t).collect()[0]
    assert row["TotalOrders"] == 2


def test_cutoff_rolls_impossible_days_forward(spark):
    t = bundle(spark, shop_orders=[_order(1, 1, purchase="2018-05-31 10:00:00")])
    row = R.lookback_window(t.orders, 3).collect()[0]
    assert row["cutoff"] == dt.datetime(2018, 3, 3)
    assert row["anchor"] == dt.datetime(2018, 5, 31, 10)


def test_period_is_half_open(spark):
    rows = [_order(1, 1, purchase="2017-01-01 00:00:00"),
            _order(2, 2, purchase="2017-12-31 23:59:59"),
            _order(3, 3, purchase="2018-01-01 00:00:00")]
    t = bundle(spark, shop_orders=rows, order_items=[_item(i) for i in (1, 2, 3)],
               products=[PRODUCT], shop_customers=[_cust(i, 100 + i) for i in (1, 2, 3)])
    got = sorted(r[UID] for r in P.customer_extract_period(t).collect())
    assert got == [101, 102]


def test_delay_threshold_is_exact_seconds(spark):
    rows = [_order(1, 1, purchase="2018-01-10 00:00:00",
                   order_delivered_customer_date="2018-01-23 00:00:00"),
            _order(2, 1, purchase="2018-01-10 00:00:00",
                   order_delivered_customer_date="2018-01-22 23:59:59")]
    got = R.late_deliveries(bundle(spark, shop_orders=rows).orders).collect()
    assert [r["order_id"] for r in got] == [1]
    assert got[0]["delay_days"] == pytest.approx(3.0)


def test_recency_counts_whole_days(spark):
    df = spark.createDataFrame(
        [(0, 1, ts("2018-01-01 23:00:00")), (0, 2, ts("2018-01-02 01:00:00"))],
        "period int, customer_unique_id long, LastOrderDate timestamp_ntz")
    got = {r[UID]: r["Recency"] for r in X.feature_recency(df).collect()}
    assert got == {1: 0, 2: 0}


def test_seller_and_item_thresholds_are_strict(spark):
    orders = [_order(1, 1), _order(2, 1)]
    items = ([_item(1, 1, price="100000.00", seller=1), _item(2, 1, price="100000.01", seller=2)]
             + [_item(1, n, seller=3) for n in range(2, 32)]
             + [_item(2, n, seller=4) for n in range(2, 33)])
    t = bundle(spark, shop_orders=orders, order_items=items,
               sellers=[{"seller_id": s} for s in (1, 2, 3, 4)])
    assert [r[0] for r in R.high_revenue_sellers(t.sellers, t.items, t.orders).collect()] == [2]
    assert [r[0] for r in R.new_active_sellers(t.orders, t.items).collect()] == [4]


def test_profile_takes_first_order_of_any_status(spark):
    t = bundle(spark, shop_orders=[_order(1, 1, "cancelled", "2018-01-01 00:00:00"),
                                   _order(2, 2, "delivered", "2018-02-01 00:00:00")],
               shop_customers=[_cust(1, 100, city="A"), _cust(2, 100, city="B")])
    row = C.customer_profile(t).collect()[0]
    assert row["customer_city"] == "A"
    assert row["FirstOrderDate"] == dt.datetime(2018, 1, 1)


def test_worst_zips_count_review_rows(spark):
    orders = [_order(i, i) for i in range(30)]
    reviews = [{"review_id": i, "order_id": i, "review_score": 3} for i in range(30)]
    reviews.append({"review_id": 99, "order_id": 0, "review_score": 1})
    t = bundle(spark, shop_orders=orders, order_reviews=reviews,
               shop_customers=[_cust(i, i, zip_="01234") for i in range(30)])
    rows = R.worst_rated_zips(t.customers, t.orders, t.reviews).collect()
    assert rows[0]["total_orders"] == 31 and rows[0]["customer_zip_code_prefix"] == "01234"


def test_extract_spend_reviews_and_dropouts(spark):
    orders = [_order(1, 1), _order(2, 2, order_delivered_customer_date=None)]
    items = [_item(1, 1, price="10.00"), _item(1, 2, price="10.00"), _item(2, 1)]
    reviews = [{"review_id": 1, "order_id": 1, "review_score": 5},
               {"review_id": 2, "order_id": 1, "review_score": 4}]
    t = bundle(spark, shop_orders=orders, order_items=items, order_reviews=reviews,
               products=[PRODUCT], shop_customers=[_cust(1, 100), _cust(2, 200)])
    rows = C.customer_extract(t).collect()
    assert [r[UID] for r in rows] == [100]
    assert rows[0]["TotalSpent"] == Decimal("20.00")
    assert rows[0]["NumberOfReviews"] == 2


def test_unreviewed_person_has_null_review_columns(spark):
    t = bundle(spark, shop_orders=[_order(1, 1)], order_items=[_item(1)],
               products=[PRODUCT], shop_customers=[_cust(1, 100)])
    row = C.customer_extract(t).collect()[0]
    assert row["NumberOfReviews"] is None and row["AverageReviewScore"] is None


def test_category_spend_merges_unknown_categories(spark):
    prods = [{"product_id": 1, "product_category_name": None},
             {"product_id": 2, "product_category_name": "untranslated"}]
    t = bundle(spark, shop_orders=[_order(1, 1)], order_items=[_item(1, 1, 1), _item(1, 2, 2)],
               products=prods, shop_customers=[_cust(1, 100)],
               category_translation=[{"product_category_name": "x",
                                      "product_category_name_english": "x"}])
    rows = C.category_spend(t).collect()
    assert [(r[1], r[2]) for r in rows] == [("Miscellaneous", 2)]


def test_snapshot_keeps_later_delivery(spark):
    orders = [_order(1, 1, purchase="2017-12-30 00:00:00",
                     order_delivered_customer_date="2018-01-05 00:00:00")]
    t = bundle(spark, shop_orders=orders, order_items=[_item(1)], products=[PRODUCT],
               shop_customers=[_cust(1, 100)])
    row = P.customer_extract_period(t).collect()[0]
    assert row["ActualDeliveryTime"] == pytest.approx(6.0)


def _extract_row(spark, uid, spent, freight, paid=None, **kw):
    base = {"period": 0, UID: uid, "customer_city": "A", "FirstOrderDate": ts("2018-01-01 00:00:00"),
            "TotalSpent": Decimal(spent), "TotalFreight": Decimal(freight),
            "AverageReviewScore": 4.0, "NumberOfReviews": 1, "NumberOfCommentTitles": 0,
            "NumberOfComments": 0, "DifferentCategories": 1, "AvgWeight": 1.0}
    base.update(kw)
    return base


def _cust_df(spark, rows):
    schema = ("period int, customer_unique_id long, customer_city string, FirstOrderDate timestamp_ntz, "
              "TotalSpent decimal(28,2), TotalFreight decimal(28,2), AverageReviewScore double, "
              "NumberOfReviews long, NumberOfCommentTitles long, NumberOfComments long, "
              "DifferentCategories long, AvgWeight double")
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def _pay_df(spark, rows):
    return spark.createDataFrame(
        [(0, u, t, 1, 1, Decimal(v)) for u, t, v in rows],
        "period int, customer_unique_id long, payment_type string, PaymentCount long, "
        "TotalInstallments long, TotalPaymentValue decimal(28,2)")


def test_payment_balance_within_ten_percent_of_paid(spark):
    cust = _cust_df(spark, [_extract_row(spark, 1, "80.00", "10.00"),
                            _extract_row(spark, 2, "79.99", "10.00", customer_city="B")])
    pay = _pay_df(spark, [(1, "credit_card", "100.00"), (2, "credit_card", "100.00")])
    kept = K.check_payment_balance(K.attach_payments(cust, pay, ["period"]))
    assert [r[UID] for r in kept.collect()] == [1]


def test_payment_shares_drop_other_types_and_zero_totals(spark):
    cust = _cust_df(spark, [_extract_row(spark, 1, "1", "0"), _extract_row(spark, 2, "1", "0",
                                                                          customer_city="B")])
    pay = _pay_df(spark, [(1, "credit_card", "99.00"), (1, "not_defined", "1.00"),
                          (2, "credit_card", "0.00")])
    kept = K.check_payment_shares(K.attach_payments(cust, pay, ["period"]))
    assert kept.count() == 0


def test_lookalikes_keep_smallest_id(spark):
    cust = _cust_df(spark, [_extract_row(spark, 2, "5", "0"), _extract_row(spark, 1, "5", "0")])
    assert [r[UID] for r in K.dedup_lookalikes(cust, ["period"]).collect()] == [1]


def test_unreviewed_pass_range_but_fail_counts(spark):
    cust = _cust_df(spark, [_extract_row(spark, 1, "5", "0", AverageReviewScore=None,
                                         NumberOfReviews=None, NumberOfCommentTitles=None,
                                         NumberOfComments=None)])
    assert K.check_review_range(cust).count() == 1
    assert K.check_review_counts(cust).count() == 0


def test_engagement_index(spark):
    df = spark.createDataFrame([(2, 1, 1, 3)], "NumberOfReviews long, NumberOfCommentTitles long, "
                               "NumberOfComments long, nb_item long")
    assert X.feature_engagement(df).collect()[0]["EngagementIndex"] == pytest.approx(0.5)


def test_standardize_population_and_constant(spark):
    df = spark.createDataFrame([(0, i, float(v), 5.0) for i, v in enumerate([1, 2, 3])],
                               "period int, customer_unique_id long, a double, b double")
    rows = sorted(X.standardize(df, ["a", "b"]).collect(), key=lambda r: r[UID])
    assert [round(r["a"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["b"] for r in rows] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("b,expected", [([0, 0, 1, 2], 0.571429), ([1, 1, 0, 0], 1.0),
                                        ([0, 1, 0, 1], -0.5)])
def test_ari_examples(spark, b, expected):
    la = spark.createDataFrame(list(enumerate([0, 0, 1, 1])), "customer_unique_id long, segment int")
    lb = spark.createDataFrame([(1, i, s) for i, s in enumerate(b)],
                               "period int, customer_unique_id long, segment int")
    row = S.adjusted_rand_index(la, lb).collect()[0]
    assert row["ari"] == pytest.approx(expected, abs=1e-6)


def test_kmeans_recovers_planted_groups(spark):
    import random
    rnd = random.Random(1)
    centers = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = []
    for g, (cx, cy) in enumerate(centers):
        for i in range(30):
            rows.append((0, g * 100 + i, cx + rnd.uniform(-0.5, 0.5), cy + rnd.uniform(-0.5, 0.5), g))
    df = spark.createDataFrame(rows, "period int, customer_unique_id long, a double, b double, g int")
    fit = S.fit_segments(df, ["a", "b"], 3, restarts=3)
    labels = S.assign_segments(df, ["a", "b"], fit.centroids)
    truth = df.select(UID, F.col("g").alias("segment"))
    assert S.adjusted_rand_index(truth, labels).collect()[0]["ari"] == pytest.approx(1.0)
    assert fit.cost == min(fit.costs)
    assert fit.centroids == sorted(fit.centroids)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_day_differences_ignore_the_session_time_zone(spark, zone):
    # Clocks in Sao Paulo skipped the midnight of 2017-10-15.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("SELECT timestamp_ntz'2017-10-15 00:00:00' a, timestamp_ntz'2017-10-18 00:00:00' b")
        assert row.select(fractional_days(row.a, row.b)).first()[0] == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
