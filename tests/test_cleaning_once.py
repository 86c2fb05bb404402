"""Cleaning judges every row once; the rows are made up for the tests."""

import datetime as dt
from decimal import Decimal
from cohortlens.operators.features import stack_periods

COLUMNS = "period int, customer_unique_id long, customer_city string, FirstOrderDate timestamp_ntz, TotalSpent decimal(28,2), TotalFreight decimal(28,2), AverageReviewScore double, NumberOfReviews long, NumberOfCommentTitles long, NumberOfComments long, DifferentCategories long, AvgWeight double"
PAYMENTS = "period int, customer_unique_id long, payment_type string, PaymentCount long, TotalInstallments long, TotalPaymentValue decimal(28,2)"


def customer(uid, *, period=0, day=None, spent=90, reviews=1, comments=1, categories=2, weight=5.0):
    return (period, uid, "town", dt.datetime(2017, 1, day or uid), Decimal(spent), Decimal(10), 4.0, reviews, 0, comments, categories, weight)


def test_stacked_frames_keep_every_row(spark):
    frames = [spark.createDataFrame(rows, "b long, a string") for rows in ([(1, "x"), (1, "x")], [], [(2, None)])]
    stacked = stack_periods([frames[0], frames[1], frames[2].select("a", "b")])
    assert sorted((r["period"], r["b"], r["a"]) for r in stacked.collect()) == [(0, 1, "x"), (0, 1, "x"), (2, 2, None)]
