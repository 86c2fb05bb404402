"""Rows that hold for several periods give the same cleaning as one row per period; lookalikes are made up for the test."""

import pytest
from pyspark.sql import functions as F
from cohortlens.operators import periods as P
from cohortlens.sources.tables import load_tables
from tests.conftest import sf

UID = "customer_unique_id"
PERIODS = [(0, "2017-01-01", "2018-01-01"), (1, "2017-01-01", "2018-01-16"), (2, "2017-06-10", "2017-09-01"), (3, "2016-01-01", "2019-01-01")]


@pytest.fixture(scope="module")
def extracts(spark):
    t = load_tables(spark, sf("odd"))
    calendar = spark.createDataFrame(PERIODS, "period int, period_start string, period_end string")
    customers, payments = P.customer_spans(t, calendar).checkpoint(), P.payment_spans(t, calendar).checkpoint()
    # Every third customer gets a lookalike with a smaller id, which is there in some periods only.
    few = F.filter("periods", lambda p: p % 2 == 1)
    copies = customers.where(F.col(UID) % 3 == 0).withColumn("periods", few).where(F.size("periods") > 0).withColumn(UID, -F.col(UID) - 1)
    return customers.unionByName(copies).checkpoint(), payments


def test_a_customer_without_new_orders_has_one_row_for_all_periods(extracts):
    customers = extracts[0]
    assert customers.count() < 0.6 * P.by_period(customers).count()
    assert customers.count() == customers.select(UID, "periods").distinct().count()
