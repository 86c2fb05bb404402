"""The customer list for marketing, and the favourite category with its ties (rows made up for the test)."""

from decimal import Decimal

from cohortlens.operators import customers as C


def test_ties_of_the_favourite_category(spark):
    spend = [(1, "b", 1, "5.00"), (1, "a", 9, "4.99"), (2, "b", 1, "5.00"), (2, "c", 2, "5.00"), (3, "é", 2, "5.00"), (3, "z", 2, "5.00"), (3, "Z", 2, "5.00")]
    rows = spark.createDataFrame([(u, c, n, Decimal(x)) for u, c, n, x in spend],
                                 "customer_unique_id long, product_category_name_english string, CategoryCount long, TotalSpentPerCategory decimal(28,2)")
    assert {tuple(r) for r in C.favourite_category(rows).collect()} == {(1, "b"), (2, "c"), (3, "Z")}
