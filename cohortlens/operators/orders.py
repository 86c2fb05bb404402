"""Order-grain tables.

Items, reviews and payments are each totalled per order *before* they meet, so
no table multiplies another: an order with three items and two reviews yields
one row, not six. Every customer-level metric is then a second aggregation of
these order rows, which are far fewer than item rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.status import is_valid_order
from cohortlens.sources.tables import SourceTables


def item_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: item rows, spend, freight, and the measures of items matching a product.

    ``categories`` holds the distinct non-null category names of the matched
    items; an order has at most a few dozen item rows, so the set is small.
    """
    prod = products.select(
        "product_id",
        F.lit(True).alias("_matched"),
        "product_category_name",
        "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("_volume"),
    )
    joined = items.select("order_id", "product_id", "price", "freight_value").join(
        prod, "product_id", "left")
    return joined.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("spent"),
        F.sum("freight_value").alias("freight"),
        F.count("_matched").alias("matched_items"),
        F.sum("product_weight_g").alias("total_weight"),
        F.sum("_volume").alias("total_volume"),
        F.collect_set("product_category_name").alias("categories"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, non-null ids, score sum and count, titles and messages."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_id").alias("review_ids"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count("review_comment_title").alias("titles"),
        F.count("review_comment_message").alias("messages"),
    )


def payment_totals_by_order(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))


def order_fact(t: SourceTables) -> DataFrame:
    """One row per order with its status class and item, review and payment totals."""
    items = item_totals(t.items, t.products)
    return (
        t.orders.select("order_id", "customer_id",
                        is_valid_order(F.col("order_status")).alias("valid"))
        .join(items, "order_id", "left")
        .join(review_totals(t.reviews), "order_id", "left")
        .join(payment_totals_by_order(t.payments), "order_id", "left")
        .select(
            "order_id", "customer_id", "valid",
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
            F.coalesce("matched_items", F.lit(0)).cast("long").alias("matched_items"),
            F.col("spent").cast("decimal(28,2)").alias("spent"),
            F.col("freight").cast("decimal(28,2)").alias("freight"),
            F.coalesce("review_rows", F.lit(0)).cast("long").alias("reviews"),
            F.col("score_sum").cast("long").alias("score_sum"),
            F.col("paid").cast("decimal(28,2)").alias("paid"),
        )
    )


def customer_order_facts(t: SourceTables) -> DataFrame:
    """Orders with their person, the address on the order's customer record, and totals.

    This is the table every customer extract aggregates. Orders whose customer
    record is missing are dropped, like the inner joins of the extract.
    """
    orders = t.orders.select(
        "order_id", "customer_id", "order_status",
        is_valid_order(F.col("order_status")).alias("valid"),
        "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date",
    )
    customers = t.customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix")
    return (
        orders
        .join(item_totals(t.items, t.products), "order_id", "left")
        .join(review_totals(t.reviews), "order_id", "left")
        .join(customers, "customer_id")
    )
