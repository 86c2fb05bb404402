"""Operational reports: late deliveries, seller revenue, new sellers, worst zips.

Every report is anchored on the latest purchase time in the orders table,
whatever the order's status; the wall clock is never read. The anchor is an
uncorrelated scalar subquery, so Spark computes it once (a partial maximum per
task) and the reports scan the orders table without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import fractional_days, minus_days, months_back_midnight
from cohortlens.functions.status import CANCELLED, DELIVERED, is_status, is_valid_order, not_in_statuses


def anchor_of(orders: DataFrame) -> Column:
    """Latest purchase time over all orders, as a scalar subquery column."""
    return orders.agg(F.max("order_purchase_timestamp")).scalar()


def cutoff_of(orders: DataFrame, months: int, anchor: Column | None = None) -> Column:
    """Midnight ``months`` before the anchor; a scalar subquery column unless the anchor is given."""
    if anchor is not None:
        return months_back_midnight(anchor, months)
    return orders.agg(months_back_midnight(F.max("order_purchase_timestamp"), months)).scalar()


def lookback_window(orders: DataFrame, months: int = 3) -> DataFrame:
    """One row: ``months``, the anchor, and midnight ``months`` before it."""
    return orders.agg(F.max("order_purchase_timestamp").alias("anchor")).select(
        F.lit(months).cast("int").alias("months"),
        F.col("anchor"),
        months_back_midnight(F.col("anchor"), months).alias("cutoff"),
    )


def late_deliveries(orders: DataFrame, months: int = 3, min_delay: float = 3.0,
                    anchor: Column | None = None) -> DataFrame:
    """Recent orders, not cancelled, delivered ``min_delay`` days or more after the estimate.

    Recent means approved on or after the cutoff ``months`` before the anchor.
    """
    cutoff = cutoff_of(orders, months, anchor)
    delay = fractional_days(F.col("order_estimated_delivery_date"),
                            F.col("order_delivered_customer_date"))
    return (
        orders
        .where(not_in_statuses(F.col("order_status"), [CANCELLED])
               & (F.col("order_approved_at") >= cutoff)
               & F.col("order_delivered_customer_date").isNotNull()
               & F.col("order_estimated_delivery_date").isNotNull())
        .select("order_id", "customer_id", "order_status",
                "order_estimated_delivery_date", "order_delivered_customer_date",
                delay.alias("delay_days"))
        .where(F.col("delay_days") >= F.lit(float(min_delay)))
    )


def _delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    delivered = orders.where(is_status(F.col("order_status"), DELIVERED)).select("order_id")
    return items.join(delivered, "order_id", "left_semi")


def high_revenue_sellers(sellers: DataFrame, items: DataFrame, orders: DataFrame,
                         threshold: float | str = "100000.00") -> DataFrame:
    """Sellers whose item revenue (price, no freight) on delivered orders exceeds ``threshold``.

    Items are reduced to one partial sum per seller before the seller table is
    joined, so a seller holding a large share of all items costs one row per task.
    """
    revenue = (
        _delivered_items(items, orders)
        .groupBy("seller_id").agg(F.sum("price").alias("total_sales"))
        .where(F.col("total_sales") > F.lit(str(threshold)).cast("decimal(28,2)"))
    )
    known = sellers.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return revenue.join(known, "seller_id", "left_semi").select(
        "seller_id", F.col("total_sales").cast("decimal(28,2)").alias("total_sales"))


def new_active_sellers(orders: DataFrame, items: DataFrame, max_age_days: float = 90,
                       threshold: int = 30, anchor: Column | None = None) -> DataFrame:
    """Sellers whose first approved sale is recent and who sold over ``threshold`` delivered items.

    First sale is the earliest approval among the seller's orders of any status;
    recent means on or after the anchor minus ``max_age_days`` exact days.
    """
    anchor = anchor_of(orders) if anchor is None else anchor
    joined = items.join(
        orders.select("order_id", "order_approved_at", "order_status"), "order_id")
    delivered = is_status(F.col("order_status"), DELIVERED)
    return (
        joined.groupBy("seller_id").agg(
            F.min("order_approved_at").alias("first_sale_date"),
            F.count(F.when(delivered, F.col("product_id"))).alias("total_sold"),
        )
        .where((F.col("first_sale_date") >= minus_days(anchor, max_age_days))
               & (F.col("total_sold") > F.lit(threshold)))
        .select("seller_id", "first_sale_date", "total_sold")
    )


def worst_rated_zips(customers: DataFrame, orders: DataFrame, reviews: DataFrame,
                     months: int = 12, threshold: int = 30, k: int = 5,
                     anchor: Column | None = None) -> DataFrame:
    """The ``k`` zip prefixes with the lowest mean review score over recent orders.

    Each review row counts (an order reviewed twice counts twice). Only zips with
    more than ``threshold`` review rows qualify; ties go to more rows, then to the
    smaller zip text. The top-k is a bounded sort (``TakeOrderedAndProject``).
    """
    anchor = anchor_of(orders) if anchor is None else anchor
    cutoff = cutoff_of(orders, months, anchor)
    recent = orders.where(
        not_in_statuses(F.col("order_status"), [CANCELLED])
        & (F.col("order_approved_at") >= cutoff)
        & (F.col("order_approved_at") <= anchor)
    ).select("order_id", "customer_id")
    rows = (
        reviews.select("order_id", "review_score")
        .join(recent, "order_id")
        .join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id")
    )
    top = (
        rows.groupBy("customer_zip_code_prefix").agg(
            F.avg("review_score").alias("average_review_score"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .where(F.col("total_orders") > F.lit(threshold))
        .orderBy(F.col("average_review_score").asc(), F.col("total_orders").desc(),
                 F.col("customer_zip_code_prefix").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(
        F.col("average_review_score").asc(), F.col("total_orders").desc(),
        F.col("customer_zip_code_prefix").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_zip_code_prefix",
                      "average_review_score", "total_orders")


def seller_late_delivery_rate(items: DataFrame, orders: DataFrame,
                              min_delay: float = 0.0) -> DataFrame:
    """Per seller, the share of its delivered orders that arrived late.

    An order counts once for every seller with at least one item in it, however
    many items that seller shipped. Delivered means status ``delivered`` with
    both the delivery and the estimated date known; late means delivered more
    than ``min_delay`` days after the estimate. The mean delay (negative when
    early) is over the seller's delivered orders.

    Items meet the delivered orders first, on the order key; the (seller,
    order) pairs are then collapsed within that partitioning (a key that
    contains the join key needs no second shuffle), and the per-seller counts
    are partial sums, so a seller that holds a large share of all items costs
    one row per task, not one hot task.
    """
    delay = fractional_days(F.col("order_estimated_delivery_date"),
                            F.col("order_delivered_customer_date"))
    delivered = orders.where(
        is_status(F.col("order_status"), DELIVERED)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", delay.alias("delay_days"))
    late = F.col("delay_days") > F.lit(float(min_delay))
    return (
        items.select("seller_id", "order_id").join(delivered, "order_id")
        .groupBy("seller_id", "order_id").agg(F.first("delay_days").alias("delay_days"))
        .groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count(F.when(late, F.lit(1))).alias("late_orders"),
            F.avg("delay_days").alias("mean_delay_days"),
        )
        .select("seller_id", "delivered_orders", "late_orders",
                (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
                "mean_delay_days")
    )


def state_delivery_times(customers: DataFrame, orders: DataFrame, min_delay: float = 3.0) -> DataFrame:
    """Per customer state: delivered orders, mean delivery time and delay in days, and late orders.

    Late means delivered ``min_delay`` days or more after the estimate; early
    deliveries lower the mean delay.
    """
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    arrived = orders.where(
        is_valid_order(F.col("order_status")) & delivered.isNotNull() & estimated.isNotNull()
    ).select("customer_id", fractional_days(F.col("order_purchase_timestamp"), delivered).alias("days"),
             fractional_days(estimated, delivered).alias("delay"))
    return arrived.join(customers.select("customer_id", "customer_state"), "customer_id").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("days").alias("ActualDeliveryTime"),
        F.avg("delay").alias("DeliveryDelay"),
        F.count_if(F.col("delay") >= float(min_delay)).alias("late_orders"))
