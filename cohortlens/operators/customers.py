"""Per-customer aggregates and the customer extract used for segmentation.

A customer here is the person (``customer_unique_id``); orders reach a person
through the customer record on the order. An order is *valid* when its status is
non-null and not exactly ``cancelled`` or ``unavailable``. Metrics cover
different sets of orders on purpose: first purchase and payments take every
status, spend and reviews take valid orders, and logistics take valid orders
with both delivery dates and at least one item matching a product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import fractional_days
from cohortlens.functions.status import is_valid_order
from cohortlens.operators.orders import customer_order_facts
from cohortlens.sources.tables import SourceTables

UID = "customer_unique_id"
MISC_CATEGORY = "Miscellaneous"

EXTRACT_COLUMNS = [
    UID, "customer_city", "customer_state", "geolocation_lat", "geolocation_lng",
    "FirstOrderDate", "LastOrderDate", "TotalOrders", "TotalSpent", "TotalFreight",
    "AvgItems", "nb_item", "ActualDeliveryTime", "DeliveryDelay", "AverageReviewScore",
    "NumberOfReviews", "NumberOfCommentTitles", "NumberOfComments", "DifferentCategories",
    "AvgWeight", "AvgVolume",
]


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix; repeated samples each count."""
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.avg("geolocation_lat").alias("avg_lat"), F.avg("geolocation_lng").alias("avg_lng"))
    )


def _attach_centroid(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    cent = zip_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("avg_lat").alias("geolocation_lat"),
        F.col("avg_lng").alias("geolocation_lng"),
    )
    return df.join(cent, "customer_zip_code_prefix", "left")


def _orders_with_person(t: SourceTables, cols: Sequence[str]) -> DataFrame:
    return t.orders.select("customer_id", *cols).join(
        t.customers.select("customer_id", UID), "customer_id")


def _first_order() -> Column:
    """Earliest purchase with the address on its record; ties go to the smaller order id."""
    return F.min(F.struct(
        F.col("order_purchase_timestamp").alias("ts"), F.col("order_id").alias("oid"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
        F.col("customer_zip_code_prefix").alias("zip")))


def customer_profile(t: SourceTables) -> DataFrame:
    """Per person: first purchase of any status, and the address and zip centroid on that order."""
    orders = t.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        t.customers, "customer_id")
    first = orders.groupBy(UID).agg(_first_order().alias("f")).select(
        UID, F.col("f.city").alias("customer_city"), F.col("f.state").alias("customer_state"),
        F.col("f.zip").alias("customer_zip_code_prefix"), F.col("f.ts").alias("FirstOrderDate"))
    return _attach_centroid(first, t.geolocation).select(
        UID, "customer_city", "customer_state", "geolocation_lat", "geolocation_lng",
        "FirstOrderDate")


def customer_rfm_basics(t: SourceTables) -> DataFrame:
    """Per person with a valid order: latest valid purchase, valid order count, spend and freight."""
    valid = (_orders_with_person(t, ["order_id", "order_status", "order_purchase_timestamp"])
             .where(is_valid_order(F.col("order_status"))))
    spend = t.items.groupBy("order_id").agg(
        F.sum("price").alias("spent"), F.sum("freight_value").alias("freight"))
    return (
        valid.join(spend, "order_id", "left")
        .groupBy(UID).agg(
            F.max("order_purchase_timestamp").alias("LastOrderDate"),
            F.count("order_id").alias("TotalOrders"),
            F.sum("spent").cast("decimal(28,2)").alias("TotalSpent"),
            F.sum("freight").cast("decimal(28,2)").alias("TotalFreight"),
        )
    )


def customer_satisfaction(t: SourceTables) -> DataFrame:
    """Per person with a review on a valid order: mean score and counts of reviews, titles, messages."""
    valid = (_orders_with_person(t, ["order_id", "order_status"])
             .where(is_valid_order(F.col("order_status"))).select("order_id", UID))
    return (
        t.reviews.join(valid, "order_id")
        .groupBy(UID).agg(
            F.avg("review_score").alias("AverageReviewScore"),
            F.count("review_id").alias("NumberOfReviews"),
            F.count("review_comment_title").alias("NumberOfCommentTitles"),
            F.count("review_comment_message").alias("NumberOfComments"),
        )
    )


def _valid_matched_items(t: SourceTables, product_cols: Sequence[str]) -> DataFrame:
    valid = (_orders_with_person(t, ["order_id", "order_status"])
             .where(is_valid_order(F.col("order_status"))).select("order_id", UID))
    return (t.items.select("order_id", "product_id", "price")
            .join(t.products.select("product_id", *product_cols), "product_id")
            .join(valid, "order_id"))


def customer_category_diversity(t: SourceTables) -> DataFrame:
    """Per person with a matched item on a valid order: distinct untranslated categories.

    Pairs (person, category) are reduced map-side first, so even a person holding
    a large share of all items sends at most one row per category per task.
    """
    return (
        _valid_matched_items(t, ["product_category_name"])
        .groupBy(UID).agg(F.count_distinct("product_category_name").alias("DifferentCategories"))
    )


def category_diversity_approx(t: SourceTables, log2_size: int = 14) -> DataFrame:
    """Like :func:`customer_category_diversity` with a HyperLogLog distinct count.

    A sketch starts as a short list and grows to a fixed size at most, so few
    categories cost little and very long histories never hold a set of values.
    Counts of 0 and 1 are exact.
    """
    return (
        _valid_matched_items(t, ["product_category_name"])
        .groupBy(UID).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("product_category_name", log2_size)).alias("DifferentCategories"))
    )


def order_logistics(t: SourceTables) -> DataFrame:
    """Per valid order with both delivery dates: count, weight and volume of items matching a product."""
    orders = t.orders.where(
        is_valid_order(F.col("order_status"))
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", "customer_id", "order_purchase_timestamp",
             "order_estimated_delivery_date", "order_delivered_customer_date")
    items = (
        t.items.select("order_id", "product_id")
        .join(t.products.select(
            "product_id", "product_weight_g",
            (F.col("product_length_cm") * F.col("product_height_cm")
             * F.col("product_width_cm")).alias("volume")), "product_id")
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("item_count"),
            F.sum("product_weight_g").alias("total_weight"),
            F.sum("volume").alias("total_volume"))
    )
    return orders.join(items, "order_id").select(
        "order_id", "customer_id", "item_count", "total_weight", "total_volume",
        "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date")


def customer_logistics(t: SourceTables) -> DataFrame:
    """Per person: item totals and per-order means of basket size, weight, volume, delivery time, delay."""
    lo = order_logistics(t).join(t.customers.select("customer_id", UID), "customer_id")
    return lo.groupBy(UID).agg(
        F.sum("item_count").alias("nb_item"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("item_count").alias("AvgItems"),
        F.avg("total_weight").alias("AvgWeight"),
        F.avg("total_volume").alias("AvgVolume"),
        F.avg(fractional_days(F.col("order_purchase_timestamp"),
                              F.col("order_delivered_customer_date"))).alias("ActualDeliveryTime"),
        F.avg(fractional_days(F.col("order_estimated_delivery_date"),
                              F.col("order_delivered_customer_date"))).alias("DeliveryDelay"),
    )


def category_spend(t: SourceTables, orders: DataFrame | None = None) -> DataFrame:
    """Per person and English category: items bought and spend on valid orders.

    Null and untranslated categories merge into ``Miscellaneous``. The translation
    table is a fixed list of category names and is broadcast; items are reduced to
    one row per (order, category) before meeting the order and customer tables.
    """
    orders = t.orders if orders is None else orders
    english = F.coalesce(F.col("product_category_name_english"), F.lit(MISC_CATEGORY))
    per_order = (
        t.items.select("order_id", "product_id", "price")
        .join(t.products.select("product_id", "product_category_name"), "product_id")
        .join(F.broadcast(t.translation), "product_category_name", "left")
        .groupBy("order_id", english.alias("product_category_name_english"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"))
    )
    valid = orders.where(is_valid_order(F.col("order_status"))).select("order_id", "customer_id")
    return (
        per_order.join(valid, "order_id")
        .join(t.customers.select("customer_id", UID), "customer_id")
        .groupBy(UID, "product_category_name_english")
        .agg(F.sum("n").alias("CategoryCount"),
             F.sum("spent").cast("decimal(28,2)").alias("TotalSpentPerCategory"))
    )


def favourite_category(spend: DataFrame) -> DataFrame:
    """Per person of :func:`category_spend`, the category with the largest spend as ``top_category``.

    Ties go to the category with more items, then to the first name in code-point order.
    """
    order = F.struct(-F.col("TotalSpentPerCategory"), -F.col("CategoryCount"),
                     F.col("product_category_name_english").alias("name"))
    return spend.groupBy(UID).agg(F.min(order)["name"].alias("top_category"))


def payments_by_person(t: SourceTables, orders: DataFrame | None = None,
                       order_cols: Sequence[str] = ()) -> DataFrame:
    """Payment rows reduced per (order, type), tagged with the person; statuses are ignored."""
    orders = t.orders if orders is None else orders
    per_order = t.payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_installments").alias("inst"),
        F.sum("payment_value").alias("value"))
    return (
        per_order.join(orders.select("order_id", "customer_id", *order_cols), "order_id")
        .join(t.customers.select("customer_id", UID), "customer_id")
    )


def payment_aggregate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, UID, "payment_type").agg(
        F.sum("n").alias("PaymentCount"),
        F.sum("inst").cast("long").alias("TotalInstallments"),
        F.sum("value").cast("decimal(28,2)").alias("TotalPaymentValue"))


def payment_extract(t: SourceTables) -> DataFrame:
    """Per person and payment type: payment count, installments and value, over all statuses."""
    return payment_aggregate(payments_by_person(t), [])


def order_measures(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Totals of order facts by ``keys``, person and category, the first step of the extract.

    Each order becomes one measure row plus one row per distinct category it
    bought (when it counts for diversity). A person then holds one row of
    measures and at most one per category, even after a huge history, and
    repeated categories collapse map-side.
    """
    keys = list(keys)
    matched = F.coalesce(F.col("matched_items"), F.lit(0)) > 0
    valid = F.col("valid")
    logistic = (valid & F.col("order_delivered_customer_date").isNotNull()
                & F.col("order_estimated_delivery_date").isNotNull() & matched)
    cat_type = "struct<order_row:boolean,category:string>"
    marker = F.array(F.struct(F.lit(True).alias("order_row"),
                              F.lit(None).cast("string").alias("category")))
    cat_rows = F.transform(
        F.when(valid & matched, F.col("categories")).otherwise(F.array().cast("array<string>")),
        lambda c: F.struct(F.lit(False).alias("order_row"), c.alias("category")))
    rows = facts.select(
        *keys, UID, "order_id", "order_purchase_timestamp", "customer_city", "customer_state",
        "customer_zip_code_prefix", "spent", "freight", "score_sum", "score_n", "review_ids",
        "titles", "messages", "matched_items", "total_weight", "total_volume",
        valid.alias("_valid"), logistic.alias("_logistic"),
        fractional_days(F.col("order_purchase_timestamp"),
                        F.col("order_delivered_customer_date")).alias("_delivery_days"),
        fractional_days(F.col("order_estimated_delivery_date"),
                        F.col("order_delivered_customer_date")).alias("_delay_days"),
        F.inline(F.concat(marker, cat_rows).cast(f"array<{cat_type}>")),
    )
    order_row = F.col("order_row")
    v = order_row & F.col("_valid")
    lg = order_row & F.col("_logistic")

    def on(cond: Column, c: str | Column) -> Column:
        return F.when(cond, c if isinstance(c, Column) else F.col(c))

    def dsum(cond: Column, c: str) -> Column:
        return F.sum(on(cond, F.col(c).cast("double")))

    first = F.min(F.when(order_row, F.struct(
        F.col("order_purchase_timestamp").alias("ts"), F.col("order_id").alias("oid"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"),
        F.col("customer_zip_code_prefix").alias("zip"))))
    return rows.groupBy(*keys, UID, "order_row", "category").agg(
        first.alias("f"),
        F.max(on(v, "order_purchase_timestamp")).alias("LastOrderDate"),
        F.count(on(v, F.lit(1))).alias("TotalOrders"),
        F.sum(on(v, "spent")).alias("TotalSpent"),
        F.sum(on(v, "freight")).alias("TotalFreight"),
        F.sum(on(v, "score_sum")).alias("_score_sum"),
        F.sum(on(v, "score_n")).alias("_score_n"),
        F.sum(on(v, "review_ids")).alias("NumberOfReviews"),
        F.sum(on(v, "titles")).alias("NumberOfCommentTitles"),
        F.sum(on(v, "messages")).alias("NumberOfComments"),
        F.sum(on(lg, "matched_items")).alias("nb_item"),
        F.count(on(lg, F.lit(1))).alias("_lg_orders"),
        dsum(lg, "matched_items").alias("_items_sum"),
        F.count(on(lg, "matched_items")).alias("_items_n"),
        dsum(lg, "total_weight").alias("_weight_sum"),
        F.count(on(lg, "total_weight")).alias("_weight_n"),
        dsum(lg, "total_volume").alias("_volume_sum"),
        F.count(on(lg, "total_volume")).alias("_volume_n"),
        dsum(lg, "_delivery_days").alias("_delivery_sum"),
        F.count(on(lg, "_delivery_days")).alias("_delivery_n"),
        dsum(lg, "_delay_days").alias("_delay_sum"),
        F.count(on(lg, "_delay_days")).alias("_delay_n"),
    )


def added_up(rows: DataFrame, keys: Sequence[str], categories: Column) -> DataFrame:
    """Combine totals of :func:`order_measures` by ``keys`` and person; sums and counts, never means of means."""
    other = {*keys, UID, "slice", "order_row", "category", "categories", "f", "LastOrderDate"}
    return rows.groupBy(*keys, UID).agg(
        F.min("f").alias("f"), F.max("LastOrderDate").alias("LastOrderDate"),
        *[F.sum(c).alias(c) for c in rows.columns if c not in other], categories.alias("categories"))


def extract_columns(persons: DataFrame, geolocation: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The 21 columns from each person's totals and number of ``categories``.

    A person qualifies with at least one logistics order (valid, both delivery
    dates, a matched item), which implies the other inner-joined parts.
    """
    def mean(total: str, n: str) -> Column:
        return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double"))

    out = persons.where(F.col("_lg_orders") > 0).select(
        *keys, UID,
        F.col("f.city").alias("customer_city"), F.col("f.state").alias("customer_state"),
        F.col("f.zip").alias("customer_zip_code_prefix"),
        F.col("f.ts").alias("FirstOrderDate"), "LastOrderDate",
        F.col("TotalOrders").cast("long").alias("TotalOrders"),
        F.col("TotalSpent").cast("decimal(28,2)").alias("TotalSpent"),
        F.col("TotalFreight").cast("decimal(28,2)").alias("TotalFreight"),
        mean("_items_sum", "_items_n").alias("AvgItems"), F.col("nb_item").cast("long").alias("nb_item"),
        mean("_delivery_sum", "_delivery_n").alias("ActualDeliveryTime"),
        mean("_delay_sum", "_delay_n").alias("DeliveryDelay"),
        mean("_score_sum", "_score_n").alias("AverageReviewScore"),
        F.col("NumberOfReviews").cast("long").alias("NumberOfReviews"),
        F.col("NumberOfCommentTitles").cast("long").alias("NumberOfCommentTitles"),
        F.col("NumberOfComments").cast("long").alias("NumberOfComments"),
        F.col("categories").cast("long").alias("DifferentCategories"),
        mean("_weight_sum", "_weight_n").alias("AvgWeight"),
        mean("_volume_sum", "_volume_n").alias("AvgVolume"),
    )
    return _attach_centroid(out, geolocation).select(*keys, *EXTRACT_COLUMNS)


def customer_extract_from_facts(facts: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Aggregate customer order facts to the 21-column extract: by person and category, then by person."""
    categories = F.count(F.when(~F.col("order_row"), F.col("category")))
    return extract_columns(added_up(order_measures(facts), (), categories), geolocation)


def customer_extract(t: SourceTables) -> DataFrame:
    """One row per person: the 21-column extract used for segmentation."""
    return customer_extract_from_facts(customer_order_facts(t), t.geolocation)
