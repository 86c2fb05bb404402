"""Declared schemas of the nine marketplace source tables.

Keys are 64-bit integers, zip prefixes are text (leading zeros matter), money is
exact ``decimal(18,2)`` so that sums do not depend on row order, and times are
zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDERS = _schema(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_status", T.StringType()),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

CUSTOMERS = _schema(
    ("customer_id", T.LongType()),
    ("customer_unique_id", T.LongType()),
    ("customer_zip_code_prefix", T.StringType()),
    ("customer_city", T.StringType()),
    ("customer_state", T.StringType()),
)

ORDER_ITEMS = _schema(
    ("order_id", T.LongType()),
    ("order_item_id", T.IntegerType()),
    ("product_id", T.LongType()),
    ("seller_id", T.LongType()),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", T.LongType()),
    ("payment_sequential", T.IntegerType()),
    ("payment_type", T.StringType()),
    ("payment_installments", T.IntegerType()),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", T.LongType()),
    ("order_id", T.LongType()),
    ("review_score", T.IntegerType()),
    ("review_comment_title", T.StringType()),
    ("review_comment_message", T.StringType()),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCTS = _schema(
    ("product_id", T.LongType()),
    ("product_category_name", T.StringType()),
    ("product_name_length", T.IntegerType()),
    ("product_description_length", T.IntegerType()),
    ("product_photos_qty", T.IntegerType()),
    ("product_weight_g", T.DoubleType()),
    ("product_length_cm", T.DoubleType()),
    ("product_height_cm", T.DoubleType()),
    ("product_width_cm", T.DoubleType()),
)

SELLERS = _schema(
    ("seller_id", T.LongType()),
    ("seller_zip_code_prefix", T.StringType()),
    ("seller_city", T.StringType()),
    ("seller_state", T.StringType()),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", T.StringType()),
    ("geolocation_lat", T.DoubleType()),
    ("geolocation_lng", T.DoubleType()),
    ("geolocation_city", T.StringType()),
    ("geolocation_state", T.StringType()),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", T.StringType()),
    ("product_category_name_english", T.StringType()),
)

# File name of each source table and its declared schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "shop_customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}
