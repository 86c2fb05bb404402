"""Checks on the raw source tables, run before extracts are built."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import SourceTables

SOURCE_TABLES = ("shop_orders", "shop_customers", "order_items", "order_payments",
                 "order_reviews", "products", "sellers", "geolocation", "category_translation")


def table_duplicates(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, rows repeating an earlier row entirely, rows repeating the first column.

    Both repeat counts are sums of (group size - 1) over groups, computed by
    aggregation with nulls grouped as one value.
    """
    key = df.columns[0]
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c")).select(
        F.col("c").alias("rows"), (F.col("c") - 1).alias("repeated_rows"),
        F.lit(0).cast("long").alias("repeated_keys"))
    keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).select(
        F.lit(0).cast("long").alias("rows"), F.lit(0).cast("long").alias("repeated_rows"),
        (F.col("c") - 1).alias("repeated_keys"))
    return full.unionByName(keys).agg(
        F.sum("rows").alias("rows"), F.sum("repeated_rows").alias("repeated_rows"),
        F.sum("repeated_keys").alias("repeated_keys")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("long").alias("repeated_keys"))


def source_duplicates(t: SourceTables, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    out = None
    for name in tables:
        part = table_duplicates(name, t.get(name))
        out = part if out is None else out.unionByName(part)
    return out


def unknown_zip_customers(t: SourceTables) -> DataFrame:
    """Per state: customer records, records whose zip has no coordinate sample, and their persons."""
    known = (t.geolocation.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"))
             .where(F.col("customer_zip_code_prefix").isNotNull()).distinct()
             .withColumn("_known", F.lit(True)))
    c = t.customers.join(known, "customer_zip_code_prefix", "left")
    unknown = F.col("_known").isNull()
    return c.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(unknown, 1)).alias("unknown_zip"),
        F.count_distinct(F.when(unknown, F.col("customer_unique_id"))).alias("persons"))
