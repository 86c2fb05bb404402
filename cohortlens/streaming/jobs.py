"""Streaming versions of the reports and of the all-time customer extract.

Every job keeps its progress in a checkpoint under the shared checkpoint
folder, so a restart resumes after the last committed micro-batch without
losing or repeating rows; outputs are replaced per batch, never appended.

* ``seller_revenue_stream`` and ``zip_review_stream`` are stateful streaming
  aggregations (the state store holds one row per seller or zip).
* ``late_deliveries_stream`` keeps the qualifying candidates of the last two
  batches in two state tables that take turns: the cutoff moves with the latest purchase seen, and candidates
  that fall behind it can never qualify again, so they are pruned.
* ``customer_extract_stream`` unions the order, item and review streams into
  per-order partial rows, folds them per order in a stateful aggregation (an
  item may arrive before its order), and upserts the persons each batch
  touches into the bucketed extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.dates import fractional_days, months_back_midnight
from cohortlens.functions.status import CANCELLED, DELIVERED, is_status, is_valid_order, not_in_statuses
from cohortlens.operators.customers import UID
from cohortlens.plans.maintenance import merge_facts
from cohortlens.session import work_dir
from cohortlens.sources.schemas import SOURCE_SCHEMAS
from cohortlens.sources.store import is_folder, read_buckets, save_table
from cohortlens.sources.tables import scan_table, table_path

# Files that a micro-batch takes at most; what is left waits for the next one.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source: tuple[str, str | None], name: str,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream Parquet files of table ``name`` from ``(folder, file glob or None)``."""
    folder, glob = source
    reader = (spark.readStream.schema(SOURCE_SCHEMAS[name])
              .option("maxFilesPerTrigger", files_per_batch))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _source(spark: SparkSession, root: str, name: str,
            sources: dict | None) -> tuple[str, str | None]:
    """A folder of arriving files for ``name`` if given, else the table's folder or file under ``root``."""
    if sources and name in sources:
        return sources[name], None
    if is_folder(spark, table_path(root, name)):
        return table_path(root, name), None
    return root.rstrip("/"), table_path(root, name).rsplit("/", 1)[1]


# -- seller revenue -------------------------------------------------------

def seller_revenue_stream(spark: SparkSession, root: str, sources: dict | None = None,
                          base: str | None = None) -> DataFrame:
    """Running item revenue and item count per seller on delivered orders."""
    base = base or work_dir(spark, root, "seller_revenue_stream")
    delivered = scan_table(spark, root, "shop_orders").where(
        is_status(F.col("order_status"), DELIVERED)).select("order_id")
    items = read_stream(spark, _source(spark, root, "order_items", sources), "order_items")
    agg = (items.join(delivered, "order_id").groupBy("seller_id")
           .agg(F.sum("price").cast("decimal(28,2)").alias("total_sales"),
                F.count(F.lit(1)).alias("items")))
    out = f"{base}/seller_revenue"
    _run(agg.writeStream.outputMode("complete")
         .foreachBatch(lambda df, _id: save_table(df, out)), f"{base}/checkpoint")
    return spark.read.parquet(out)


# -- zip reviews ----------------------------------------------------------

def zip_review_stream(spark: SparkSession, root: str, sources: dict | None = None,
                      base: str | None = None) -> DataFrame:
    """Running review count and mean score per customer zip prefix, orders of any status."""
    base = base or work_dir(spark, root, "zip_review_stream")
    zips = (scan_table(spark, root, "shop_orders").select("order_id", "customer_id")
            .join(scan_table(spark, root, "shop_customers")
                  .select("customer_id", "customer_zip_code_prefix"), "customer_id")
            .select("order_id", "customer_zip_code_prefix"))
    reviews = read_stream(spark, _source(spark, root, "order_reviews", sources), "order_reviews")
    agg = (reviews.join(zips, "order_id").groupBy("customer_zip_code_prefix")
           .agg(F.count(F.lit(1)).alias("review_rows"),
                F.sum("review_score").alias("_s"), F.count("review_score").alias("_n")))
    out = f"{base}/zip_reviews"

    def write(df: DataFrame, _id: int) -> None:
        save_table(df.select("customer_zip_code_prefix", "review_rows",
                             (F.col("_s") / F.col("_n")).alias("average_review_score")), out)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write), f"{base}/checkpoint")
    return (spark.read.parquet(out)
            .select("customer_zip_code_prefix", "review_rows",
                    (F.round("average_review_score", 6) + F.lit(0.0)).alias("average_review_score")))


# -- late deliveries ------------------------------------------------------

def late_deliveries_stream(spark: SparkSession, root: str, sources: dict | None = None,
                           base: str | None = None, months: int = 3,
                           min_delay: float = 3.0) -> DataFrame:
    """Late-delivery report maintained over a stream of order records.

    The state holds the candidates (not cancelled, approved, delayed enough) whose
    approval is not behind the current cutoff; the anchor over all rows read is kept
    beside it, so it also survives a state without candidates. Even and odd batches
    have a state of their own: each batch reads the other's and replaces its own, so a
    replayed batch gives the same state, and no older ones pile up.
    """
    base = base or work_dir(spark, root, "late_deliveries_stream")
    state, anchor_state = f"{base}/state", f"{base}/anchor"
    report = f"{base}/late_deliveries"
    orders = read_stream(spark, _source(spark, root, "shop_orders", sources), "shop_orders")

    def process(batch: DataFrame, batch_id: int) -> None:
        delay = fractional_days(F.col("order_estimated_delivery_date"),
                                F.col("order_delivered_customer_date"))
        fresh = (batch.select(
            "order_id", "customer_id", "order_status", "order_approved_at",
            "order_estimated_delivery_date", "order_delivered_customer_date",
            delay.alias("delay_days"),
            F.col("order_purchase_timestamp").alias("_purchase"))
            .where(not_in_statuses(F.col("order_status"), [CANCELLED])
                   & F.col("order_approved_at").isNotNull()
                   & (F.col("delay_days") >= F.lit(float(min_delay)))))
        batch_anchor = batch.agg(F.max("order_purchase_timestamp").alias("a"))
        own, other = batch_id % 2, (batch_id + 1) % 2
        if batch_id:
            old = spark.read.parquet(f"{state}/{other}")
            cand = old.unionByName(fresh.drop("_purchase"))
            anchors = spark.read.parquet(f"{anchor_state}/{other}").unionByName(batch_anchor)
        else:
            cand = fresh.drop("_purchase")
            anchors = batch_anchor
        anchor = save_table(anchors.agg(F.max("a").alias("a")), f"{anchor_state}/{own}").scalar()
        cutoff = months_back_midnight(anchor, months)
        kept = cand.where(F.col("order_approved_at") >= cutoff)
        saved = save_table(kept, f"{state}/{own}")
        save_table(saved.drop("order_approved_at"), report)

    _run(orders.writeStream.foreachBatch(process), f"{base}/checkpoint")
    return (spark.read.parquet(report)
            .select("order_id", "customer_id", "order_status", "order_estimated_delivery_date",
                    "order_delivered_customer_date",
                    (F.round("delay_days", 6) + F.lit(0.0)).alias("delay_days")))


# -- customer extract ---------------------------------------------------------

_PARTIAL_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_estimated_delivery_date", "order_delivered_customer_date",
                 "items", "spent", "freight", "matched_items", "total_weight", "total_volume",
                 "category", "review_rows", "review_ids", "score_sum", "score_n", "titles",
                 "messages"]


def _partials(orders: DataFrame, items: DataFrame, reviews: DataFrame,
              products: DataFrame) -> DataFrame:
    """Map order, item and review rows to one common per-order partial schema."""
    nul = {c: F.lit(None) for c in _PARTIAL_COLS}

    def shape(df: DataFrame, cols: dict) -> DataFrame:
        return df.select(*[(cols.get(c, nul[c])).alias(c) for c in _PARTIAL_COLS])

    prod = products.select(
        "product_id", F.lit(1).alias("_m"), "product_category_name", "product_weight_g",
        (F.col("product_length_cm") * F.col("product_height_cm")
         * F.col("product_width_cm")).alias("_vol"))
    o = shape(orders, {c: F.col(c) for c in _PARTIAL_COLS[:6]})
    i = shape(items.join(prod, "product_id", "left"), {
        "order_id": F.col("order_id"), "items": F.lit(1).cast("long"),
        "spent": F.col("price"), "freight": F.col("freight_value"),
        "matched_items": F.coalesce(F.col("_m"), F.lit(0)).cast("long"),
        "total_weight": F.col("product_weight_g"), "total_volume": F.col("_vol"),
        "category": F.col("product_category_name")})
    r = shape(reviews, {
        "order_id": F.col("order_id"), "review_rows": F.lit(1).cast("long"),
        "review_ids": F.col("review_id").isNotNull().cast("long"),
        "score_sum": F.col("review_score").cast("long"),
        "score_n": F.col("review_score").isNotNull().cast("long"),
        "titles": F.col("review_comment_title").isNotNull().cast("long"),
        "messages": F.col("review_comment_message").isNotNull().cast("long")})
    cast = {"customer_id": "long", "order_status": "string",
            "order_purchase_timestamp": "timestamp_ntz",
            "order_estimated_delivery_date": "timestamp_ntz",
            "order_delivered_customer_date": "timestamp_ntz", "items": "long",
            "spent": "decimal(18,2)", "freight": "decimal(18,2)", "matched_items": "long",
            "total_weight": "double", "total_volume": "double", "category": "string",
            "review_rows": "long", "review_ids": "long", "score_sum": "long", "score_n": "long",
            "titles": "long", "messages": "long"}

    def typed(df: DataFrame) -> DataFrame:
        return df.select("order_id", *[F.col(c).cast(t).alias(c) for c, t in cast.items()])

    return typed(o).unionByName(typed(i)).unionByName(typed(r))


def _fold_orders(partials: DataFrame) -> DataFrame:
    """Per order: the order record's fields and the sums of item and review partials."""
    s = {c: F.sum(c).alias(c) for c in ["items", "spent", "freight", "matched_items",
                                         "total_weight", "total_volume", "review_rows",
                                         "review_ids", "score_sum", "score_n", "titles",
                                         "messages"]}
    return partials.groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in _PARTIAL_COLS[1:6]],
        *s.values(), F.collect_set("category").alias("categories"))


def customer_extract_stream(spark: SparkSession, root: str, sources: dict | None = None,
                            base: str | None = None) -> DataFrame:
    """The all-time customer extract maintained while orders, items and reviews stream in."""
    base = base or work_dir(spark, root, "customer_extract_stream")
    customers = scan_table(spark, root, "shop_customers").select(
        "customer_id", UID, "customer_city", "customer_state", "customer_zip_code_prefix")
    geolocation = scan_table(spark, root, "geolocation")
    products = scan_table(spark, root, "products")
    partials = _partials(
        read_stream(spark, _source(spark, root, "shop_orders", sources), "shop_orders"),
        read_stream(spark, _source(spark, root, "order_items", sources), "order_items"),
        read_stream(spark, _source(spark, root, "order_reviews", sources), "order_reviews"),
        products)
    folded = _fold_orders(partials)

    def process(changed: DataFrame, batch_id: int) -> None:
        facts = (changed.where(F.col("customer_id").isNotNull())
                 .withColumn("valid", is_valid_order(F.col("order_status")))
                 .join(customers, "customer_id")
                 .withColumn("spent", F.when(F.col("items") > 0, F.col("spent")))
                 .withColumn("freight", F.when(F.col("items") > 0, F.col("freight")))
                 ).checkpoint(eager=True)
        merge_facts(spark, facts, geolocation, base)

    _run(folded.writeStream.outputMode("update").foreachBatch(process), f"{base}/checkpoint")
    return (read_buckets(spark, f"{base}/customer_extract")
            .select(UID, "FirstOrderDate", "LastOrderDate", "TotalOrders", "TotalSpent",
                    "nb_item",
                    (F.round("AverageReviewScore", 6) + F.lit(0.0)).alias("AverageReviewScore"),
                    "NumberOfReviews", "DifferentCategories"))
