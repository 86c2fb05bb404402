"""Customer and payment extract jobs, source loading and source validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import customers as C
from cohortlens.operators import periods as P
from cohortlens.operators import validation as V
from cohortlens.operators.orders import order_fact as order_fact_op
from cohortlens.operators.retention import churn_flags
from cohortlens.plans.common import for_report, out_dir, tables
from cohortlens.sources.extract_files import read_period_extracts, write_period_csv
from cohortlens.sources.quarantine import load_with_quarantine
from cohortlens.sources.store import save_table
from pyspark.sql import types as T


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean coordinates per zip prefix."""
    return for_report(C.zip_centroids(tables(spark, root).geolocation))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """First purchase, address and zip centroid per person."""
    return for_report(C.customer_profile(tables(spark, root)))


def customer_rfm_basics(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid purchase, valid order count, spend and freight per person."""
    return C.customer_rfm_basics(tables(spark, root))


def customer_satisfaction(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and review, title and message counts per person."""
    return for_report(C.customer_satisfaction(tables(spark, root)))


def customer_category_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categories bought on valid orders per person."""
    return C.customer_category_diversity(tables(spark, root))


def category_diversity_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct categories per person, with a fixed-size sketch."""
    return C.category_diversity_approx(tables(spark, root))


def order_logistics(spark: SparkSession, root: str) -> DataFrame:
    """Item count, weight and volume per delivered valid order."""
    return for_report(C.order_logistics(tables(spark, root)))


def customer_logistics(spark: SparkSession, root: str) -> DataFrame:
    """Item totals and per-order logistics means per person."""
    return for_report(C.customer_logistics(tables(spark, root)))


def category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Items and spend per person and English category, saved to a folder."""
    df = C.category_spend(tables(spark, root))
    return save_table(df, f"{out_dir(spark, root, 'extracts')}/category_spend")


def payment_extract(spark: SparkSession, root: str) -> DataFrame:
    """Payments per person and type over all statuses, saved to a folder."""
    df = C.payment_extract(tables(spark, root))
    return save_table(df, f"{out_dir(spark, root, 'extracts')}/payment_extract")


def customer_extract(spark: SparkSession, root: str) -> DataFrame:
    """The all-time 21-column customer extract, saved to a folder as one data set."""
    df = C.customer_extract(tables(spark, root))
    return for_report(save_table(df, f"{out_dir(spark, root, 'extracts')}/customer_extract"))


def order_fact(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with its status class and item, review and payment totals."""
    return order_fact_op(tables(spark, root))


def customer_extract_period(spark: SparkSession, root: str) -> DataFrame:
    """Customer extract of orders purchased from 2017-01-01 up to (not including) 2018-01-01."""
    return for_report(P.customer_extract_period(tables(spark, root)))


def payment_extract_period(spark: SparkSession, root: str) -> DataFrame:
    """Payment extract of orders purchased in the default period."""
    return P.payment_extract_period(tables(spark, root))


def period_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Customer and payment extracts of all fifteen periods, saved partitioned by period.

    A rerun overwrites each period's partition.
    """
    t = tables(spark, root)
    base = out_dir(spark, root, "period_snapshots")
    cal = P.expanding_calendar(spark)
    save_table(P.payment_snapshots(t, cal), f"{base}/payment_snapshots", ["period"])
    snaps = save_table(P.period_snapshots(t, cal), f"{base}/customer_snapshots", ["period"])
    return for_report(snaps.select("period", *C.EXTRACT_COLUMNS))


def payment_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Payment extracts of all fifteen periods."""
    return P.payment_snapshots(tables(spark, root))


EXTRACT_FILE_SCHEMA = T.StructType([
    T.StructField("customer_unique_id", T.LongType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("geolocation_lat", T.DoubleType()),
    T.StructField("geolocation_lng", T.DoubleType()),
    T.StructField("FirstOrderDate", T.TimestampNTZType()),
    T.StructField("LastOrderDate", T.TimestampNTZType()),
    T.StructField("TotalOrders", T.LongType()),
    T.StructField("TotalSpent", T.DecimalType(28, 2)),
    T.StructField("TotalFreight", T.DecimalType(28, 2)),
    T.StructField("AvgItems", T.DoubleType()),
    T.StructField("nb_item", T.LongType()),
    T.StructField("ActualDeliveryTime", T.DoubleType()),
    T.StructField("DeliveryDelay", T.DoubleType()),
    T.StructField("AverageReviewScore", T.DoubleType()),
    T.StructField("NumberOfReviews", T.LongType()),
    T.StructField("NumberOfCommentTitles", T.LongType()),
    T.StructField("NumberOfComments", T.LongType()),
    T.StructField("DifferentCategories", T.LongType()),
    T.StructField("AvgWeight", T.DoubleType()),
    T.StructField("AvgVolume", T.DoubleType()),
])
PAYMENT_FILE_SCHEMA = T.StructType([
    T.StructField("customer_unique_id", T.LongType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("PaymentCount", T.LongType()),
    T.StructField("TotalInstallments", T.LongType()),
    T.StructField("TotalPaymentValue", T.DecimalType(28, 2)),
])


def write_extract_files(spark: SparkSession, root: str, base: str) -> tuple[DataFrame, DataFrame]:
    """Save customer and payment extracts of all periods as CSV files, and read both folders back."""
    t, cal = tables(spark, root), P.expanding_calendar(spark)
    periods = [r[0] for r in cal.select("period").orderBy("period").collect()]
    write_period_csv(P.period_snapshots(t, cal), f"{base}/customers", periods, "customers")
    write_period_csv(P.payment_snapshots(t, cal), f"{base}/payments", periods, "payments")
    return read_period_extracts(spark, f"{base}/customers", f"{base}/payments",
                                EXTRACT_FILE_SCHEMA, PAYMENT_FILE_SCHEMA)


def period_extract_files(spark: SparkSession, root: str) -> DataFrame:
    """Save per-period customer and payment CSV files, then read them back in file order."""
    cust, _ = write_extract_files(spark, root, out_dir(spark, root, "period_extract_files"))
    return for_report(cust.select("period", "customer_unique_id", "FirstOrderDate",
                                  "LastOrderDate", "TotalOrders", "TotalSpent",
                                  "AverageReviewScore"))


def load_source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine source tables with declared schemas into clean and quarantine folders."""
    return load_with_quarantine(spark, root, out_dir(spark, root, "load_source_tables"))


def source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows and repeated keys per source table."""
    return V.source_duplicates(tables(spark, root))


def unknown_zip_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer records whose zip prefix has no coordinate sample, per state."""
    return V.unknown_zip_customers(tables(spark, root))


def customer_churn_flags(spark: SparkSession, root: str) -> DataFrame:
    """Baseline customers of the default calendar flagged, per later period, as churned or back."""
    t = tables(spark, root)
    return churn_flags(t.orders, t.customers, P.expanding_calendar(spark))


def payment_mix_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders and of value paid by each payment type in each period of the default calendar."""
    return for_report(P.payment_mix(tables(spark, root)))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons with more than one valid order in each period of the default calendar."""
    return for_report(P.repeat_purchase_rate(tables(spark, root)))
