"""Operational report jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import reports as R
from cohortlens.plans.common import for_report, out_dir, tables
from cohortlens.sources.store import save_table

REPORTS = ("late_deliveries", "high_revenue_sellers", "new_active_sellers", "worst_rated_zips")


def _build(spark: SparkSession, root: str, anchor: Column | None = None) -> dict[str, DataFrame]:
    t = tables(spark, root)
    return {
        "late_deliveries": R.late_deliveries(t.orders, anchor=anchor),
        "high_revenue_sellers": R.high_revenue_sellers(t.sellers, t.items, t.orders),
        "new_active_sellers": R.new_active_sellers(t.orders, t.items, anchor=anchor),
        "worst_rated_zips": R.worst_rated_zips(t.customers, t.orders, t.reviews, anchor=anchor),
    }


def lookback_window(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Anchor (latest purchase) and the midnight cutoff ``months`` earlier."""
    return R.lookback_window(tables(spark, root).orders, months)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Recent non-cancelled orders delivered three or more days late, saved as a table."""
    df = _build(spark, root)["late_deliveries"]
    return for_report(save_table(df, f"{out_dir(spark, root, 'reports')}/late_deliveries"))


def high_revenue_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers above 100,000 in delivered item revenue, saved as a table."""
    df = _build(spark, root)["high_revenue_sellers"]
    return save_table(df, f"{out_dir(spark, root, 'reports')}/high_revenue_sellers")


def new_active_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers first approved within 90 days of the anchor with over 30 delivered items."""
    return _build(spark, root)["new_active_sellers"]


def worst_rated_zips(spark: SparkSession, root: str) -> DataFrame:
    """The five worst-rated zip prefixes over the last twelve months."""
    return for_report(_build(spark, root)["worst_rated_zips"])


def operational_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the four reports with one shared anchor and save each as its own table.

    A rerun overwrites the tables. Returns the row count of each saved table.
    """
    base = out_dir(spark, root, "operational_reports")
    counts = None
    anchor = R.lookback_window(tables(spark, root).orders).first()["anchor"]
    for name, df in _build(spark, root, F.lit(anchor).cast("timestamp_ntz")).items():
        written = save_table(df, f"{base}/{name}")
        c = written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), F.col("row_count").cast("long"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def seller_late_delivery_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per seller, delivered orders, late ones, their share and the mean delay in days."""
    t = tables(spark, root)
    return for_report(R.seller_late_delivery_rate(t.items, t.orders))


def state_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Per customer state, delivered orders, mean delivery time and delay, and late orders."""
    t = tables(spark, root)
    return for_report(R.state_delivery_times(t.customers, t.orders))
