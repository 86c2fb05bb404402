"""Retention of the baseline cohort: who has not come back since the baseline ended.

A baseline customer is a person with a valid purchase in the calendar's
baseline period. For every later period, the person has churned when no valid
purchase falls between the baseline end and that period's end (half-open).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import whole_days
from cohortlens.functions.status import is_valid_order
from cohortlens.operators.periods import checked_calendar

UID = "customer_unique_id"


def churn_flags(orders: DataFrame, customers: DataFrame, calendar: DataFrame,
                baseline: int = 0) -> DataFrame:
    """One row per baseline customer and later period, with a churn flag.

    Columns: ``period``, ``customer_unique_id``, ``last_baseline_purchase``
    (latest valid purchase inside the baseline), ``returned_at`` (first valid
    purchase after the baseline end and before the period end, null when none),
    ``days_inactive`` (whole days from the last baseline purchase to the period
    end) and ``churned`` (no return before the period end).

    Each person is reduced to two timestamps by one aggregation (partial
    aggregates map-side, so a person with a huge history is one row per task);
    the flags for all periods then come from joining those rows to the
    broadcast calendar, so the orders are read once whatever the
    number of periods.
    """
    cal = checked_calendar(calendar)
    base = cal.where(F.col("period") == baseline).select(
        F.col("period_start").alias("b_start"), F.col("period_end").alias("b_end"))
    ts = F.col("order_purchase_timestamp")
    person_orders = (
        orders.where(is_valid_order(F.col("order_status")))
        .select("customer_id", "order_purchase_timestamp")
        .join(customers.select("customer_id", UID), "customer_id")
        .join(F.broadcast(base), ts >= F.col("b_start"))
    )
    in_base = ts < F.col("b_end")
    persons = (
        person_orders.groupBy(UID, "b_end").agg(
            F.max(F.when(in_base, ts)).alias("last_baseline_purchase"),
            F.min(F.when(~in_base, ts)).alias("first_return"),
        )
        .where(F.col("last_baseline_purchase").isNotNull())
    )
    later = cal.where(F.col("period") != baseline).select("period", "period_end")
    flagged = persons.join(later, F.col("period_end") > F.col("b_end"))
    returned = F.when(F.col("first_return") < F.col("period_end"), F.col("first_return"))
    return flagged.select(
        "period", UID, "last_baseline_purchase",
        returned.alias("returned_at"),
        whole_days(F.col("last_baseline_purchase"), F.col("period_end")).alias("days_inactive"),
        returned.isNull().alias("churned"),
    )
