"""Customer and payment extracts for time periods.

A period is half-open on purchase time: ``start <= order_purchase_timestamp < end``.
Only orders are cut; zip centroids use all samples, and reviews, deliveries and
statuses are taken as they are now, even when they are later than ``end``.

All periods of a calendar are computed in one job. Starts and ends of periods cut
time into slices that do not overlap. Orders are totalled by person and slice
once, and the totals are then combined into periods. Most persons ordered in few
slices, so many periods have the same row for them: a table of spans holds such a
row once, with the list of its ``periods``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.status import is_valid_order
from cohortlens.operators.customers import (
    UID, added_up, customer_extract, extract_columns, order_measures, payment_aggregate, payment_extract,
    payments_by_person,
)
from cohortlens.operators.orders import customer_order_facts
from cohortlens.sources.tables import SourceTables

DEFAULT_START = "2017-01-01"
DEFAULT_END = "2018-01-01"
DEFAULT_PERIODS = 15

CALENDAR_SCHEMA = T.StructType([
    T.StructField("period", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
    T.StructField("period_start", T.TimestampNTZType(), False),
    T.StructField("period_end", T.TimestampNTZType(), False),
])


def _ts(value: str | dt.datetime | dt.date) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def half_month_ends(first_end: str | dt.date, steps: int) -> list[dt.datetime]:
    """``first_end`` then ``steps - 1`` further ends, alternating the 16th and the 1st."""
    base = _ts(first_end)
    ends = []
    for p in range(steps):
        months, half = divmod(p, 2)
        y, m = divmod(base.month - 1 + months, 12)
        end = dt.datetime(base.year + y, m + 1, 1)
        ends.append(end + dt.timedelta(days=15) if half else end)
    return ends


def expanding_calendar(spark: SparkSession, start: str = DEFAULT_START,
                       first_end: str = DEFAULT_END, periods: int = DEFAULT_PERIODS) -> DataFrame:
    """Calendar of expanding periods sharing ``start``, ending every half month.

    Period 0 is the baseline (``start`` to ``first_end``); period p ends p
    half-months later. ``label`` is the end date.
    """
    begin = _ts(start)
    rows = [(p, end.strftime("%Y-%m-%d"), begin, end)
            for p, end in enumerate(half_month_ends(first_end, periods))]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def step_label(period: int, start: str | dt.datetime = DEFAULT_START, end: str | dt.datetime = DEFAULT_END) -> str:
    """Label of a study period: the baseline's dates as ddmmyy, then the time added to it, in French."""
    if period == 0:
        return "-".join(_ts(day).strftime("%d%m%y") for day in (start, end))
    return "+15 jours" if period == 1 else f"+{period / 2:g} mois"


def checked_calendar(calendar: DataFrame) -> DataFrame:
    """A caller's calendar with its declared types.

    It is broadcast: a calendar has a row per period, some hundreds for decades of
    half months, however many orders there are.
    """
    return F.broadcast(calendar.select(
        F.col("period").cast("int").alias("period"),
        (F.col("label") if "label" in calendar.columns
         else F.col("period").cast("string")).alias("label"),
        F.col("period_start").cast("timestamp_ntz").alias("period_start"),
        F.col("period_end").cast("timestamp_ntz").alias("period_end"),
    ))


def tag_periods(df: DataFrame, calendar: DataFrame,
                ts_col: str = "order_purchase_timestamp") -> DataFrame:
    """Range-join rows to every calendar period containing ``ts_col`` (half-open)."""
    cal = checked_calendar(calendar)
    ts = F.col(ts_col)
    return df.join(cal, (ts >= cal["period_start"]) & (ts < cal["period_end"])).drop(
        "label", "period_start", "period_end")


def tag_slices(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders purchased within the calendar, each with the start of its one ``slice``.

    Slices lie between neighbouring starts and ends of periods. No period begins
    or ends inside one, so rows can be totalled by slice first and the few
    totals tagged with their periods afterwards.
    """
    bounds = checked_calendar(calendar).select(F.explode(F.array("period_start", "period_end")).alias("slice")).distinct()
    slices = bounds.withColumn("next_slice", F.lead("slice").over(Window.orderBy("slice")))
    ts = F.col("order_purchase_timestamp")
    return orders.join(F.broadcast(slices), (ts >= F.col("slice")) & (ts < F.col("next_slice"))).drop("next_slice")


def payment_mix(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Per period and payment type: orders paid that way, value paid, and both as a percentage.

    Orders of any status count. An order paid in several ways counts under each
    type, so the order percentages of a period can add up to more than 100.
    """
    calendar = expanding_calendar(t.spark) if calendar is None else calendar
    orders = tag_slices(t.orders.select("order_id", "order_purchase_timestamp"), calendar)
    paid = t.payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").alias("value"))
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("payment_type")) == 1
    by_slice = (
        paid.withColumn("first", first).join(orders, "order_id")
        .groupBy("slice", "payment_type")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("first").alias("new_orders"), F.sum("value").alias("value"))
    )
    by_type = tag_periods(by_slice, calendar, "slice").groupBy("period", "payment_type").agg(
        F.sum("orders").alias("orders"), F.sum("new_orders").alias("new_orders"),
        F.sum("value").cast("decimal(28,2)").alias("value_paid"))
    period = Window.partitionBy("period")
    all_value = F.sum("value_paid").over(period).cast("double")
    return by_type.select(
        "period", "payment_type", "orders",
        (100 * F.col("orders") / F.sum("new_orders").over(period)).alias("orders_pct"),
        "value_paid",
        F.when(all_value != 0, 100 * F.col("value_paid").cast("double") / all_value).alias("value_pct"))


def repeat_purchase_rate(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Per period: persons with a valid order, those with several, and their share.

    Each person's orders are counted by slice of the calendar before periods
    multiply them; the counts per period then need no further shuffle by person.
    """
    calendar = expanding_calendar(t.spark) if calendar is None else calendar
    valid = t.orders.where(is_valid_order(F.col("order_status")))
    orders = tag_slices(valid.select("customer_id", "order_purchase_timestamp"), calendar)
    counts = orders.join(t.customers.select("customer_id", "customer_unique_id"), "customer_id").groupBy(
        "customer_unique_id", "slice").agg(F.count(F.lit(1)).alias("orders"))
    persons = counts.groupBy("customer_unique_id").agg(F.collect_list(F.struct("slice", "orders")).alias("slices"))
    return (
        tag_periods(persons.select("customer_unique_id", F.inline("slices")), calendar, "slice")
        .groupBy("period", "customer_unique_id").agg(F.sum("orders").alias("orders"))
        .groupBy("period").agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") > 1).alias("repeat_persons"))
        .withColumn("repeat_share", F.col("repeat_persons") / F.col("persons"))
    )


def _period_orders(t: SourceTables, start, end) -> SourceTables:
    """Tables with the orders of [start, end) and only their items, reviews and payments."""
    ts = F.col("order_purchase_timestamp")
    orders = t.orders.where((ts >= F.lit(_ts(start))) & (ts < F.lit(_ts(end))))
    ids = orders.select("order_id")
    return t.replace(shop_orders=orders, **{
        name: t.get(name).join(ids, "order_id", "left_semi") for name in ("order_items", "order_reviews", "order_payments")})


def customer_extract_period(t: SourceTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The customer extract as if only orders purchased in [start, end) existed."""
    return customer_extract(_period_orders(t, start, end))


def payment_extract_period(t: SourceTables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The payment extract over orders purchased in [start, end), of any status."""
    return payment_extract(_period_orders(t, start, end))


def span_rows(by_slice: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows by person and ``slice``, once for each different choice that periods make among the person's slices.

    ``periods`` lists the periods with that choice. A person has at most a row of
    each kind per slice, so the lists are bounded by the calendar. Persons stay in their partition.
    """
    spans = checked_calendar(calendar).agg(F.collect_list(F.struct("period", "period_start", "period_end")).alias("_calendar"))
    persons = by_slice.groupBy(UID).agg(
        F.array_sort(F.collect_set("slice")).alias("_slices"),
        F.collect_list(F.struct(*[c for c in by_slice.columns if c != UID])).alias("_rows")).join(F.broadcast(spans))

    def chosen(span):
        return F.filter("_slices", lambda s: (s >= span["period_start"]) & (s < span["period_end"]))

    choices = persons.select(UID, "_rows", F.transform("_calendar", lambda span: F.struct(
        span["period"].alias("period"), chosen(span).alias("slices"))).alias("_choices"))
    different = choices.select(UID, "_rows", "_choices", F.explode(F.array_distinct("_choices.slices")).alias("_slices"))
    return different.where(F.size("_slices") > 0).select(
        UID, F.transform(F.filter("_choices", lambda c: c["slices"] == F.col("_slices")), lambda c: c["period"]).alias("periods"),
        F.inline(F.filter("_rows", lambda r: F.array_contains("_slices", r["slice"]))))


def by_period(spans: DataFrame) -> DataFrame:
    """One row per period from rows that hold for all their ``periods``."""
    return spans.select(F.explode("periods").alias("period"), *[c for c in spans.columns if c != "periods"])


def customer_spans(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Customer extracts of all calendar periods; a row that several periods share stands there once, with its ``periods``."""
    calendar = expanding_calendar(t.spark) if calendar is None else calendar
    totals = order_measures(tag_slices(customer_order_facts(t), calendar), ["slice"]).repartition(UID)
    by_slice = added_up(totals, ["slice"], F.collect_set(F.when(~F.col("order_row"), F.col("category"))))
    categories = F.size(F.array_distinct(F.flatten(F.collect_list("categories"))))
    return extract_columns(added_up(span_rows(by_slice, calendar), ["periods"], categories), t.geolocation, ["periods"])


def payment_spans(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Payment extracts of all calendar periods, with rows shared by periods like those of :func:`customer_spans`."""
    calendar = expanding_calendar(t.spark) if calendar is None else calendar
    paid = payments_by_person(t, tag_slices(t.orders, calendar), ["slice"])
    totals = payment_aggregate(paid, ["slice"]).toDF("slice", UID, "payment_type", "n", "inst", "value")
    return payment_aggregate(span_rows(totals.repartition(UID), calendar), ["periods"])


def period_snapshots(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Customer extracts of every calendar period, tagged by ``period``."""
    return by_period(customer_spans(t, calendar))


def payment_snapshots(t: SourceTables, calendar: DataFrame | None = None) -> DataFrame:
    """Payment extracts of every calendar period, tagged by ``period``."""
    return by_period(payment_spans(t, calendar))
