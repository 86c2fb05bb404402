"""Physical plans: pushdown, pruning, no Python UDFs, bounded broadcasts."""

from cohortlens.operators import customers as C
from cohortlens.operators import periods as P
from cohortlens.operators import reports as R
from cohortlens.sources.tables import load_tables
from tests.conftest import sf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_late_deliveries_pushes_filters_and_prunes_columns(spark):
    t = load_tables(spark, sf("sf0.001"))
    plan = _plan(R.late_deliveries(t.orders))
    assert "PushedFilters: [IsNotNull(order_approved_at)" in plan
    assert "order_delivered_carrier_date" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_snapshots_have_no_python_and_broadcast_the_calendar(spark):
    t = load_tables(spark, sf("sf0.001"))
    plan = _plan(P.period_snapshots(t))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_extract_aggregates_items_per_order_before_customers(spark):
    t = load_tables(spark, sf("sf0.001"))
    plan = _plan(C.customer_extract(t))
    assert "CartesianProduct" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") >= 4


def test_snapshots_read_each_fact_table_once(spark):
    t = load_tables(spark, sf("sf0.001"))
    plan = _plan(P.period_snapshots(t))
    for table in ("shop_orders", "order_items", "order_reviews", "shop_customers"):
        assert plan.count(f"{table}.parquet]") == 1, table
    assert "SortMergeJoin [period" not in plan


def test_seller_lateness_shuffles_items_once(spark):
    t = load_tables(spark, sf("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(R.seller_late_delivery_rate(t.items, t.orders))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 3
