"""Extract files, saved-table maintenance and streams against their batch results."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import customers as C
from cohortlens.operators import reports as R
from cohortlens.sources import store
from cohortlens.sources.store import save_bucketed, upsert
from cohortlens.sources.tables import load_tables
from cohortlens.streaming import jobs as streams
from tests.compare import _norm
from tests.conftest import sf


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def _split_files(src: str, out: str, parts: int) -> str:
    table = pq.read_table(src)
    os.makedirs(out)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/part-{i:03d}.parquet")
    return out


def test_streams_restart_and_match_batch(spark, scratch):
    root = sf("sf0.001")
    t = load_tables(spark, root)
    srcs = {n: _split_files(f"{root}/{n}.parquet", f"{scratch}/{n}", 3)
            for n in ("shop_orders", "order_items", "order_reviews")}
    late = streams.late_deliveries_stream(spark, root, srcs, f"{scratch}/late")
    late_again = streams.late_deliveries_stream(spark, root, srcs, f"{scratch}/late")
    want = R.late_deliveries(t.orders)
    assert rows(late) == rows(late_again)
    assert [r[0] for r in rows(late)] == [r[0] for r in rows(want)]

    rev = streams.seller_revenue_stream(spark, root, srcs, f"{scratch}/rev")
    brute = (t.items.join(t.orders.where(F.col("order_status") == "delivered").select("order_id"),
                          "order_id").groupBy("seller_id")
             .agg(F.sum("price").alias("s"), F.count(F.lit(1)).alias("n")))
    assert rows(rev) == rows(brute)

    ext = streams.customer_extract_stream(spark, root, srcs, f"{scratch}/ext")
    full = C.customer_extract(t)
    cols = ["customer_unique_id", "TotalOrders", "TotalSpent", "nb_item", "NumberOfReviews",
            "DifferentCategories"]
    assert rows(ext, cols) == rows(full, cols)


def test_upsert_replaces_by_key_and_is_idempotent(spark, scratch):
    base = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k long, v string")
    path = f"{scratch}/t"
    save_bucketed(base, path, "k", 4)
    changed = spark.createDataFrame([(3, "new"), (42, "ins")], "k long, v string")
    upsert(spark, path, changed, "k", 4)
    out = upsert(spark, path, changed, "k", 4)
    got = dict((r[0], r[1]) for r in out.collect())
    assert len(got) == 11 and out.count() == 11
    assert got[3] == "new" and got[42] == "ins" and got[4] == "v4"


def test_upsert_stopped_while_it_replaces_buckets_loses_nothing(spark, scratch, monkeypatch):
    base = spark.createDataFrame([(i, f"v{i}") for i in range(10)], "k long, v string")
    path = f"{scratch}/t"
    save_bucketed(base, path, "k", 2)
    replace = store.overwrite_partitions

    def stop_halfway(df, path, partition_by):
        # The old buckets are gone and the new ones are not there yet.
        replace(store._markers(df, [r[0] for r in df.select(store.BUCKET).distinct().collect()]), path, partition_by)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "overwrite_partitions", stop_halfway)
        with pytest.raises(RuntimeError):
            upsert(spark, path, spark.createDataFrame([(3, "new"), (4, "new")], base.schema), "k", 2)
    out = upsert(spark, path, spark.createDataFrame([(42, "ins")], base.schema), "k", 2)
    expected = {i: f"v{i}" for i in range(10)} | {3: "new", 4: "new", 42: "ins"}
    assert sorted(map(tuple, out.collect())) == sorted(expected.items())
    save_bucketed(base, path, "k", 2)
    assert upsert(spark, path, base.limit(0), "k", 2).count() == 10


def test_tables_get_more_buckets_as_they_grow(spark, scratch):
    path, stored = f"{scratch}/t", {}
    for first in range(0, 120, 40):
        batch = {k: f"v{first}" for k in range(first, first + 50)}
        stored |= batch
        out = upsert(spark, path, spark.createDataFrame(list(batch.items()), "k long, v string"), "k", 2, rows_per_bucket=20)
        assert sorted(map(tuple, out.collect())) == sorted(stored.items())
    assert store.bucket_count(spark, path) == 8
    # A small batch rewrites its own bucket only.
    before = {p for p, _, _ in store.list_files(spark, path)}
    upsert(spark, path, spark.createDataFrame([(5, "new")], "k long, v string"), "k", 2, rows_per_bucket=20)
    changed = {os.path.dirname(p) for p in before ^ {p for p, _, _ in store.list_files(spark, path)} if store.BUCKET in p}
    assert len(changed) == 1
    found = store.rows_beside(spark, path, spark.createDataFrame([(5,), (77,), (500,)], "k long"), "k")
    assert sorted(map(tuple, found.collect())) == [(5, "new"), (77, stored[77])]
