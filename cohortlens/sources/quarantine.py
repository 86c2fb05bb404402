"""Loading source tables into clean tables, quarantining rows that break their schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SOURCE_SCHEMAS
from cohortlens.sources.store import save_table
from cohortlens.sources.tables import scan_table


def load_with_quarantine(spark: SparkSession, root: str, out_dir: str,
                         tables: Sequence[str] = tuple(SOURCE_SCHEMAS)) -> DataFrame:
    """Read each table with its declared schema and split it into clean and quarantined rows.

    A row is quarantined when its table's key (first column) is null; dirty text,
    repeated rows and odd statuses pass unchanged. Clean rows go to
    ``out_dir/clean/<table>``, the rest to ``out_dir/quarantine/<table>``.
    Returns per table the rows of the input, and those kept and quarantined as
    counted from the written tables, so that a lost row shows.
    """
    rows = []
    for name in tables:
        df = scan_table(spark, root, name)
        key = F.col(SOURCE_SCHEMAS[name].fields[0].name)
        kept = save_table(df.where(key.isNotNull()), f"{out_dir}/clean/{name}")
        bad = save_table(df.where(key.isNull()), f"{out_dir}/quarantine/{name}")
        flags = (kept.select(F.lit(1).alias("k"), F.lit(0).alias("q"))
                 .unionByName(bad.select(F.lit(0).alias("k"), F.lit(1).alias("q"))))
        rows.append(
            flags.agg(F.coalesce(F.sum("k"), F.lit(0)).alias("k"),
                      F.coalesce(F.sum("q"), F.lit(0)).alias("q"))
            .select(F.lit(name).alias("table_name"),
                    df.agg(F.count(F.lit(1))).scalar().alias("rows_read"),
                    F.col("k").cast("long").alias("rows_kept"),
                    F.col("q").cast("long").alias("rows_quarantined")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
