"""Reading the source tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` under ``root`` with its declared schema.

    The schema is applied at the scan, so column pruning and filters still reach
    the Parquet reader; columns stored with a wider or narrower type are cast.
    """
    schema = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


@dataclass
class SourceTables:
    """The bundle of source tables an operator may read.

    Tables are read lazily on first use; any of them may be replaced, e.g. by a
    filtered or streamed version, with :meth:`replace`.
    """

    spark: SparkSession
    root: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = scan_table(self.spark, self.root, name)
        return self.frames[name]

    def replace(self, **frames: DataFrame) -> "SourceTables":
        merged = dict(self.frames)
        merged.update(frames)
        return SourceTables(self.spark, self.root, merged)

    @property
    def orders(self) -> DataFrame:
        return self.get("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.get("shop_customers")

    @property
    def items(self) -> DataFrame:
        return self.get("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.get("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.get("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.get("products")

    @property
    def sellers(self) -> DataFrame:
        return self.get("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.get("geolocation")

    @property
    def translation(self) -> DataFrame:
        return self.get("category_translation")


def load_tables(spark: SparkSession, root: str) -> SourceTables:
    return SourceTables(spark, root)
