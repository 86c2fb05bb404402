"""Saving tables: full overwrite, per-partition overwrite, and keyed upserts.

Tables are Parquet folders. A rerun replaces what it wrote instead of
appending, and an upsert rewrites only the hash buckets its keys fall in. A
table gets more buckets as it grows, so a small batch rewrites a small part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
#: Rows a bucket may hold on average before the table gets more buckets, and how many times as many.
ROWS_PER_BUCKET = 200_000
GROWTH = 4


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a table was fully written at ``path`` (its commit marker exists)."""
    fs, _ = _fs(spark, path)
    return bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and time of change of the file at ``path``, or of all files of a folder."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True) if fs.exists(p) else None
    while files is not None and files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return found


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, replacing it, and return the saved table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.parquet(path)


def with_bucket(df: DataFrame, col: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int"))


def save_bucketed(df: DataFrame, path: str, bucket_col: str, buckets: int) -> DataFrame:
    """Save a table partitioned by a hash bucket of ``bucket_col``, ready for upserts."""
    if path_exists(spark := df.sparkSession, _next_buckets(path)):
        # What a stopped upsert had ready belongs to the table that is replaced here.
        save_table(spark.read.parquet(_next_buckets(path)).limit(0), _next_buckets(path))
    save_table(_bucketed(df, bucket_col, buckets), path, [BUCKET])
    return read_buckets(spark, path).drop(BUCKET)


def _bucketed(df: DataFrame, bucket_col: str, buckets: int) -> DataFrame:
    """All rows with their bucket, and a marker for each bucket, so that even an empty one has a folder."""
    rows = with_bucket(df, bucket_col, buckets)
    return rows.unionByName(_markers(rows, range(buckets)))


def bucket_count(spark: SparkSession, path: str) -> int:
    """Buckets of the table at ``path``, each a folder; 0 if there is no table."""
    fs, p = _fs(spark, path)
    return sum(f.getPath().getName().startswith(f"{BUCKET}=") for f in fs.listStatus(p)) if fs.exists(p) else 0


def read_buckets(spark: SparkSession, path: str, buckets: list[int] | None = None,
                 schema=None) -> DataFrame:
    """Read a bucketed table (only ``buckets`` if given); ``schema`` allows an empty or new table."""
    if schema is not None:
        df = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else \
            spark.createDataFrame([], schema)
    else:
        df = spark.read.parquet(path)
    df = df.na.drop(how="all", subset=[c for c in df.columns if c != BUCKET])
    return df if buckets is None else df.where(F.col(BUCKET).isin(buckets))


def _markers(table: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """A row of nulls per bucket: a bucket that lost its last row is then still written over."""
    rows = table.sparkSession.createDataFrame([(b,) for b in buckets], f"{BUCKET} int")
    return rows.select(*[F.col(f.name) if f.name == BUCKET else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in table.schema.fields])


def touched_buckets(df: DataFrame, bucket_col: str, buckets: int) -> list[int]:
    # At most ``buckets`` distinct values reach the driver.
    return sorted(r[0] for r in with_bucket(df.select(bucket_col), bucket_col, buckets)
                  .select(BUCKET).distinct().collect())


def _next_buckets(path: str) -> str:
    """Where an upsert keeps the new buckets of the table at ``path`` until they are in place."""
    return f"{path}_next"


def _put_in_place(spark: SparkSession, path: str, schema) -> None:
    """Write the waiting buckets over those of the table; repeating it changes nothing."""
    waiting = spark.read.schema(schema).parquet(_next_buckets(path))
    overwrite_partitions(waiting, path, [BUCKET])
    save_table(waiting.limit(0), _next_buckets(path))


def upsert(spark: SparkSession, path: str, changed: DataFrame, key: str, buckets: int,
           bucket_col: str | None = None, deleted: DataFrame | None = None,
           rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Replace or insert the rows of ``changed`` by ``key`` in a bucketed table.

    Rows are placed by a hash bucket of ``bucket_col`` (``key`` by default); a new
    table starts with ``buckets`` of them. Only buckets touched by ``changed`` or by
    ``deleted`` (rows with ``key`` and ``bucket_col`` to remove) are read and
    rewritten. The new buckets are saved whole beside the table before they replace
    the old ones. If a run stops while it replaces them, the next upsert first puts
    them in place, so no bucket is lost. Running the same upsert again gives the
    same table. When the touched buckets hold more than ``rows_per_bucket`` rows on
    average, the table is dealt into more buckets, which rewrites it once.
    """
    bucket_col = bucket_col or key
    cols = [key] if bucket_col == key else [key, bucket_col]
    gone = changed.select(*cols)
    if deleted is not None:
        gone = gone.unionByName(deleted.select(*cols))
    schema = with_bucket(changed, bucket_col, 1).schema
    if table_complete(spark, _next_buckets(path)):
        _put_in_place(spark, path, schema)
    if not bucket_count(spark, path):
        save_table(_bucketed(changed.limit(0), bucket_col, buckets), path, [BUCKET])
    buckets = bucket_count(spark, path)
    touched = touched_buckets(gone, bucket_col, buckets)
    if touched:
        old = read_buckets(spark, path, touched, schema=schema)
        new = (old.join(gone.select(key).distinct(), key, "left_anti")
               .unionByName(with_bucket(changed, bucket_col, buckets).select(*old.columns))
               .unionByName(_markers(old, touched)))
        n_rows = save_table(new, _next_buckets(path)).count()
        _put_in_place(spark, path, schema)
        if n_rows > rows_per_bucket * len(touched):
            # The new buckets include every old number, so they replace all old ones.
            whole = read_buckets(spark, path, schema=schema).drop(BUCKET)
            save_table(_bucketed(whole, bucket_col, buckets * GROWTH), _next_buckets(path))
            _put_in_place(spark, path, schema)
    return read_buckets(spark, path, schema=schema).drop(BUCKET)


def rows_beside(spark: SparkSession, path: str, keys: DataFrame, bucket_col: str) -> DataFrame:
    """The rows of a bucketed table whose ``bucket_col`` is in ``keys``, read from their buckets only."""
    touched = touched_buckets(keys, bucket_col, bucket_count(spark, path))
    return read_buckets(spark, path, touched).drop(BUCKET).join(keys, bucket_col, "left_semi")
