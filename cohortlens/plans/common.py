"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.cleaning import CleaningResult, split_tagged, tag_spans
from cohortlens.operators.features import FEATURES_12, prepare_features, standardize
from cohortlens.operators.periods import by_period, customer_spans, expanding_calendar, payment_spans
from cohortlens.session import work_dir
from cohortlens.sources.schemas import SOURCE_SCHEMAS
from cohortlens.sources.store import list_files, save_table, table_complete
from cohortlens.sources.tables import SourceTables, load_tables, table_path

REPORT_DIGITS = 6


def _round(col: Column, dtype: T.DataType, digits: int) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.round(col, digits) + F.lit(0.0)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.DoubleType, T.FloatType)):
        return F.transform(col, lambda x: F.round(x, digits) + F.lit(0.0))
    return col


def for_report(df: DataFrame, digits: int = REPORT_DIGITS) -> DataFrame:
    """Round reported doubles to ``digits`` decimals.

    Floating sums and means depend slightly on how rows are split across tasks;
    rounding the reported values makes a report identical from run to run.
    Exact decimals, counts and timestamps are left as they are.
    """
    return df.select([_round(F.col(f.name), f.dataType, digits).alias(f.name)
                      for f in df.schema.fields])


def tables(spark: SparkSession, root: str) -> SourceTables:
    return load_tables(spark, root)


def out_dir(spark: SparkSession, root: str, job: str) -> str:
    return work_dir(spark, root, job)


def saved(spark: SparkSession, path: str, build, partition_by=(), resume: bool = False) -> DataFrame:
    """Return the table at ``path``, building and saving it unless ``resume`` finds it complete."""
    if resume and table_complete(spark, path):
        df = spark.read.parquet(path)
        return df.select(*partition_by, *[c for c in df.columns if c not in partition_by])
    return save_table(build(), path, partition_by)


@dataclass
class StudyTables:
    """Tables of a study over the periods of ``calendar``, each built and saved under ``base`` when it is first used.

    Cleaning works on rows that hold for several periods. Tables by period are
    written from these at the end, partitioned by period. With ``resume``, tables
    that were completely written are used again.
    """

    source: SourceTables
    calendar: DataFrame
    base: str
    resume: bool = False

    def _saved(self, name: str, build, partition_by=()) -> DataFrame:
        return saved(self.source.spark, f"{self.base}/{name}", build, partition_by, self.resume)

    @cached_property
    def _customers(self) -> DataFrame:
        return self._saved("customer_spans", lambda: customer_spans(self.source, self.calendar))

    @cached_property
    def _payments(self) -> DataFrame:
        return self._saved("payment_spans", lambda: payment_spans(self.source, self.calendar))

    @cached_property
    def _checked(self) -> DataFrame:
        return self._saved("checked_spans", lambda: tag_spans(self._customers, self._payments))

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._saved("period_snapshots", lambda: by_period(self._customers), ["period"])

    @cached_property
    def payments(self) -> DataFrame:
        return self._saved("payment_snapshots", lambda: by_period(self._payments), ["period"])

    @cached_property
    def cleaning(self) -> CleaningResult:
        # One table holds clean and dropped rows, in folders of their own.
        return split_tagged(self._saved("checked_customer_extract", lambda: by_period(self._checked), ["outcome", "period"]))

    @cached_property
    def features(self) -> DataFrame:
        return self._saved("features", lambda: prepare_features(split_tagged(by_period(self._checked)).clean, FEATURES_12), ["period"])

    @cached_property
    def scaled(self) -> DataFrame:
        return self._saved("scaled_features", lambda: standardize(self.features, FEATURES_12), ["period"])

    def save_all(self) -> StudyTables:
        """Save every table by period now."""
        for name in ("snapshots", "payments", "cleaning", "features", "scaled"):
            getattr(self, name)
        return self


_SHARED: dict[tuple[str, str, str], StudyTables] = {}


def input_version(spark: SparkSession, root: str) -> str:
    """A digest of the source tables' files, their sizes and times of change."""
    files = [f for name in SOURCE_SCHEMAS for f in list_files(spark, table_path(root, name))]
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()[:12]


def shared_study(spark: SparkSession, root: str) -> StudyTables:
    """Default-calendar study tables, built once per Spark application, root and state of its files.

    The jobs of one application (a scheduled study run, say) all read the same
    saved snapshots, cleaned extracts and feature tables instead of rebuilding
    them, and a table that no job reads is never built; a new application always builds its own under its own folder.
    """
    app = spark.sparkContext.applicationId
    key = (app, root, input_version(spark, root))
    if key not in _SHARED:
        _SHARED[key] = study_tables(spark, root, f"study/{app}/{key[2]}")
    return _SHARED[key]


def study_tables(spark: SparkSession, root: str, job: str, resume: bool = False,
                 calendar: DataFrame | None = None) -> StudyTables:
    """Period snapshots, cleaning, unscaled and scaled features for the whole calendar, under the job's folder."""
    calendar = expanding_calendar(spark) if calendar is None else calendar
    return StudyTables(tables(spark, root), calendar, out_dir(spark, root, job), resume)
