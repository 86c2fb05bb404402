"""Where jobs of this package keep intermediate tables, and how they read inputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder below spark.checkpoint.dir, which all executors share, and read it back.

    Later steps then restart from files instead of recomputing the frame when an executor is lost.
    """
    path = f"{checkpoint_dir(frame.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
