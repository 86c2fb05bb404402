"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def build_session(app_name: str = "cohortlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on.

    On a cluster, ``master`` and the partition count come from the submit
    configuration; pass them only for local runs.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Every executor must be able to read what is written there, so it is the
    only place where jobs save intermediate and output tables by default.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of ``job`` for the source tables under ``root``.

    Outputs of different source roots never share a folder, and a rerun of the
    same job over the same root replaces its own outputs.
    """
    tag = hashlib.sha1((root if ":" in root else os.path.abspath(root)).encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/cohortlens/{tag}/{job}"
