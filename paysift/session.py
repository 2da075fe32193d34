"""Session helpers: where jobs put intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from the session.

    Jobs write their tables and streaming checkpoints below the folder named
    by ``spark.checkpoint.dir``. On a cluster it must be set (a shared file
    system or object store). A local-mode session without it gets a fresh
    folder of its own, which is then also used for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysift-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a shared folder "
        "(HDFS, S3, ABFS, ...) that every executor can read and write"
    )


def lasting_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, where later applications look too.

    Spark gives each application a folder of its own below it, which :func:`shared_dir` returns.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared folder for one run's output."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Compute ``df`` once, write it below the shared folder and read it back.

    Later steps that read the rows several times (table-wide statistics,
    encoders, model fitting) scan Parquet files instead of re-running the
    plan, and a lost executor does not force the upstream shuffles to run
    again. (An eager ``DataFrame.checkpoint`` would compute the plan twice:
    once to count and once to write.)
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
