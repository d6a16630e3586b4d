"""Session helpers: recommended settings, the shared work folder and written stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins from runtime sizes,
# splits skewed shuffle partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are sized at run time towards this many bytes each, and a
    # partition five times the median (and above 256 MB) is split as skewed.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    # Scan splits of at most this size keep a task's input within executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "limnos", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; explicit conf entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local session without one gets a fresh folder of
    its own; a cluster session without one is an error, because a machine-local
    folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # The context appends a per-application folder; work beside it.
        return os.path.dirname(root.rstrip("/")) if "/" in root else root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="limnos-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's written tables, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/limnos/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a stage once as Parquet under the shared checkpoint folder and read it back.

    Later plans read the written files instead of recomputing the stage, which
    both cuts lineage (a lost executor recomputes from the files) and stops a stage
    used several times in one job from being computed several times.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
