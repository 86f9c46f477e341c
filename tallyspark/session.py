"""Session helpers: the shared checkpoint folder and what is kept there."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder, or in a temporary one in local mode without it."""
    folder = checkpoint_dir(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="tallyspark-")
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Cut a reused intermediate result's lineage.

    With a checkpoint folder configured (the cluster's shared, reliable
    storage) the result is checkpointed there, so later stages survive
    executor loss without recomputing it; otherwise it is cached.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.cache()
