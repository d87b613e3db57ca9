"""Spark session settings and the shared folder for intermediate tables."""

from __future__ import annotations

import os
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only sides whose measured size is small; sizes come from Parquet
    # statistics or from AQE's runtime shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "shoplake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for.

    On a cluster the master and resources come from spark-submit; ``master`` is
    only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one in ``spark.checkpoint.dir``, or the one that the session was
    given by ``setCheckpointDir``. Without either it is a folder in the
    warehouse, which the driver and all executors share as well.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir() or \
        os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


_stored: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no earlier step.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _stored[stored] = path
    return stored


def discard(*frames: DataFrame) -> None:
    """Delete the files of frames that ``store`` returned; nothing may read them afterwards."""
    for frame in frames:
        path = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored.pop(frame))
        path.getFileSystem(frame.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
