"""Spark session helpers.

All time arithmetic in the library works on zone-less (NTZ) timestamps or on
epoch microseconds, so results do not depend on the session time zone. The
helpers here still pin the zone to UTC so that displayed instants read as UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "tickwatch",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it. The setting
    must name storage every executor can reach; it is read, never invented.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext.getCheckpointDir()
        root = jsc_dir if jsc_dir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that checkpoint or publish"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back.

    What follows starts from the files, so neither reading it twice nor the
    loss of an executor computes it again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
