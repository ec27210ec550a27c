"""Continuous refresh: on every trigger, gate and rebuild the marts from all landed rows.

Both landing tables are read as file streams. Their micro-batches only signal
that rows arrived: each refresh re-reads the complete landing tables as one
snapshot and runs :func:`tickwatch.plans.refresh.gated_refresh` on it, so late
and out-of-order rows correct earlier mart rows. (Row-frame windows cannot run
on streaming DataFrames, and a watermark would drop the late rows the marts
must keep.) Each refresh's gate report is stored beside the marts.

A refresh is keyed by its micro-batch id: before publishing it checks for a
committed run of the same batch, so a restart from the checkpoint that
replays a batch does not publish it twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.plans import refresh
from tickwatch.sources import tables

DEFAULT_TRIGGER = {"processingTime": "5 minutes"}


def _landing_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return tables.landed_rows(reader, path, name).select(F.lit(name).alias("relation"))


def _batch_done(spark: SparkSession, mart_root: str, batch_id: int) -> bool:
    try:
        reports = spark.read.parquet(f"{mart_root}/gate_reports")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return reports.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def refresh_once(
    spark: SparkSession,
    prices_path: str,
    posts_path: str,
    mart_root: str,
    batch_id: int,
    chunks: int | None = None,
) -> None:
    """One refresh over the complete landing tables, stored under ``batch_id``."""
    if _batch_done(spark, mart_root, batch_id):
        return
    prefix = f"batch-{batch_id:012d}-"
    run_id = refresh.current_run(spark, mart_root)
    if run_id is not None and run_id.startswith(prefix):
        # Published, then stopped before the report: every rule had passed.
        gate = refresh.passed_gate(spark)
    else:
        run_id = f"{prefix}{uuid.uuid4().hex[:8]}"
        gate = refresh.gated_refresh(
            spark,
            lambda: tables.landed_rows(spark.read, prices_path, "raw_market_prices"),
            lambda: tables.landed_rows(spark.read, posts_path, "raw_sentiment"),
            mart_root, run_id=run_id, chunks=chunks,
        ).gate
    gate.select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(run_id).alias("run_id"), "*"
    ).write.mode("append").parquet(f"{mart_root}/gate_reports")


def start_stream_refresh(
    spark: SparkSession,
    prices_path: str,
    posts_path: str,
    mart_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    chunks: int | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the refresh query (default trigger: every five minutes of processing time).

    To refresh from what the ingest job lands, give its ingest log as both paths.
    """
    signal = _landing_stream(spark, prices_path, "raw_market_prices", max_files_per_trigger).unionByName(
        _landing_stream(spark, posts_path, "raw_sentiment", max_files_per_trigger)
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        refresh_once(batch.sparkSession, prices_path, posts_path, mart_root, batch_id, chunks)

    return (
        signal.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def latest_gate_report(spark: SparkSession, mart_root: str) -> DataFrame:
    """The gate report of the newest refresh."""
    reports = spark.read.parquet(f"{mart_root}/gate_reports")
    last = reports.agg(F.max("batch_id").alias("batch_id"))
    return reports.join(last, "batch_id").select(
        "relation", "rule", "failing_rows", "passed", "published"
    )
