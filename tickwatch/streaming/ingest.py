"""Continuous ingest: topic messages to landing tables, with rejects kept, exactly once.

One streaming query reads the message envelope (from Kafka, or from a folder
of stored topic-log files), decodes every message once (see
:mod:`tickwatch.sources.feed`) and appends it to an *ingest log*: a Parquet
file sink partitioned by ``route``:

* ``route=raw_market_prices``: landed price rows,
* ``route=raw_sentiment``: landed post rows,
* ``route=ingest_rejects``: rejected and dropped messages with raw bytes and reason.

Spark's file sink records committed files in its ``_spark_metadata`` log and
the checkpoint records source offsets only after the sink commits, so a
restart neither loses nor repeats messages and never needs to delete output.
Bad messages become reject rows; nothing stops the stream. Landing tables are
read back through :func:`landing_table`, which prunes to one route partition.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch import schemas
from tickwatch.sources import feed

ROUTES = ("raw_market_prices", "raw_sentiment", "ingest_rejects")
LOG_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "broker_ts", "outcome", "reason",
    "timestamp", "ticker", "price", "volume",
    "asset_tag", "text_payload", "sentiment_score", "source",
    "msg_key", "msg_value",
]


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: tuple[str, ...] = (schemas.PRICE_TOPIC, schemas.SENTIMENT_TOPIC),
    starting_offsets: str = "latest",
    min_partitions: int | None = None,
) -> DataFrame:
    """The envelope from a Kafka subscription (needs the Spark Kafka connector).

    ``min_partitions`` lets Spark split large topic partitions across more tasks.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def starting_offsets_json(resume: DataFrame) -> str:
    """Kafka ``startingOffsets`` from :func:`tickwatch.operators.feedops.ingest_resume` rows.

    One entry per topic partition (a short list), so collecting it is bounded.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in resume.select("topic", "kafka_partition", "start_offset").collect():
        spec.setdefault(row["topic"], {})[str(row["kafka_partition"])] = int(row["start_offset"])
    return json.dumps(spec, sort_keys=True)


def from_resume_points(messages: DataFrame, resume: DataFrame) -> DataFrame:
    """Messages at or after each partition's resume offset (works on a stream too).

    ``resume`` is :func:`tickwatch.operators.feedops.ingest_resume` output: one
    row per stored partition, so the join is a stream-static join against a
    small table. Partitions it does not list (created later) are read in full.
    """
    starts = resume.select(
        F.col("topic").alias("_r_topic"),
        F.col("kafka_partition").alias("_r_partition"),
        F.col("start_offset").alias("_r_start"),
    )
    joined = messages.join(
        starts,
        (messages["topic"] == starts["_r_topic"])
        & (messages["kafka_partition"] == starts["_r_partition"]),
        "left",
    )
    keep = F.col("_r_start").isNull() | (F.col("kafka_offset") >= F.col("_r_start"))
    return joined.filter(keep).drop("_r_topic", "_r_partition", "_r_start")


def stored_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The envelope as a stream over stored topic-log Parquet files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.FEED_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def ingest_log_rows(messages: DataFrame, *more: Column) -> DataFrame:
    """Decoded messages with their route, and ``more`` columns made from key and value; works on a stream or a batch alike."""
    decoded = feed.decode(messages)
    route = (
        F.when(F.col("outcome") != "landed", F.lit("ingest_rejects"))
        .when(F.col("topic") == schemas.PRICE_TOPIC, F.lit("raw_market_prices"))
        .otherwise(F.lit("raw_sentiment"))
    )
    keep_bytes = F.col("outcome") != "landed"
    return decoded.select(
        *[
            F.when(keep_bytes, F.col(c)).alias(c) if c in ("msg_key", "msg_value") else F.col(c)
            for c in LOG_COLUMNS
        ],
        *more,
        route.alias("route"),
    )


def start_ingest(
    messages: DataFrame,
    ingest_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    spread_to: int | None = None,
) -> StreamingQuery:
    """Start the ingest query; ``trigger`` as for ``DataStreamWriter.trigger`` (default: continuous micro-batches).

    ``spread_to`` rebalances each micro-batch over that many tasks before
    decoding, for sources that arrive as a few large files or partitions.
    """
    if spread_to:
        messages = messages.repartition(spread_to)
    writer = (
        ingest_log_rows(messages)
        .writeStream.format("parquet")
        .partitionBy("route")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(ingest_root)


def ingest_log(spark: SparkSession, ingest_root: str) -> DataFrame:
    """Every committed ingest-log row (only files the sink committed are read)."""
    columns = ingest_log_rows(spark.createDataFrame([], schemas.FEED_MESSAGES)).schema
    return spark.read.schema(columns).parquet(ingest_root)


def commit_positions(spark: SparkSession, ingest_root: str, commits_path: str, group: str) -> None:
    """Append to a commit log where ``group`` goes on: one past the last message in the ingest log of each partition."""
    ingest_log(spark, ingest_root).groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("committed_offset")
    ).select(
        F.lit(group).alias("consumer_group"), "topic", "kafka_partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("commit_metadata"),
    ).write.mode("append").parquet(commits_path)


def landing_table(spark: SparkSession, ingest_root: str, name: str) -> DataFrame:
    """A landing table (or the rejects table) as appended by the ingest job."""
    rows = ingest_log(spark, ingest_root).filter(F.col("route") == name)
    if name == "ingest_rejects":
        return rows.select("topic", "kafka_partition", "kafka_offset", "msg_key", "msg_value", "reason")
    return rows.select(*schemas.LANDING[name].fieldNames())


def outcomes(spark: SparkSession, ingest_root: str) -> DataFrame:
    return ingest_log(spark, ingest_root).select(
        "topic", "kafka_partition", "kafka_offset", "outcome", "reason"
    )


def run_available(
    messages: DataFrame, ingest_root: str, checkpoint: str, spread_to: int | None = None
) -> None:
    """Process everything available now, then stop (batch-style runs and tests)."""
    query = start_ingest(
        messages, ingest_root, checkpoint, trigger={"availableNow": True}, spread_to=spread_to
    )
    query.awaitTermination()
