"""Operational views of the topic log: health, lateness, retries, lag and resume points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.timecols import MICROS_PER_HOUR, instant_floor, ntz_micros

REFRESH_INTERVAL_SECONDS = 300


def feed_quality(decoded: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour of broker time, split by outcome."""
    outcome = F.col("outcome")
    return decoded.groupBy(
        "topic", instant_floor(F.col("broker_ts"), MICROS_PER_HOUR).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(outcome == "landed").alias("landed"),
        F.count_if(outcome == "rejected").alias("rejected"),
        F.count_if(outcome == "dropped").alias("dropped"),
    )


def late_arrivals(decoded: DataFrame, threshold_seconds: float = REFRESH_INTERVAL_SECONDS) -> DataFrame:
    """Landed messages whose event time trails broker time by more than the threshold."""
    lateness = (F.unix_micros(F.col("broker_ts")) - ntz_micros(F.col("timestamp"))) / F.lit(1e6)
    return decoded.filter(
        (F.col("outcome") == "landed") & F.col("timestamp").isNotNull()
    ).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        F.col("timestamp").alias("event_time"),
        "broker_ts",
        lateness.alias("lateness_seconds"),
    ).filter(F.col("lateness_seconds") > F.lit(float(threshold_seconds)))


def replay_duplicates(messages: DataFrame) -> DataFrame:
    """Groups of identical (topic, key, value) messages with their first copy and size.

    Grouping is an aggregate with partial merges (``min_by`` and ``count``), so a
    value repeated many times never gathers its copies in one task.
    """
    value = F.col("msg_value")
    first = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    grouped = messages.filter(value.isNotNull() & (F.length(value) > 0)).groupBy(
        "topic", "msg_key", "msg_value"
    ).agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") >= 2).select(
        "topic",
        F.col("_first.kafka_partition").alias("kafka_partition"),
        F.col("_first.kafka_offset").alias("kafka_offset"),
        "copies",
    )


def partition_extents(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): oldest stored offset and the log end (largest + 1)."""
    return messages.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("oldest_offset"),
        (F.max("kafka_offset") + 1).alias("end_offset"),
    )


def latest_commits(offsets: DataFrame, group: str | None = None) -> DataFrame:
    """Per (group, topic, partition): the offset of the latest commit (ties: larger offset)."""
    rows = offsets if group is None else offsets.filter(F.col("consumer_group") == F.lit(group))
    return rows.groupBy("consumer_group", "topic", "kafka_partition").agg(
        F.max(F.struct("committed_at", "committed_offset"))["committed_offset"].alias(
            "committed_offset"
        )
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Committed position, log end and unread count per group and stored partition.

    Every group of the commit log is paired with every partition of the topic
    log; the group names are one row, joined to each partition.
    """
    names = offsets.agg(F.collect_set("consumer_group").alias("_names")).withColumn("_all", F.lit(0))
    grid = (
        partition_extents(messages).withColumn("_all", F.lit(0)).join(names, "_all")
        .withColumn("consumer_group", F.explode("_names")).drop("_all", "_names")
    )
    commits = latest_commits(offsets)
    joined = grid.join(commits, ["consumer_group", "topic", "kafka_partition"], "left")
    return joined.select(
        "consumer_group",
        "topic",
        "kafka_partition",
        "committed_offset",
        "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
    )


def ingest_resume(messages: DataFrame, offsets: DataFrame, group: str = "landing_sink") -> DataFrame:
    """Where ``group`` resumes per stored partition: its valid committed position, else the end."""
    extents = partition_extents(messages)
    commits = latest_commits(offsets, group).drop("consumer_group")
    joined = extents.join(commits, ["topic", "kafka_partition"], "left")
    pos = F.col("committed_offset")
    valid = pos.isNotNull() & (pos >= F.col("oldest_offset")) & (pos <= F.col("end_offset"))
    start = F.when(valid, pos).otherwise(F.col("end_offset"))
    return joined.select(
        "topic",
        "kafka_partition",
        "oldest_offset",
        start.alias("start_offset"),
        "end_offset",
        (F.col("end_offset") - start).alias("to_read"),
    )


# ---------------------------------------------------------------------------
# Oracle SQL (DuckDB) over the topic and commit logs, used by the tests.

_EXTENTS_SQL = """
select topic, kafka_partition, min(kafka_offset) as oldest_offset,
       max(kafka_offset) + 1 as end_offset
from feed_messages group by topic, kafka_partition
"""

_LATEST_COMMITS_SQL = """
select consumer_group, topic, kafka_partition, committed_offset from (
  select *, row_number() over (
      partition by consumer_group, topic, kafka_partition
      order by committed_at desc, committed_offset desc) as rn
  from consumer_offsets) where rn = 1
"""

CONSUMER_LAG_SQL = f"""
with e as ({_EXTENTS_SQL}), c as ({_LATEST_COMMITS_SQL}),
g as (select distinct consumer_group from consumer_offsets)
select g.consumer_group, e.topic, e.kafka_partition, c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset as lag
from g cross join e
left join c on c.consumer_group = g.consumer_group and c.topic = e.topic
           and c.kafka_partition = e.kafka_partition
"""

INGEST_RESUME_SQL = f"""
with e as ({_EXTENTS_SQL}),
c as (select * from ({_LATEST_COMMITS_SQL}) where consumer_group = 'landing_sink'),
s as (
  select e.*, case when c.committed_offset between e.oldest_offset and e.end_offset
                   then c.committed_offset else e.end_offset end as start_offset
  from e left join c on c.topic = e.topic and c.kafka_partition = e.kafka_partition
)
select topic, kafka_partition, oldest_offset, start_offset, end_offset,
       end_offset - start_offset as to_read
from s
"""

REPLAY_DUPLICATES_SQL = """
select topic, kafka_partition, kafka_offset, copies from (
  select topic, kafka_partition, kafka_offset,
         count(*) over (partition by topic, msg_key, msg_value) as copies,
         row_number() over (partition by topic, msg_key, msg_value
                            order by broker_ts, kafka_partition, kafka_offset) as rn
  from feed_messages where msg_value is not null and octet_length(msg_value) > 0
) where rn = 1 and copies >= 2
"""
