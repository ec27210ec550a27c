"""Land the feed in lake tables split by event date, each event once.

Producers that get no answer send a message again, at once or days later. Such a retry has the key and value of
the first message, so also its event time: whether an event is known can be told from the one date it belongs
to. A micro-batch therefore reads the event digests of its own dates and nothing else, and no state grows with
the feed's history. Of these digests only those that come again are shuffled.

The lake (:mod:`tickwatch.sources.lake`) holds both landing tables and ``ingest_rejects``, the messages that did
not land, with their bytes and reason. Its manifest publishes a batch's rows, its retries and the
consumer positions after it at once; a batch that comes again after a stop is skipped or, if it was not
published, leaves nothing that a reader sees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch import schemas
from tickwatch.sources import lake
from tickwatch.sources.lake import Part, of_table, read_parts, write_parts
from tickwatch.streaming import ingest, live

DIGEST = "event_digest"
RETRIES = "relation string, day string, retries long"
TICKER = {live.PRICES: "ticker", live.POSTS: "asset_tag"}


def event_digest() -> Column:
    """SHA-256 of a message's key and value; a null key differs from an empty one."""
    key = F.coalesce(F.sha2("msg_key", 256), F.lit(""))
    return F.unhex(F.sha2(F.concat_ws(":", key, F.sha2("msg_value", 256)), 256))


def dated_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages with the table and event date each belongs to."""
    rows = ingest.ingest_log_rows(messages, event_digest().alias(DIGEST)).withColumnRenamed("route", "table")
    return rows.withColumn("event_date", live.landed_date(F.col("table")))


def first_messages(landed: DataFrame) -> DataFrame:
    """The first message of each event; Spark combines copies before it shuffles, so one that came very often is no burden."""
    first = F.min_by(F.struct(*landed.columns), F.struct("kafka_partition", "kafka_offset"))
    return landed.groupBy(F.col("table").alias("_table"), F.col(DIGEST).alias("_digest")).agg(first.alias("r")).select("r.*")


def known_events(spark: SparkSession, landed: DataFrame, old: Sequence[Part]) -> DataFrame:
    """``table`` and digest of the events of a batch that ``old`` parts hold."""
    stored = spark.createDataFrame([], f"{DIGEST} binary, table string")
    for name in schemas.LANDING:
        stored = stored.unionByName(read_parts(spark, of_table(old, name), f"{DIGEST} binary").withColumn("table", F.lit(name)))
    return stored.join(landed.select("table", DIGEST), ["table", DIGEST], "left_semi")


def apply_batch(messages: DataFrame, batch_id: int, root: str) -> None:
    """Add the events of one batch that the lake does not hold, and publish them with what follows from them."""
    spark = messages.sparkSession
    done, old = lake.current(spark, root)
    if batch_id <= done:
        return
    rows = dated_rows(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        received = {(r["table"], r["event_date"]): r["count"] for r in rows.groupBy("table", "event_date").count().collect()}
        if not received:
            return
        did_land = F.col("table").isin(*schemas.LANDING)
        events = first_messages(rows.filter(did_land))
        same_days = [part for part in old if part[:2] in received]
        if of_table(same_days, *schemas.LANDING):
            events = events.join(known_events(spark, rows.filter(did_land), same_days), ["table", DIGEST], "left_anti")
        new = write_parts(events.unionByName(rows.filter(~did_land)), root, batch_id, "timestamp")
        seen = rows.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
        positions = read_parts(spark, of_table(old, "consumer_positions"), live.POSITIONS).unionByName(seen).groupBy(
            "topic", "kafka_partition").agg(F.max("committed_offset").alias("committed_offset"))
        for part in new:
            received[part.table, part.event_date] -= part.rows
        repeated = [(*place, count) for place, count in received.items() if count]
        retries = read_parts(spark, of_table(old, "retries"), RETRIES).unionByName(spark.createDataFrame(repeated, RETRIES)).groupBy(
            "relation", "day").agg(F.sum("retries").alias("retries"))
        small = positions.withColumn("table", F.lit("consumer_positions")).unionByName(
            retries.withColumn("table", F.lit("retries")), allowMissingColumns=True)
        written = write_parts(small.withColumn("event_date", F.lit(None).cast("string")), root, batch_id)
        kept = [part for part in old if part.table not in ("consumer_positions", "retries")]
        merged = live.merge_parts(spark, [*kept, *new], rows.drop("table", "event_date").schema, root, batch_id)
        lake.publish(spark, root, batch_id, merged + written)
    finally:
        rows.unpersist()


def start_landing(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start landing topic messages; by default it takes a batch every minute."""
    return (
        messages.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch, batch_id, root))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()
    )


def landed_days(spark: SparkSession, root: str) -> DataFrame:
    """Rows, retries left out, different tickers and times of each landing table and event date in the lake."""
    parts = lake.current(spark, root)[1]
    days = None
    for name, ticker in TICKER.items():
        rows = read_parts(spark, of_table(parts, name), schemas.LANDING[name])
        own = rows.groupBy(F.to_date("timestamp").alias("event_date")).agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct(ticker).alias("tickers"),
            F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")).withColumn("relation", F.lit(name))
        days = own if days is None else days.unionByName(own)
    retries = read_parts(spark, of_table(parts, "retries"), RETRIES).withColumnRenamed("relation", "its_relation")
    same = (F.col("relation") == F.col("its_relation")) & F.col("event_date").cast("string").eqNullSafe(F.col("day"))
    return days.join(retries, same, "left").select(
        "relation", "event_date", "row_count", F.coalesce("retries", F.lit(0)).cast("long").alias("retries"), "tickers", "first_time", "last_time")
