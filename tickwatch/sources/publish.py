"""Publishing landed rows as keyed JSON messages, the form the ingest job reads.

Each landing row becomes one message: key = the ticker's UTF-8 bytes (null for
a null ticker), value = a JSON object with ``timestamp`` (ISO-8601 with
microseconds and ``+00:00``), ``asset_tag``, ``price`` and ``volume``; nulls
are written as JSON null rather than omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.timecols import ntz_text
from tickwatch.schemas import PRICE_TOPIC

# Producer settings: acknowledgement from all in-sync replicas and retries.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.enable.idempotence": "true",
}


def price_messages(raw_prices: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """(topic, key, value) rows for every landed price row, repeats kept."""
    ts = F.col("timestamp")
    # Formatting functions go through the session's zone; the text of a zone-less time does not.
    plain = ntz_text(ts)
    fraction = F.rpad(F.substring(plain, 21, 6), 6, "0")
    iso = F.concat(F.translate(F.substring(plain, 1, 19), " ", "T"), F.lit("."), fraction, F.lit("+00:00"))
    value = F.to_json(
        F.struct(
            iso.alias("timestamp"),
            F.col("ticker").alias("asset_tag"),
            F.col("price").alias("price"),
            F.col("volume").alias("volume"),
        ),
        {"ignoreNullFields": "false"},
    )
    return raw_prices.select(
        F.lit(topic).alias("topic"),
        F.col("ticker").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
    )


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Deliver messages with the Kafka sink (needs the Spark Kafka connector)."""
    (
        messages.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**KAFKA_PRODUCER_OPTIONS)
        .save()
    )


def as_topic_log(messages: DataFrame, partitions: int = 6) -> DataFrame:
    """Messages as stored topic-log rows, for feeding the ingest job without a broker.

    The partition follows a hash of the key, as a keyed producer's does. Offsets
    are unique and increasing within each Spark partition (not consecutive),
    which is all the ingest job relies on.
    """
    return messages.select(
        "topic",
        F.pmod(F.hash(F.col("key")), F.lit(partitions)).cast("int").alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.current_timestamp().alias("broker_ts"),
    )
