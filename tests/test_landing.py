"""The lake against plain Python: each event once, for different cuts, late retries and after a stop."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwatch import queries as q
from tickwatch import schemas
from tickwatch.sources import feed, lake, tables
from tickwatch.streaming import ingest, landing, live

from .helpers import assert_same_rows


def expected_days(messages):
    """What the lake holds of each date, from the decoded messages in pandas."""
    landed = feed.decode(messages).filter("outcome = 'landed'").toPandas()
    landed["relation"] = landed.topic.map({schemas.PRICE_TOPIC: live.PRICES, schemas.SENTIMENT_TOPIC: live.POSTS})
    landed["label"] = landed.ticker.where(landed.relation == live.PRICES, landed.asset_tag)
    landed["event"] = [(None if k is None else bytes(k), bytes(v)) for k, v in zip(landed.msg_key, landed.msg_value)]
    landed["event_date"] = landed.timestamp.dt.date
    rows = []
    for (relation, date), day in landed.groupby(["relation", "event_date"], dropna=False):
        events = day.drop_duplicates("event")
        rows.append((relation, None if pd.isna(date) else date, len(events), len(day) - len(events), events.label.nunique(),
                     day.timestamp.min(), day.timestamp.max()))
    return pd.DataFrame(rows, columns=["relation", "event_date", "row_count", "retries", "tickers", "first_time", "last_time"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_event_lands_once(spark, sf0001, folder):
    root = sf0001.replace("sf0.001", folder)
    days = q.lake_landing(spark, root).toPandas()
    assert_same_rows(days, expected_days(tables.feed_messages(spark, root)))
    assert days.retries.sum() > 0
    landed = q.landed_prices(spark, root).count() + q.landed_posts(spark, root).count()
    assert days.row_count.sum() + days.retries.sum() == landed


def test_late_retries_stops_and_merged_files(spark, sf0001, workdir, monkeypatch):
    # The log in three files, then a fourth that sends a tenth of all messages again, at later offsets.
    log = tables.feed_messages(spark, sf0001)
    again = log.filter(F.pmod(F.xxhash64("msg_value"), F.lit(10)) == 0).withColumn("kafka_offset", F.col("kafka_offset") + 1_000_000)
    for i in range(3):
        log.filter(F.pmod(F.xxhash64("kafka_offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{workdir}/log/part-{i}")
    again.coalesce(1).write.parquet(f"{workdir}/log/part-3")
    root, publish, calls = f"{workdir}/lake", lake.publish, []

    def stopped(*args):
        calls.append(args[2])
        if len(calls) == 2:
            raise RuntimeError("stopped before publishing")
        publish(*args)
        if len(calls) == 3:
            raise RuntimeError("stopped after publishing")

    def run():
        messages = ingest.stored_messages(spark, f"{workdir}/log/part-*", max_files_per_trigger=1)
        landing.start_landing(messages, root, f"{workdir}/ckpt", trigger={"availableNow": True}).awaitTermination()

    monkeypatch.setattr(lake, "publish", stopped)
    monkeypatch.setattr(live, "MOST_PARTS", 2)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert calls == [0, 1, 1, 2, 3]
    both = log.unionByName(again)
    assert_same_rows(landing.landed_days(spark, root).toPandas(), expected_days(both))

    parts = lake.current(spark, root)[1]
    assert not lake.crowded(parts, 2)
    rejects = lake.of_table(parts, "ingest_rejects")
    assert sum(p.rows for p in rejects) == feed.rejects(feed.decode(both)).count()
    assert lake.read_parts(spark, rejects, "reason string, msg_value binary").filter("reason is null").count() == 0
    ends = both.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    assert_same_rows(live.commit_log(spark, root).drop("consumer_group").toPandas(), ends.toPandas())

    events = feed.decode(log.dropDuplicates(["topic", "msg_key", "msg_value"]))
    for name, rows in (("prices", feed.landed_prices(events)), ("posts", feed.landed_posts(events))):
        assert_same_rows(tables.source_select(spark, sf0001, name, False, root).toPandas(), rows.toPandas())
