"""Results must not depend on the session time zone."""

import pytest

from tickwatch import queries as q

from .helpers import assert_same_rows


@pytest.mark.parametrize("name", ["fact_market_panic_index", "minute_sentiment", "landed_prices", "fact_market_anomalies"])
def test_same_rows_under_another_zone(spark, sf0001, name):
    fn = getattr(q, name)
    utc = fn(spark, sf0001).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = fn(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, utc)


def test_hourly_buckets_are_utc(spark, sf0001):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = q.feed_quality(spark, sf0001).select(F.unix_micros("hour").alias("us")).collect()
        triggers = q.gate_timeline(spark, sf0001).select(F.unix_micros("trigger_time").alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert all(r.us % 3_600_000_000 == 0 for r in hours)
    assert all(r.us % 300_000_000 == 0 for r in triggers)
