"""The feed decoder against a plain-Python reading of the ingest rules."""

import datetime as dt
import json
import re

import pandas as pd
import pytest

from tickwatch.sources import feed, publish, tables

from .conftest import data_dir
from .helpers import assert_same_rows

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d+)?)?)(Z|z|[+-]\d{2}(:?\d{2})?)?$")
MISSING = object()


def to_number(v):
    if v is MISSING or v is None:
        return None, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        return float(v), False
    if isinstance(v, str) and DECIMAL.match(v):
        return float(v.strip()), False
    return None, True


def to_time(v):
    if v is MISSING or v is None:
        return None, False
    if not isinstance(v, str):
        return None, True
    m = ISO.match(v)
    if not m:
        return None, True
    clock = m.group(2)
    if len(clock) == 5:
        clock += ":00"
    frac = ""
    if "." in clock:
        clock, frac = clock.split(".")
    try:
        local = dt.datetime.fromisoformat(f"{m.group(1)} {clock}")
    except ValueError:
        return None, True
    local += dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
    off = m.group(5)
    if off and off not in ("Z", "z"):
        digits = off.replace(":", "")
        minutes = int(digits[1:3]) * 60 + int(digits[3:5])
        local -= dt.timedelta(minutes=minutes if digits[0] == "+" else -minutes)
    return local, False


def decode_one(topic, value):
    """(outcome, reason, landing row) for one message, by the written rules."""
    try:
        obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return "rejected", "bad_json", None
    def get(k):
        return obj.get(k, MISSING)

    if topic == "market_prices":
        t = get("ticker")
        ticker = t if isinstance(t, str) and t != "" else get("asset_tag")
        if ticker is MISSING or ticker is None:
            return "dropped", "no_ticker", None
        ts, b1 = to_time(get("timestamp"))
        price, b2 = to_number(get("price"))
        volume, b3 = to_number(get("volume"))
        if b1 or b2 or b3:
            return "rejected", "uncastable", None
        return "landed", None, (ts, ticker if isinstance(ticker, str) else json.dumps(ticker), price, volume)
    ts, b1 = to_time(get("timestamp"))
    score, b2 = to_number(get("sentiment_score"))
    if b1 or b2:
        return "rejected", "uncastable", None
    def text(k):
        return None if get(k) in (MISSING, None) else get(k)

    return "landed", None, (ts, text("asset_tag"), text("text_payload"), score, text("source"))


def brute_force(messages: pd.DataFrame):
    outcomes, prices, posts = [], [], []
    for r in messages.itertuples(index=False):
        outcome, reason, row = decode_one(r.topic, r.msg_value)
        outcomes.append((r.topic, r.kafka_partition, r.kafka_offset, outcome, reason))
        if row is not None:
            (prices if r.topic == "market_prices" else posts).append(row)
    return (
        pd.DataFrame(outcomes, columns=["topic", "kafka_partition", "kafka_offset", "outcome", "reason"]),
        pd.DataFrame(prices, columns=["timestamp", "ticker", "price", "volume"]),
        pd.DataFrame(posts, columns=["timestamp", "asset_tag", "text_payload", "sentiment_score", "source"]),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_brute_force(spark, folder):
    root = f"{data_dir()}/{folder}"
    messages = tables.feed_messages(spark, root)
    decoded = feed.decode(messages).cache()
    exp_out, exp_prices, exp_posts = brute_force(messages.toPandas())
    assert_same_rows(feed.outcomes(decoded).toPandas(), exp_out)
    for frame in (exp_prices, exp_posts):
        frame["timestamp"] = pd.to_datetime(frame["timestamp"])
    assert_same_rows(feed.landed_prices(decoded).toPandas(), exp_prices)
    assert_same_rows(feed.landed_posts(decoded).toPandas(), exp_posts)
    rejects = feed.rejects(decoded).toPandas()
    assert len(rejects) == int((exp_out["outcome"] != "landed").sum())
    decoded.unpersist()


def test_decode_edge_messages(spark):
    # Made-up messages for the test, one per ingest rule.
    values = [
        ("market_prices", '{"timestamp":"2026-01-01T00:00:00+02:00","ticker":"BTCUSDT","asset_tag":"ETHUSDT","price":1,"volume":2}'),
        ("market_prices", '{"timestamp":"2026-01-01 00:00:00","ticker":"","asset_tag":"SOLUSDT","price":"1.5"}'),
        ("market_prices", '{"timestamp":"2026-01-01T00:00:00Z","price":1}'),
        ("market_prices", '{"timestamp":"2026-01-01T00:00:00Z","ticker":"","asset_tag":"","price":1}'),
        ("market_prices", '{"timestamp":"2026-01-01T00:00:00Z","asset_tag":"X","price":"abc"}'),
        ("social_sentiment", '{"timestamp":"2026-01-01T00:00:00-05:00","text_payload":" hi\\n","sentiment_score":"0.5"}'),
        ("social_sentiment", "not json"),
        ("social_sentiment", "[1, 2]"),
        ("social_sentiment", '{"timestamp":"not a time","asset_tag":"X"}'),
    ]
    rows = [(t, 0, i, b"k", v.encode(), dt.datetime(2026, 1, 1)) for i, (t, v) in enumerate(values)]
    msgs = spark.createDataFrame(rows, tables.schemas.FEED_MESSAGES)
    got = {r.kafka_offset: r for r in feed.decode(msgs).collect()}
    assert got[0].ticker == "BTCUSDT" and got[0].timestamp == dt.datetime(2025, 12, 31, 22, 0)
    assert got[1].ticker == "SOLUSDT" and got[1].price == 1.5 and got[1].volume is None
    assert (got[2].outcome, got[2].reason) == ("dropped", "no_ticker")
    assert got[3].outcome == "landed" and got[3].ticker == ""
    assert (got[4].outcome, got[4].reason) == ("rejected", "uncastable")
    assert got[5].asset_tag is None and got[5].text_payload == " hi\n" and got[5].sentiment_score == 0.5
    assert got[5].timestamp == dt.datetime(2026, 1, 1, 5, 0)
    assert [got[i].reason for i in (6, 7, 8)] == ["bad_json", "bad_json", "uncastable"]


def test_published_messages_land_again(spark, sf0001):
    """Publishing landed prices as JSON and decoding them lands exactly the rows with a ticker."""
    raw = tables.raw_market_prices(spark, sf0001)
    log = publish.as_topic_log(publish.price_messages(raw))
    landed = feed.landed_prices(feed.decode(log)).toPandas()
    expected = raw.filter("ticker is not null").toPandas()
    assert_same_rows(landed, expected)


def test_only_a_single_object_lands(spark):
    """Made-up messages: text after the object, several values, repeated keys, short times."""
    good = '{"ticker": "SOLUSDT", "price": 2, "volume": 1, "timestamp": "%s"}'
    texts = {
        good % "2026-04-01T00:00Z": "landed", good % "2026-04-01 01:00:00+02": "landed", good % "2026-04-01T00:00-05": "landed",
        '{"price": 1, "ticker": "SOLUSDT", "price": 2, "volume": 1, "timestamp": "2026-04-01T00:00:00"}': "landed",
        good % "2026-04-01T00:00Z" + " trailing": "rejected", "{} {}": "rejected", "{},{}": "rejected", "{},0]": "rejected", "[{}]": "rejected",
    }
    rows = [("market_prices", 0, i, b"k", text.encode(), dt.datetime(2026, 4, 1)) for i, text in enumerate(texts)]
    messages = spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, msg_key binary, msg_value binary, broker_ts timestamp")
    found = {r.kafka_offset: (r.outcome, r.timestamp) for r in feed.decode(messages).collect()}
    assert [found[i][0] for i in range(len(texts))] == list(texts.values())
    assert [found[i][1] for i in range(3)] == [dt.datetime(2026, 4, 1), dt.datetime(2026, 3, 31, 23), dt.datetime(2026, 4, 1, 5)]
