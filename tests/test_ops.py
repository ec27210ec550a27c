"""Queries without SQL oracles, checked against brute-force versions or round trips."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwatch import queries as q
from tickwatch.operators import staging
from tickwatch.plans import timeline
from tickwatch.sources import feed, tables

from . import models
from .helpers import assert_same_rows

STEP_US = 300_000_000


def _decoded_pandas(spark, root):
    decoded = feed.decode(tables.feed_messages(spark, root)).toPandas()
    decoded["broker_us"] = decoded["broker_ts"].map(lambda t: int(pd.Timestamp(t).value // 1000))
    return decoded


def test_feed_quality_and_late_arrivals(spark, sf001):
    d = _decoded_pandas(spark, sf001)
    d["hour_us"] = d["broker_us"] - d["broker_us"] % 3_600_000_000
    exp = d.groupby(["topic", "hour_us"]).agg(
        messages=("outcome", "size"),
        landed=("outcome", lambda s: int((s == "landed").sum())),
        rejected=("outcome", lambda s: int((s == "rejected").sum())),
        dropped=("outcome", lambda s: int((s == "dropped").sum())),
    ).reset_index()
    got = q.feed_quality(spark, sf001).withColumn("hour_us", F.unix_micros("hour")).drop("hour").toPandas()
    assert_same_rows(got, exp)
    assert (got["landed"] + got["rejected"] + got["dropped"] == got["messages"]).all()

    landed = d[(d["outcome"] == "landed") & d["timestamp"].notna()].copy()
    landed["event_us"] = landed["timestamp"].map(lambda t: int(pd.Timestamp(t).value // 1000))
    landed["lateness_seconds"] = (landed["broker_us"] - landed["event_us"]) / 1e6
    exp_late = landed[landed["lateness_seconds"] > 300][["topic", "kafka_partition", "kafka_offset", "lateness_seconds"]]
    got_late = q.late_arrivals(spark, sf001).select("topic", "kafka_partition", "kafka_offset", "lateness_seconds").toPandas()
    assert len(exp_late) > 0
    assert_same_rows(got_late, exp_late.reset_index(drop=True))


def test_gate_timeline_brute_force(spark, sf0001):
    d = _decoded_pandas(spark, sf0001)
    ok = pd.Series(True, index=d.index)
    price = d["topic"] == "market_prices"
    accepted = {"BTCUSDT", "ETHUSDT", "SOLUSDT"}

    def missing(s):
        return s.isna()

    bad_price = price & (
        d["timestamp"].isna() | d["ticker"].isna() | missing(d["price"])
        | (d["ticker"].notna() & ~d["ticker"].isin(accepted))
        | (d["price"].notna() & (d["price"] <= 0))
        | (d["volume"].notna() & (d["volume"] < 0))
    )
    text_len = d["text_payload"].map(lambda t: len(t) if isinstance(t, str) else None)
    bad_post = ~price & (
        d["timestamp"].isna() | d["asset_tag"].isna() | missing(d["sentiment_score"])
        | (text_len.notna() & (text_len < 3))
        | (d["sentiment_score"].notna() & ((d["sentiment_score"] < -1) | (d["sentiment_score"] > 1)))
    )
    landed = d["outcome"] == "landed"
    first = d["broker_us"].min() + (-d["broker_us"].min()) % STEP_US
    last = d["broker_us"].max() + (-d["broker_us"].max()) % STEP_US
    rows = []
    for t in range(first, last + 1, STEP_US):
        upto = landed & (d["broker_us"] <= t)
        rows.append((t, int((upto & price).sum()), int((upto & ~price).sum()),
                     not bool((upto & (bad_price | bad_post) & ok).any())))
    exp = pd.DataFrame(rows, columns=["trigger_us", "market_rows", "sentiment_rows", "passed"])
    got = q.gate_timeline(spark, sf0001).withColumn("trigger_us", F.unix_micros("trigger_time")).drop("trigger_time").toPandas()
    assert_same_rows(got, exp)


def test_late_row_restatements_against_plain_python(spark, sf001):
    messages = tables.feed_messages(spark, sf001)
    earlier = timeline.halfway_trigger(messages)
    decoded = feed.decode(messages).filter("outcome = 'landed'")
    counts = []
    key = ["asset_ticker", "fact_timestamp", "asset_price", "traded_volume", "market_panic_index"]
    for label, frame in (("early", decoded.filter(F.unix_micros("broker_ts") <= earlier)), ("final", decoded)):
        ticks = models.scored_ticks(
            staging.stg_market_prices(frame.filter("topic = 'market_prices'")).toPandas(),
            staging.stg_sentiment(frame.filter("topic = 'social_sentiment'")).toPandas())
        ticks["market_panic_index"] = ticks["market_panic_index"].round(9)
        counts.append(ticks.fillna({"asset_ticker": "<null>"}).groupby(key, dropna=False).size().rename(f"{label}_rows"))
    both = pd.concat(counts, axis=1).fillna(0).reset_index()
    changed = set(map(tuple, both[both["early_rows"] > both["final_rows"]][["asset_ticker", "fact_timestamp", "asset_price", "traded_volume"]].astype(str).values))
    both = both[(both["early_rows"] != both["final_rows"])]
    both = both[[tuple(r) in changed for r in both[["asset_ticker", "fact_timestamp", "asset_price", "traded_volume"]].astype(str).values]]
    got = timeline.late_row_restatements(messages, earlier).toPandas()
    assert len(got) == len(both) and len(got) > 0
    assert int(got["earlier_rows"].sum()) == int(both["early_rows"].sum())
    assert int(got["final_rows"].sum()) == int(both["final_rows"].sum())


def test_panic_percentiles_within_rank_tolerance(spark, sf001):
    got = q.panic_distribution_approx(spark, sf001).toPandas()
    mart = q.fact_market_panic_index(spark, sf001).toPandas()
    mart["asset_ticker"] = mart["asset_ticker"].fillna("<null>")
    got["asset_ticker"] = got["asset_ticker"].fillna("<null>")
    for row in got.itertuples():
        values = np.sort(mart.loc[mart["asset_ticker"] == row.asset_ticker, "market_panic_index"].to_numpy())
        n = len(values)
        assert row.ticks == n
        for qv, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact = math.ceil(qv * n)
            ranks = np.nonzero(values == value)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= 0.01 * n + 1e-9
        assert 0 <= row.p50 <= row.p90 <= row.p99 <= 1


def test_seed_round_trip_is_exact(spark, sf0001):
    loaded = q.seed_load(spark, sf0001)
    assert_same_rows(loaded.toPandas(), tables.raw_sentiment(spark, sf0001).toPandas())


def test_build_models_counts(spark, sf0001):
    got = {r.relation: (r.kind, r.row_count) for r in q.build_models(spark, sf0001).collect()}
    ticks = tables.raw_market_prices(spark, sf0001).count()
    posts = tables.raw_sentiment(spark, sf0001).count()
    tickers = tables.raw_market_prices(spark, sf0001).select("ticker").distinct().count()
    assert got == {
        "stg_market_prices": ("view", ticks), "stg_sentiment": ("view", posts),
        "int_volatility": ("view", ticks), "int_sentiment_scores": ("view", posts),
        "dim_assets": ("table", tickers), "fact_market_panic_index": ("table", ticks),
        "fact_market_anomalies": ("table", ticks),
    }


def test_warehouse_query_is_parameterised_and_read_only(spark, sf0001):
    rows = q.warehouse_query(spark, sf0001).collect()
    assert all(r.max_index > 0.5 for r in rows)
    from tickwatch.plans import warehouse
    with pytest.raises(ValueError):
        warehouse.warehouse_query(spark, "drop view fact_market_panic_index")
    with pytest.raises(ValueError):
        warehouse.warehouse_query(spark, "select 1; select 2")
    with pytest.raises(ValueError):
        warehouse.warehouse_query(spark, "/* note */ drop view fact_market_panic_index")
    assert warehouse.warehouse_query(spark, "select 'a;b' as x -- note").first().x == "a;b"


def test_keyed_json_values(spark, sf0001):
    msgs = q.keyed_json_publish(spark, sf0001).toPandas()
    raw = tables.raw_market_prices(spark, sf0001).toPandas()
    assert len(msgs) == len(raw)
    parsed = [json.loads(bytes(v)) for v in msgs["value"]]
    assert all(set(p) == {"timestamp", "asset_tag", "price", "volume"} for p in parsed)
    stamped = [p["timestamp"] for p in parsed if p["timestamp"] is not None]
    assert all(s.endswith("+00:00") and len(s) == 32 for s in stamped)
    keys = [None if k is None else bytes(k).decode() for k in msgs["key"]]
    assert keys == [p["asset_tag"] for p in parsed]


def test_ingest_row_counts(spark, sf0001):
    d = feed.decode(tables.feed_messages(spark, sf0001)).toPandas()
    exp = d.groupby(["topic", "outcome"]).size().rename("messages").reset_index()
    assert_same_rows(q.ingest_row_counts(spark, sf0001).toPandas(), exp)


def test_command_line_writes_a_new_folder(spark, sf0001, workdir):
    from tickwatch.__main__ import available, main

    assert "fact_market_panic_index" in available() and "_decoded" not in available()
    out = f"{workdir}/dim"
    assert main(["dim_assets", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == q.dim_assets(spark, sf0001).count()
    with pytest.raises(Exception):
        main(["dim_assets", sf0001, "--output", out])


def test_landing_append_round_trip(spark, workdir):
    import datetime as dt

    row = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 0), "BTCUSDT", 65000.0, 1.5)], tables.schemas.RAW_MARKET_PRICES
    )
    tables.landing_append(row, workdir, "raw_market_prices")
    tables.landing_append(row, workdir, "raw_market_prices")
    back = tables.raw_market_prices(spark, workdir).collect()
    assert [tuple(r) for r in back] == [(dt.datetime(2026, 1, 1, 0, 0), "BTCUSDT", 65000.0, 1.5)] * 2


def test_published_times_do_not_depend_on_the_session_zone(spark):
    from tickwatch.sources.publish import price_messages

    # 02:30 does not exist in New York on this day.
    row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.5' as timestamp, 'X' as ticker, 1.0D as price, 1.0D as volume")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = json.loads(bytes(price_messages(row).first()["value"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert value["timestamp"] == "2026-03-08T02:30:00.500000+00:00"
