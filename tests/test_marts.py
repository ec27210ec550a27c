"""Marts against plain Python, and the chunked windows on series that are hard to cut."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwatch.operators import marts, quality, rolling, serving, staging
from tickwatch.sources import tables

from . import models
from .conftest import data_dir
from .helpers import assert_same_rows

def staged(spark, root):
    return (staging.stg_market_prices(tables.raw_market_prices(spark, root)),
            staging.stg_sentiment(tables.raw_sentiment(spark, root)))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request, spark):
    """Staged feeds of a table folder and their marts in plain Python."""
    prices, posts = staged(spark, f"{data_dir()}/{request.param}")
    return prices, posts, models.scored_ticks(prices.toPandas(), posts.toPandas())


def test_tick_marts_match_plain_python(expected):
    prices, posts, ticks = expected
    panic = marts.fact_market_panic_index(prices, posts, 7).toPandas()
    assert_same_rows(panic, ticks[marts.PANIC_COLUMNS])
    volatility = marts.int_volatility(prices, 7).toPandas()
    assert_same_rows(volatility, ticks[list(volatility.columns)], 1e-6)
    anomalies = marts.fact_market_anomalies(prices, 7).toPandas()
    named = ticks.rename(columns={"rolling_price_volatility": "local_volatility_score"}).fillna({"local_volatility_score": 0.0})
    assert_same_rows(anomalies.drop(columns="anomaly_key"), named[[c for c in marts.ANOMALY_COLUMNS if c != "anomaly_key"]], 1e-6)


def test_sentiment_matches_plain_python(expected):
    _, posts, _ = expected
    rolled, minutes = models.rolling_scores(posts.toPandas())
    columns = ["asset_ticker", "fact_timestamp", "rolling_sentiment_score"]
    assert_same_rows(marts.int_sentiment_scores(posts, 5).select(*columns).toPandas(), pd.DataFrame(rolled, columns=columns))
    last = pd.DataFrame([(*key, score) for key, score in minutes.items()], columns=["asset_ticker", "sentiment_minute", "rolling_sentiment_score"])
    assert_same_rows(marts.minute_sentiment(posts, 5).toPandas(), last)


def test_serving_matches_plain_python(expected):
    prices, posts, ticks = expected
    panic = marts.panic_with_position(prices, posts, 6)
    latest = serving.latest_per_asset(panic).toPandas()
    timed = ticks[ticks.fact_timestamp.notna()].groupby("asset_ticker", dropna=False).fact_timestamp.max()
    assert len(latest) == ticks.asset_ticker.nunique(dropna=False)
    for row in latest.dropna(subset=["fact_timestamp", "asset_ticker"]).itertuples():
        assert row.fact_timestamp == timed[row.asset_ticker]
    feed = ticks[serving.PANIC_FEED_COLUMNS].sort_values(
        list(serving.PANIC_FEED_SORT), ascending=[False, True, True, True], na_position="last").head(200)
    assert_same_rows(serving.recent_panic(panic).toPandas(), feed)
    tail = serving.panic_tail(serving.recent_panic(panic)).toPandas()
    assert tail.groupby("asset_ticker").size().max() <= 10
    assert_same_rows(tail, feed.groupby("asset_ticker", dropna=False).head(10))
    outside = quality.panic_violations(panic.select(*marts.PANIC_COLUMNS)).toPandas()
    repeated = ticks.groupby(["asset_ticker", "fact_timestamp"], dropna=False).size()
    assert set(outside.failure_reason) <= {"duplicate_grain"} and len(outside) == (repeated > 1).sum()


def test_dimension_and_pulse(spark):
    prices = spark.createDataFrame(
        [(dt.datetime(2026, 4, 1), ticker, 1.0, 1.0) for ticker in ("SOLUSDT", "SOLUSDT", "ABCUSDC")],
        "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")
    dim = {r.asset_ticker: r for r in marts.dim_assets(prices).collect()}
    assert set(dim) == {"SOLUSDT", "ABCUSDC"}
    assert dim["SOLUSDT"].asset_fullname == "Solana / US Dollar Tether"
    assert all(row.asset_key == models.text_key(ticker) for ticker, row in dim.items())
    # Made-up posts for the test.
    posts = spark.createDataFrame(
        [(dt.datetime(2026, 4, 1), ticker, "made up", score, "test") for ticker, score in
         (("SOLUSDT", 0.9), ("SOLUSDT", 0.5), ("ABCUSDC", -0.6), ("XYZUSDT", 0.01))],
        "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, simulated_sentiment_score double, analytics_source string")
    pulse = {r.asset_ticker: (r.shown_score, r.label) for r in serving.sentiment_pulse(posts).collect()}
    assert pulse == {"SOLUSDT": (0.7, "Bullish"), "ABCUSDC": (-0.6, "Bearish"), "XYZUSDT": (0.01, "Neutral")}


def test_edge_fixture(spark):
    """One ticker: later post in the minute wins, no carry-forward, rolling across minutes."""
    def t(m, s, us=0):
        return dt.datetime(2026, 1, 1, 10, m, s, us)

    ticks = [(t(0, 10), "X", 100.0, 3.0), (t(0, 40), "X", 90.0, 2.0), (t(1, 10), "X", 90.0, 3.0),
             (t(2, 10), "X", 45.0, 3.0), (t(3, 10), "X", 45.0, None), (t(4, 10), "X", 50.0, 3.0)]
    posts = [(t(0, 5), "X", "abc", 0.2, "s"), (t(0, 50), "X", "abc", -1.0, "s"),
             (t(2, 0), "X", "abc", -1.0, "s"), (t(4, 59, 999999), "X", "abc", 0.2, "s"),
             (t(5, 0), "X", "abc", -0.9, "s")]
    stg_p = spark.createDataFrame(ticks, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")
    stg_s = spark.createDataFrame(posts, "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, simulated_sentiment_score double, analytics_source string")
    panic = sorted(marts.fact_market_panic_index(stg_p, stg_s).collect(), key=lambda r: r.fact_timestamp)
    anomalies = sorted(marts.fact_market_anomalies(stg_p).collect(), key=lambda r: r.fact_timestamp)
    assert [round(r.social_sentiment_score, 6) for r in panic] == [-0.4, -0.4, 0.0, -0.6, 0.0, -0.4]
    assert [round(r.market_panic_index, 6) for r in panic] == [0.16, 0.22, 0.0, 0.54, 0.0, 0.16]
    assert [round(r.local_volatility_score, 6) for r in anomalies] == [0.0, 5.0, 4.714045, 21.323403, 23.958297, 21.307276]
    assert [r.is_structural_anomaly for r in anomalies] == [False, False, True, True, False, True]


def test_index_cap_and_zero_prior(spark):
    ticks = [(dt.datetime(2026, 1, 1, 0, 0), "X", 0.0, 1.0), (dt.datetime(2026, 1, 1, 0, 1), "X", 5.0, 1.0),
             (dt.datetime(2026, 1, 1, 0, 2), "X", -10.0, 1.0), (dt.datetime(2026, 1, 1, 0, 3), "X", None, 1.0)]
    stg_p = spark.createDataFrame(ticks, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")
    stg_s = spark.createDataFrame([], "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, simulated_sentiment_score double, analytics_source string")
    idx = [r.market_panic_index for r in sorted(marts.fact_market_panic_index(stg_p, stg_s).collect(), key=lambda r: r.fact_timestamp)]
    assert idx == [0.0, 0.0, 1.0, 0.0]


def odd_series(spark):
    """Sparse and dense stretches, null times and tickers, ties and exact repeats."""
    rows = []
    base = dt.datetime(2026, 3, 2)
    for i in range(60):
        rows.append((base + dt.timedelta(seconds=7 * i), "HOT", 100.0 + (i % 7), float(i % 3)))
    for i in range(5):
        rows.append((base + dt.timedelta(hours=5 * i), "SPARSE", 10.0 + i, 1.0))
    rows += [(base + dt.timedelta(minutes=3), "HOT", 101.0, 1.0)] * 3
    rows += [(None, "HOT", 99.0, 1.0), (None, "HOT", None, None), (None, None, 5.0, 1.0)]
    rows += [(base + dt.timedelta(minutes=1), None, 7.0, 2.0), (base, "ONE", None, 1.0)]
    return spark.createDataFrame(rows, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")


@pytest.mark.parametrize("chunks", [2, 9, 70])
def test_cuts_do_not_change_results(spark, chunks):
    stg = odd_series(spark)
    assert_same_rows(marts.fact_market_anomalies(stg, chunks).toPandas(), marts.fact_market_anomalies(stg, 1).toPandas())


def test_result_independent_of_partitioning(spark, sf0001):
    stg_p = staging.stg_market_prices(tables.raw_market_prices(spark, sf0001))
    stg_s = staging.stg_sentiment(tables.raw_sentiment(spark, sf0001))
    a = marts.fact_market_panic_index(stg_p, stg_s).toPandas()
    b = marts.fact_market_panic_index(stg_p.repartition(7, F.rand(3)), stg_s.repartition(5, F.rand(4))).toPandas()
    assert_same_rows(a, b)
    assert a["market_panic_index"].between(0, 1).all()


def hot_copies(spark):
    """A series where one exact tick (and one exact post) is repeated thousands of times."""
    base = dt.datetime(2026, 3, 2, 12, 0)
    ticks = [(base + dt.timedelta(seconds=s), "BTCUSDT", 100.0 + s % 5, 1.0 + s % 3) for s in range(0, 600, 3)]
    ticks += [(base + dt.timedelta(seconds=301), "BTCUSDT", 101.0, 2.0)] * 3000
    ticks += [(base + dt.timedelta(seconds=s), "ETHUSDT", 10.0 + s % 7, 3.0) for s in range(0, 600, 5)]
    # Made-up post text for the test.
    posts = [(base + dt.timedelta(seconds=s), "BTCUSDT", "calm", ((s % 9) - 4) / 4, "feed") for s in range(0, 600, 4)]
    posts += [(base + dt.timedelta(seconds=302), "BTCUSDT", "dump", -0.9, "feed")] * 1500
    return (
        spark.createDataFrame(ticks, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double"),
        spark.createDataFrame(posts, "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, simulated_sentiment_score double, analytics_source string"),
    )


def largest_window(series):
    return series.groupBy("asset_ticker", rolling.CHUNK).count().agg(F.max("count")).first()[0]


def test_hot_copy_groups_are_split_and_exact(spark):
    stg_p, stg_s = hot_copies(spark)
    assert largest_window(marts.tick_series(stg_p, 16)) <= 2 * stg_p.count() / 16
    for build in (
        lambda chunks: marts.fact_market_panic_index(stg_p, stg_s, chunks),
        lambda chunks: marts.minute_sentiment(stg_s, chunks),
        lambda chunks: serving.latest_per_asset(marts.panic_with_position(stg_p, stg_s, chunks)),
    ):
        assert_same_rows(build(16).toPandas(), build(1).toPandas())


def test_outlier_date_and_burst_do_not_widen_chunks(spark):
    base = dt.datetime(2026, 3, 2)
    ticks = [(base + dt.timedelta(seconds=i if i < 2000 else 2000 + i / 1000), "BTCUSDT", 100.0 + i % 9, 1.0) for i in range(8000)]
    ticks.append((dt.datetime(1970, 1, 1), "BTCUSDT", 1.0, 1.0))
    stg = spark.createDataFrame(ticks, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")
    assert largest_window(marts.tick_series(stg, 16)) <= 2 * len(ticks) / 16
    assert_same_rows(marts.int_volatility(stg, 16).toPandas(), marts.int_volatility(stg, 1).toPandas())


def hot_times(spark):
    """Most ticks share one timestamp (distinct prices), and many ticks have no time at all."""
    base = dt.datetime(2026, 3, 2, 12, 0)
    ticks = [(base + dt.timedelta(seconds=s), "BTCUSDT", 100.0 + s % 5, 1.0) for s in range(0, 300, 3)]
    ticks += [(base + dt.timedelta(seconds=150), "BTCUSDT", 50.0 + (i % 997) / 7, float(i % 5)) for i in range(2500)]
    ticks += [(None, "BTCUSDT", 20.0 + (i % 613) / 3, 1.0) for i in range(1500)]
    ticks += [(None, "BTCUSDT", None, float(i % 2)) for i in range(40)]
    return spark.createDataFrame(ticks, "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double")


def test_hot_times_are_split_and_exact(spark):
    stg = hot_times(spark)
    assert largest_window(marts.tick_series(stg, 16)) <= 2 * stg.count() / 16
    assert_same_rows(marts.fact_market_anomalies(stg, 16).toPandas(), marts.fact_market_anomalies(stg, 1).toPandas())
