"""Bars, incidents, contagion and forward returns against plain Python; feeds against whole marts."""

from bisect import bisect_left
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tickwatch import queries as q
from tickwatch.operators import history, marts, serving, staging
from tickwatch.sources import tables

from . import models
from .conftest import data_dir
from .helpers import assert_same_rows, shuffled


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scored(request, spark):
    root = f"{data_dir()}/{request.param}"
    prices = staging.stg_market_prices(tables.raw_market_prices(spark, root))
    posts = staging.stg_sentiment(tables.raw_sentiment(spark, root))
    ticks = models.scored_ticks(prices.toPandas(), posts.toPandas())
    return root, prices, posts, ticks, ticks[ticks.fact_timestamp.notna() & ticks.asset_ticker.notna() & (ticks.asset_ticker != "")]


def test_bars(spark, scored):
    root, _, _, _, named = scored
    ticks = named[named.asset_price > 0].groupby(
        ["asset_ticker", "fact_timestamp", "asset_price", "traded_volume"], dropna=False).market_panic_index.max().reset_index()
    rows = []
    for minutes in (1, 60, 1440):
        for (ticker, start), bar in ticks.groupby(["asset_ticker", ticks.fact_timestamp.dt.floor(f"{minutes}min")]):
            bar = bar.sort_values(["fact_timestamp", "asset_price"])
            prices, volume = bar.asset_price, bar.traded_volume
            rows.append((ticker, minutes, start, prices.iloc[0], prices.max(), prices.min(), prices.iloc[-1],
                         volume[volume >= 0].sum(), len(bar), bar.market_panic_index.max()))
    got = q.market_bars(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=[
        "asset_ticker", "bar_minutes", "bar_start", "open_price", "high_price", "low_price", "close_price", "volume", "ticks", "peak_panic"]))


def test_incidents(spark, scored):
    root, _, _, _, named = scored
    rows = []
    for ticker, flagged in named[named.is_structural_anomaly].sort_values("fact_timestamp").groupby("asset_ticker"):
        run = (flagged.fact_timestamp.diff() > pd.Timedelta(minutes=5)).cumsum()
        for _, ticks in flagged.groupby(run):
            rows.append((ticker, ticks.fact_timestamp.min(), ticks.fact_timestamp.max(), len(ticks),
                         ticks.rolling_price_volatility.max(), ticks.asset_price.min(), ticks.asset_price.max()))
    got = q.anomaly_incidents(spark, root).toPandas()
    assert len(rows) > 0
    assert_same_rows(got, pd.DataFrame(rows, columns=[
        "asset_ticker", "started_at", "ended_at", "flagged_ticks", "peak_volatility", "low_price", "high_price"]), 1e-6)


def plain_contagion(incidents, minutes):
    """Every pair of incidents, one after the other."""
    counts, cases = Counter(ticker for ticker, _ in incidents), set()
    for leader, led_at in incidents:
        cases |= {(leader, led_at, follower) for follower, at in incidents
                  if follower != leader and pd.Timedelta(0) < at - led_at <= pd.Timedelta(minutes=minutes)}
    followed, usual = Counter((leader, follower) for leader, _, follower in cases), Counter(follower for _, _, follower in cases)
    rows = []
    for (leader, follower), n in followed.items():
        share, common = n / counts[leader], usual[follower] / (len(incidents) - counts[follower])
        rows.append((leader, follower, counts[leader], n, share, common, share / common))
    return pd.DataFrame(rows, columns=["leader", "follower", "leader_incidents", "followed", "follow_share", "usual_share", "lift"])


def test_contagion(spark, scored):
    root = scored[0]
    incidents = q.anomaly_incidents(spark, root).toPandas()
    expected = plain_contagion(list(zip(incidents.asset_ticker, incidents.started_at)), 5)
    assert_same_rows(q.anomaly_contagion(spark, root).toPandas(), expected)


def test_contagion_counts_an_incident_once(spark):
    # Made-up starts, in minutes: ties, both ends of the wait, and followers that come twice within it.
    starts = [("a", 0), ("a", 30), ("b", 0), ("b", 10), ("b", 16), ("c", 10), ("c", 20), ("c", 40), ("a", -7), ("B", -1), ("d", 500)]
    incidents = [(ticker, datetime(1970, 1, 1) + timedelta(minutes=at)) for ticker, at in starts]
    given = spark.createDataFrame(incidents, "asset_ticker string, started_at timestamp_ntz")
    for minutes in (5, 10, 20):
        expected = plain_contagion(incidents, minutes)
        assert len(expected) > 1
        assert_same_rows(history.anomaly_contagion(given, minutes).toPandas(), expected)
    assert history.anomaly_contagion(given.limit(0)).count() == 0


def test_forward_returns(spark, scored):
    root, _, _, _, named = scored
    rows = []
    for ticker, readings in named[named.asset_price > 0].sort_values(["fact_timestamp", "asset_price"]).groupby("asset_ticker"):
        times, prices, panic = (list(readings[c]) for c in ("fact_timestamp", "asset_price", "market_panic_index"))
        for minutes in (5, 60, 1440):
            exits = [bisect_left(times, time + pd.Timedelta(minutes=minutes)) for time in times]
            returns = [(prices[e] / price - 1, weight) for e, price, weight in zip(exits, prices, panic) if e < len(times)]
            total = sum(weight for _, weight in returns)
            if returns:
                rows.append((ticker, minutes, len(returns), sum(r for r, _ in returns) / len(returns),
                             sum(r * weight for r, weight in returns) / total if total else None))
    got = q.panic_forward_returns(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=[
        "asset_ticker", "horizon_minutes", "readings", "mean_return", "panic_weighted_return"]), 1e-8)


def test_forward_returns_shuffle_little(spark, sf001):
    prices = tables.raw_market_prices(spark, sf001).count()
    assert shuffled(q.panic_forward_returns(spark, sf001)) < 150 * prices


def test_feeds_need_only_recent_rows(spark, scored):
    root, prices, posts, _, _ = scored
    panic = marts.panic_with_position(prices, posts)
    assert_same_rows(q.recent_panic(spark, root).toPandas(), serving.recent_panic(panic).toPandas())
    assert_same_rows(q.recent_volatility(spark, root).toPandas(), serving.recent_volatility(marts.fact_market_anomalies(prices)).toPandas())
    assert_same_rows(q.latest_per_asset(spark, root).toPandas(), serving.latest_per_asset(panic).toPandas())
