"""Dashboard queries and model checks against the marts in plain Python."""

import pandas as pd
import pytest

from tickwatch import queries as q
from tickwatch.schemas import ACCEPTED_TICKERS

from . import models
from .conftest import data_dir
from .helpers import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def feeds(spark, root):
    """Staged ticks and posts, and the scored ticks, each ticker's in series order."""
    prices, posts = q.stg_market_prices(spark, root).toPandas(), q.stg_sentiment(spark, root).toPandas()
    return prices, posts, models.scored_ticks(prices, posts)


def first(frame, rows, *order):
    """The newest rows; equal times by the other columns, missing values last."""
    return frame.sort_values(["fact_timestamp", *order], ascending=[False] + [True] * len(order), na_position="last").head(rows)


def volatility_feed(ticks):
    named = ticks.rename(columns={"asset_price": "spot_price", "traded_volume": "trading_volume", "rolling_price_volatility": "rolling_volatility"})
    named["rolling_volatility"] = named.rolling_volatility.fillna(0.0)
    return first(named, 200, "asset_ticker", "spot_price", "trading_volume", "rolling_volatility")


def latest(ticks):
    """Each ticker's last row: the latest time, then the last in its series."""
    timed = ticks.assign(place=range(len(ticks)), timed=ticks.fact_timestamp.notna())
    return timed.sort_values(["timed", "fact_timestamp", "place"]).groupby("asset_ticker", dropna=False).tail(1)


def test_scorecard(spark, root, feeds):
    ticks = feeds[2]
    counts = ticks.groupby("asset_ticker", dropna=False).agg(tick_count=("is_structural_anomaly", "size"), anomaly_count=("is_structural_anomaly", "sum")).reset_index()
    last = latest(ticks)[["asset_ticker", "market_panic_index", "rolling_price_volatility"]].fillna({"rolling_price_volatility": 0.0})
    expected = counts.merge(last, on="asset_ticker").rename(columns={"market_panic_index": "latest_panic_index", "rolling_price_volatility": "latest_volatility"})
    expected["asset_key"] = [models.text_key(None if pd.isna(t) else t) for t in expected.asset_ticker]
    card = q.asset_scorecard(spark, root).toPandas()
    names = dict(zip(card.asset_ticker, card.asset_fullname))
    assert names["BTCUSDT"] == "Bitcoin / US Dollar Tether" and len(set(names.values())) <= 4
    assert_same_rows(card.drop(columns="asset_fullname"), expected, 1e-6)


def test_regimes_and_range(spark, root, feeds):
    ticks = feeds[2]
    regime = ["panic selling" if x > 0.7 else "quiet accumulation" if x < 0.3 else None for x in ticks.market_panic_index]
    found = q.panic_regime(spark, root).toPandas()
    assert_same_rows(found[found.regime.isna()].drop(columns="regime"), ticks[[r is None for r in regime]][["fact_timestamp", "asset_ticker", "market_panic_index"]])
    assert found.regime.value_counts().to_dict() == pd.Series(regime).value_counts().to_dict()
    low, high = q.panic_index_range(spark, root).first()
    assert (low, high) == pytest.approx((ticks.market_panic_index.min(), ticks.market_panic_index.max()))


def test_match_rate(spark, root, feeds):
    _, posts, ticks = feeds
    _, minutes = models.rolling_scores(posts)
    keys = {(ticker, minute) for ticker, minute in minutes if ticker is not None and minute is not None}
    found = [(t, m) in keys for t, m in zip(ticks.asset_ticker, ticks.fact_timestamp.dt.floor("min"))]
    expected = ticks.assign(found=found).groupby("asset_ticker", dropna=False).found.agg(ticks="size", matched_ticks="sum").reset_index()
    expected["match_share"] = expected.matched_ticks / expected.ticks
    assert expected.matched_ticks.sum() > 0
    assert_same_rows(q.sentiment_match_rate(spark, root).toPandas(), expected)


def test_volatility_feed_views(spark, root, feeds):
    feed = volatility_feed(feeds[2])
    newest = feed.groupby("asset_ticker", dropna=False).head(1)[["asset_ticker", "spot_price", "rolling_volatility"]]
    assert_same_rows(q.latest_volatility(spark, root).toPandas(), newest, 1e-6)
    flagged = feed[feed.is_structural_anomaly][["asset_ticker", "fact_timestamp", "spot_price", "rolling_volatility", "trading_volume"]]
    ranked = q.ranked_anomalies(spark, root).toPandas()
    assert_same_rows(ranked, flagged, 1e-6)
    in_order = ranked.sort_values(["asset_ticker", "rolling_volatility"], ascending=[True, False], kind="stable", na_position="last")
    assert in_order.index.tolist() == ranked.index.tolist()


def test_post_feed_and_series(spark, root, feeds):
    _, posts, ticks = feeds
    order = ("asset_ticker", "simulated_sentiment_score", "raw_text", "analytics_source")
    newest = first(posts, 100, *order)
    assert_same_rows(q.recent_sentiment(spark, root).toPandas(), newest)
    columns = ["fact_timestamp", "asset_ticker", "asset_price", "market_panic_index"]
    panic = first(ticks[columns], 200, *columns[1:])
    for feed, rows in (("panic", panic), ("sentiment", newest)):
        series = q.asset_series(spark, root, "BTCUSDT", feed).toPandas()
        assert_same_rows(series, rows[rows.asset_ticker == "BTCUSDT"])
        assert series.fact_timestamp.is_monotonic_increasing


def test_model_checks(spark, root, feeds):
    prices, posts, ticks = feeds
    tickers = prices.asset_ticker.drop_duplicates()
    dim = pd.DataFrame({"asset_ticker": tickers, "asset_key": tickers})
    keyed = ticks.assign(anomaly_key=[None if pd.isna(t) or pd.isna(at) else f"{t}{at}" for t, at in zip(ticks.asset_ticker, ticks.fact_timestamp)])
    relations = {"stg_market_prices": prices, "stg_sentiment": posts, "dim_assets": dim, "fact_market_panic_index": ticks, "fact_market_anomalies": keyed}
    count = {
        "not_null": lambda column: column.isna().sum(),
        "accepted_values": lambda column: (column.notna() & ~column.isin(ACCEPTED_TICKERS)).sum(),
        "unique": lambda column: (column.value_counts() > 1).sum(),
    }
    rows = q.model_tests(spark, root).collect()
    assert len(rows) == 23
    for row in rows:
        assert row.failing_rows == count[row.test](relations[row.relation][row.column_name]), row


def test_lake_location_holds_the_same_rows(spark, root, workdir):
    from tickwatch.sources import tables

    local = q.source_select(spark, root)
    local.write.parquet(f"{workdir}/prices.parquet")
    assert_same_rows(tables.source_select(spark, root, "prices", False, workdir).toPandas(), local.toPandas())
    assert local.count() == tables.raw_market_prices(spark, root).count()
