"""Forecasts of price falls against plain Python, and what the model may know."""

from datetime import datetime, timedelta

import pandas as pd
import pytest

from tickwatch import queries as q
from tickwatch.operators import forecast, staging
from tickwatch.sources import tables

from .conftest import data_dir
from .helpers import assert_same_rows, shuffled

WARNING = pd.Timedelta(minutes=5)
TICKS = "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double"
POSTS = "fact_timestamp timestamp_ntz, asset_ticker string, simulated_sentiment_score double"


def staged(spark, root):
    return staging.stg_market_prices(tables.raw_market_prices(spark, root)), staging.stg_sentiment(tables.raw_sentiment(spark, root))


def plain_falls(ticks: pd.DataFrame) -> pd.DataFrame:
    """Each usable reading with whether a later one within the warning lies below 98 % of it."""
    usable = ticks[ticks.fact_timestamp.notna() & ticks.asset_ticker.notna() & (ticks.asset_ticker != "") & (ticks.asset_price > 0)]
    rows = []
    for ticker, series in usable.groupby("asset_ticker"):
        series = sorted(zip(series.fact_timestamp, series.asset_price))
        for i, (time, price) in enumerate(series):
            later = []
            for at, other in series[i + 1:]:
                if at > time + WARNING:
                    break
                if at > time:
                    later.append(other)
            rows.append((time, ticker, price, min(later) < 0.98 * price if later else None))
    return pd.DataFrame(rows, columns=["fact_timestamp", "asset_ticker", "asset_price", "fell"]).astype({"fell": object})


def plain_split(times: pd.Series) -> pd.Timestamp:
    split = times.min().floor("min")
    while 10 * (times < split).sum() < 7 * len(times):
        split += pd.Timedelta(minutes=1)
    return split


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_forecast_rows(spark, sample):
    root = f"{data_dir()}/{sample}"
    expected = plain_falls(staged(spark, root)[0].toPandas())
    got = q.fall_forecast(spark, root).toPandas()
    assert got.fall_chance.between(0, 1).all()
    split = plain_split(expected.fact_timestamp)
    assert_same_rows(got.drop(columns="fall_chance"), expected[expected.fact_timestamp >= split])


def test_model_beats_the_share_of_falls(spark, sf001, workdir):
    prices, posts = staged(spark, sf001)
    forecasts = forecast.fall_forecast(prices, posts, workdir)
    report = spark.read.parquet(f"{workdir}/report").first()
    model = forecast.stored_model(spark, f"{workdir}/model")
    assert model.readings >= 10_000
    assert report["model_error"] <= 0.9 * report["share_error"]
    rows = forecasts.filter("fell is not null").toPandas()
    fell = rows.fell.astype(float)
    assert report["readings"] == len(rows)
    assert report["model_error"] == pytest.approx(((rows.fall_chance - fell) ** 2).mean())
    assert report["share_error"] == pytest.approx(((model.share - fell) ** 2).mean())


def test_chances_use_only_the_past(spark, sf0001, workdir):
    prices, posts = staged(spark, sf0001)
    forecast.fall_forecast(prices, posts, workdir)
    model = forecast.stored_model(spark, f"{workdir}/model")
    whole = forecast.judge(prices, posts, model).drop("fell").toPandas()
    for seconds in (200, 331):
        now = datetime(2026, 3, 2) + timedelta(seconds=seconds)
        past = forecast.judge(prices.filter(prices.fact_timestamp <= now), posts.filter(posts.fact_timestamp <= now), model)
        assert_same_rows(past.drop("fell").toPandas(), whole[whole.fact_timestamp <= now])


def test_ties_and_both_ends_of_the_warning(spark):
    # Made-up prices at seconds around the blocks of five minutes, before 1970 too.
    start = datetime(1970, 1, 1)
    ticks = [("a", s, p) for s, p in [(-301, 100.0), (-1, 97.0), (0, 100.0), (0, 90.0), (0, 90.0), (300, 98.0), (300, 97.9), (601, 50.0), (900, 60.0)]]
    ticks += [("A", 10, 100.0), ("A", 310, 97.0), ("b", 10, 100.0), ("b", 311, 97.0), ("", 5, 1.0), (None, 5, 1.0), ("a", 7, None), ("a", 8, -1.0),
              ("c", 0, 1e308), ("c", 1, 5e-324), ("c", 2, 1.7e308)]
    prices = spark.createDataFrame([(start + timedelta(seconds=s), ticker, p) for ticker, s, p in ticks] + [(None, "a", 1.0)], TICKS)
    posts = spark.createDataFrame([(start, "a", 0.5), (start, "a", None), (start, None, 1.0), (None, "a", 1.0), (start, "d", -9.0)], POSTS)
    got = forecast.judge(prices, posts, forecast.FallModel({"intercept": 0.0, "near_rise": 1.0, "far_mood": -1.0}, 0.5, 10)).toPandas()
    assert got.fall_chance.between(0, 1).all()
    assert_same_rows(got.drop(columns="fall_chance"), plain_falls(prices.toPandas()))


def test_without_readings_or_falls(spark, workdir):
    none, posts = spark.createDataFrame([], TICKS), spark.createDataFrame([], POSTS)
    assert forecast.fall_forecast(none, posts, f"{workdir}/empty").count() == 0
    # Made-up price that never moves.
    flat = spark.createDataFrame([(datetime(2026, 3, 2, 0, minute), "a", 1.0) for minute in range(40)], TICKS)
    chances = forecast.fall_forecast(flat, posts, f"{workdir}/flat").toPandas().fall_chance
    assert len(chances) == 12 and (chances < 0.1).all()


def test_signals_shuffle_each_reading_twice_at_most(spark, sf001):
    prices, posts = staged(spark, sf001)
    readings = forecast.price_readings(prices)
    moved = shuffled(forecast.with_signals(readings, posts), "shuffleRecordsWritten")
    # Two rows for each reading, and the sums of its blocks.
    assert moved < 5 * readings.count()
