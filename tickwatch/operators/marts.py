"""Intermediate relations and the three marts.

* ``int_volatility``: each tick with the mean and population standard deviation
  of its ticker's last five price levels (rows, not minutes).
* ``int_sentiment_scores``: each post with the mean score of its ticker's last
  five posts.
* ``minute_sentiment``: per ticker and minute, the rolling score carried by the
  minute's last post ("roll first, then pick"; not a per-minute mean).
* ``dim_assets``: one row per ticker seen in prices, with hashed key and name.
* ``fact_market_panic_index``: per tick, min(1, 0.6 * drop + 0.4 * negative
  sentiment of the same minute).
* ``fact_market_anomalies``: every tick with a hashed key, its five-tick
  volatility and a structural-anomaly flag.

Series order is fixed and total up to exact repeats: ticks by time, price,
volume; posts by time, score, text, source; all ascending with nulls last.
All windows run through :func:`tickwatch.operators.rolling.rolling_apply`,
so a hot ticker is split into chunks of rows instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions import scoring
from tickwatch.functions.timecols import minute_floor
from tickwatch.operators import rolling

TICK_ORDER = ("fact_timestamp", "asset_price", "traded_volume")
POST_ORDER = ("fact_timestamp", "simulated_sentiment_score", "raw_text", "analytics_source")
FRAME_ROWS = 5

STG_PRICE_COLUMNS = ["fact_timestamp", "asset_ticker", "asset_price", "traded_volume"]
STG_POST_COLUMNS = [
    "fact_timestamp", "asset_ticker", "raw_text", "simulated_sentiment_score", "analytics_source",
]
PANIC_COLUMNS = [
    "fact_timestamp", "asset_ticker", "asset_price", "market_panic_index", "social_sentiment_score",
]
ANOMALY_COLUMNS = [
    "anomaly_key", "fact_timestamp", "asset_ticker", "asset_price", "traded_volume",
    "local_volatility_score", "is_structural_anomaly",
]


def _frame(w):
    return w.rowsBetween(-(FRAME_ROWS - 1), 0)


def tick_series(
    stg_prices: DataFrame, chunks: int | None = None, rolling_stats: bool = True,
    series: str = "asset_ticker", keep: Sequence[str] = (),
) -> DataFrame:
    """Staged ticks with the prior price and, unless ``rolling_stats`` is off, the
    rolling mean and population deviation of the last five prices.

    One window pass computes all of them (they share partitioning and order).
    Keeps the series position columns for exact "latest row" picks, and the
    columns ``keep``. Rows that share a value of ``series`` form one series.
    """

    def compute(w):
        cols = {"prior_price": F.lag("asset_price").over(w)}
        if rolling_stats:
            cols["rolling_avg_price"] = F.avg("asset_price").over(_frame(w))
            cols["rolling_price_volatility"] = F.stddev_pop("asset_price").over(_frame(w))
        return cols

    return rolling.rolling_apply(
        stg_prices.select(*STG_PRICE_COLUMNS, *keep), series, TICK_ORDER, compute,
        chunks,
    )


def post_series(
    stg_posts: DataFrame, chunks: int | None = None, series: str = "asset_ticker", keep: Sequence[str] = ()
) -> DataFrame:
    """Staged posts with the rolling score and a flag on the last post of its
    minute within its chunk; ``series`` and ``keep`` as in :func:`tick_series`."""

    def compute(w):
        minute = minute_floor(F.col("fact_timestamp"))
        next_minute = F.lead(minute).over(w)
        is_final = F.lead(F.lit(True)).over(w).isNull()
        return {
            "rolling_sentiment_score": F.avg("simulated_sentiment_score").over(_frame(w)),
            "sentiment_minute": minute,
            "_minute_candidate": is_final | ~next_minute.eqNullSafe(minute),
        }

    return rolling.rolling_apply(
        stg_posts.select(*STG_POST_COLUMNS, *keep), series, POST_ORDER, compute,
        chunks,
    )


def int_volatility(stg_prices: DataFrame, chunks: int | None = None) -> DataFrame:
    return tick_series(stg_prices, chunks).select(
        *STG_PRICE_COLUMNS, "rolling_avg_price", "rolling_price_volatility"
    )


def int_sentiment_scores(stg_posts: DataFrame, chunks: int | None = None) -> DataFrame:
    return post_series(stg_posts, chunks).select(*STG_POST_COLUMNS, "rolling_sentiment_score")


def minute_sentiment(stg_posts: DataFrame, chunks: int | None = None) -> DataFrame:
    """The rolling score of the last post of every (ticker, minute)."""
    return last_of_minute(post_series(stg_posts, chunks))


def last_of_minute(posts: DataFrame) -> DataFrame:
    """Minute sentiment from :func:`post_series` output.

    Each chunk proposes the last post it holds of a minute; a partially
    aggregated ``max_by`` over those few keeps the latest.
    """
    candidates = posts.filter(F.col("_minute_candidate"))
    return candidates.groupBy("asset_ticker", "sentiment_minute").agg(
        F.max_by("rolling_sentiment_score", F.struct(rolling.CHUNK, rolling.POS)).alias("rolling_sentiment_score")
    )


def dim_assets(stg_prices: DataFrame) -> DataFrame:
    """One row per distinct ticker (null included); distinct is partially aggregated."""
    ticker = F.col("asset_ticker")
    return stg_prices.select(ticker).distinct().select(
        scoring.ticker_key(ticker).alias("asset_key"),
        ticker,
        scoring.asset_fullname(ticker).alias("asset_fullname"),
        scoring.asset_class(ticker).alias("asset_class"),
    )


def attach_minute_sentiment(ticks: DataFrame, minutes: DataFrame) -> DataFrame:
    """Ticks with the rolling score of their (ticker, minute), as ``_m_score`` and ``_m_found``.

    Null tickers and times match nothing. AQE splits a minute with very many ticks.
    """
    m = minutes.select(
        F.col("asset_ticker").alias("_m_ticker"),
        F.col("sentiment_minute").alias("_m_minute"),
        F.col("rolling_sentiment_score").alias("_m_score"),
    )
    same = (F.col("asset_ticker") == F.col("_m_ticker")) & (minute_floor(F.col("fact_timestamp")) == F.col("_m_minute"))
    return ticks.join(m, same, "left").withColumn("_m_found", F.col("_m_ticker").isNotNull()).drop("_m_ticker", "_m_minute")


def panic_rows(ticks: DataFrame, minutes: DataFrame) -> DataFrame:
    """Score ticks against minute sentiment; keeps series positions."""
    joined = attach_minute_sentiment(ticks, minutes)
    score = F.coalesce(F.col("_m_score"), F.lit(0.0))
    drop = scoring.price_drop_ratio(F.col("prior_price"), F.col("asset_price"))
    return joined.select(
        "fact_timestamp",
        "asset_ticker",
        "asset_price",
        "traded_volume",
        scoring.panic_score(drop, scoring.negative_sentiment(score)).alias("market_panic_index"),
        score.alias("social_sentiment_score"),
        rolling.CHUNK,
        rolling.POS,
        rolling.LATEST_CANDIDATE,
    )


def panic_with_position(
    stg_prices: DataFrame, stg_posts: DataFrame, chunks: int | None = None
) -> DataFrame:
    ticks = tick_series(stg_prices, chunks, rolling_stats=False)
    minutes = minute_sentiment(stg_posts, chunks)
    return panic_rows(ticks, minutes)


def fact_market_panic_index(
    stg_prices: DataFrame, stg_posts: DataFrame, chunks: int | None = None
) -> DataFrame:
    return panic_with_position(stg_prices, stg_posts, chunks).select(*PANIC_COLUMNS)


def anomalies_from_series(ticks: DataFrame) -> DataFrame:
    """Anomaly rows from :func:`tick_series` output; keeps series position columns."""
    return ticks.select(
        scoring.tick_key(F.col("asset_ticker"), F.col("fact_timestamp")).alias("anomaly_key"),
        "fact_timestamp",
        "asset_ticker",
        "asset_price",
        "traded_volume",
        F.coalesce(F.col("rolling_price_volatility"), F.lit(0.0)).alias("local_volatility_score"),
        scoring.anomaly_flag(
            F.col("rolling_price_volatility"), F.col("rolling_avg_price"), F.col("traded_volume")
        ).alias("is_structural_anomaly"),
        rolling.CHUNK,
        rolling.POS,
        rolling.LATEST_CANDIDATE,
    )


def fact_market_anomalies(stg_prices: DataFrame, chunks: int | None = None) -> DataFrame:
    return anomalies_from_series(tick_series(stg_prices, chunks)).select(*ANOMALY_COLUMNS)


def strip_position(df: DataFrame) -> DataFrame:
    return df.drop(rolling.CHUNK, rolling.POS, rolling.LATEST_CANDIDATE)
