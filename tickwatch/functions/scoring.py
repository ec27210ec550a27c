"""Scalar scores, flags, keys and labels of the marts and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwatch.functions.timecols import ntz_text

# Weights and thresholds of the panic index and the anomaly flag.
DROP_WEIGHT = 0.6
SENTIMENT_WEIGHT = 0.4
VOLATILITY_RATIO = 0.02
VOLUME_THRESHOLD = 2.0
PANIC_SELLING_ABOVE = 0.7
QUIET_ACCUMULATION_BELOW = 0.3
BULLISH_ABOVE = 0.2
BEARISH_BELOW = -0.2

# Display names of the known tickers; everything else is an unknown asset.
ASSET_NAMES = {
    "BTCUSDT": "Bitcoin / US Dollar Tether",
    "ETHUSDT": "Ethereum / US Dollar Tether",
    "SOLUSDT": "Solana / US Dollar Tether",
}
UNKNOWN_ASSET_NAME = "Unknown Crypto Asset"
ASSET_CLASS = "Cryptocurrency"


def price_drop_ratio(prior: Column, price: Column) -> Column:
    """Tick-over-tick fall as a share of the prior price, never negative.

    0 when the prior price is null or 0; a null result (null price) is 0.
    """
    ratio = F.greatest(F.lit(0.0), F.try_divide(prior - price, prior))
    return (
        F.when(prior.isNull() | (prior == 0), F.lit(0.0))
        .otherwise(F.coalesce(ratio, F.lit(0.0)))
    )


def negative_sentiment(score: Column) -> Column:
    """Magnitude of a negative score; 0 for null, zero or positive scores."""
    return F.when(score < 0, -score).otherwise(F.lit(0.0))


def panic_score(drop: Column, negative: Column) -> Column:
    """min(1, 0.6 * drop + 0.4 * negative)."""
    return F.least(F.lit(1.0), F.lit(DROP_WEIGHT) * drop + F.lit(SENTIMENT_WEIGHT) * negative)


def anomaly_flag(volatility: Column, rolling_mean: Column, volume: Column) -> Column:
    """Volatility above 2 % of the rolling mean and volume above 2; null gives false."""
    cond = (volatility > F.lit(VOLATILITY_RATIO) * rolling_mean) & (volume > F.lit(VOLUME_THRESHOLD))
    return F.coalesce(cond, F.lit(False))


def ticker_key(ticker: Column) -> Column:
    """Lower-case hex MD5 of the ticker's UTF-8 bytes; null for a null ticker."""
    return F.md5(ticker)


def tick_key(ticker: Column, ts: Column) -> Column:
    """MD5 of the ticker followed by the time text, no separator; null if either is null."""
    return F.md5(F.concat(ticker, ntz_text(ts)))


def asset_fullname(ticker: Column) -> Column:
    expr = None
    for symbol, name in ASSET_NAMES.items():
        expr = (F.when if expr is None else expr.when)(ticker == F.lit(symbol), F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN_ASSET_NAME))


def asset_class(ticker: Column) -> Column:
    return F.lit(ASSET_CLASS)


def panic_regime(index: Column) -> Column:
    """'panic selling' above 0.7, 'quiet accumulation' below 0.3, else null."""
    return (
        F.when(index > F.lit(PANIC_SELLING_ABOVE), F.lit("panic selling"))
        .when(index < F.lit(QUIET_ACCUMULATION_BELOW), F.lit("quiet accumulation"))
    )


def sentiment_label(mean_score: Column) -> Column:
    """'Bullish' above 0.2, 'Bearish' below -0.2, else 'Neutral' (null too)."""
    return (
        F.when(mean_score > F.lit(BULLISH_ABOVE), F.lit("Bullish"))
        .when(mean_score < F.lit(BEARISH_BELOW), F.lit("Bearish"))
        .otherwise(F.lit("Neutral"))
    )


def missing(col: Column) -> Column:
    """Null, or NaN for doubles: the contracts treat NaN as a missing value."""
    return col.isNull() | F.isnan(col)
