"""Staging views: typed, renamed landing columns with nothing filtered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_market_prices(raw: DataFrame) -> DataFrame:
    """One row per landed tick: values unchanged, repeats and bad values kept."""
    return raw.select(
        F.col("timestamp").cast("timestamp_ntz").alias("fact_timestamp"),
        F.col("ticker").cast("string").alias("asset_ticker"),
        F.col("price").cast("double").alias("asset_price"),
        F.col("volume").cast("double").alias("traded_volume"),
    )


def stg_sentiment(raw: DataFrame) -> DataFrame:
    """One row per landed post: text keeps case, white space and Unicode."""
    return raw.select(
        F.col("timestamp").cast("timestamp_ntz").alias("fact_timestamp"),
        F.col("asset_tag").cast("string").alias("asset_ticker"),
        F.col("text_payload").cast("string").alias("raw_text"),
        F.col("sentiment_score").cast("double").alias("simulated_sentiment_score"),
        F.col("source").cast("string").alias("analytics_source"),
    )


# Oracle SQL (DuckDB) over the landing tables, used by the tests.
STG_MARKET_PRICES_SQL = """
select cast("timestamp" as timestamp) as fact_timestamp, ticker as asset_ticker,
       cast(price as double) as asset_price, cast(volume as double) as traded_volume
from raw_market_prices
"""

STG_SENTIMENT_SQL = """
select cast("timestamp" as timestamp) as fact_timestamp, asset_tag as asset_ticker,
       text_payload as raw_text, cast(sentiment_score as double) as simulated_sentiment_score,
       source as analytics_source
from raw_sentiment
"""
