"""Queries against DuckDB SQL that states what they return, over the sf0.01 tables."""

import pytest

from tickwatch import queries as q
from tickwatch.operators import feedops, quality, serving, staging

from .conftest import data_dir
from .helpers import assert_same_rows, duck

CASES = {
    "stg_market_prices": (q.stg_market_prices, staging.STG_MARKET_PRICES_SQL),
    "stg_sentiment": (q.stg_sentiment, staging.STG_SENTIMENT_SQL),
    "raw_price_contract": (q.raw_price_contract, quality.RAW_PRICE_CONTRACT_SQL),
    "raw_sentiment_contract": (q.raw_sentiment_contract, quality.RAW_SENTIMENT_CONTRACT_SQL),
    "staging_price_contract": (q.staging_price_contract, quality.STAGING_PRICE_CONTRACT_SQL),
    "staging_sentiment_contract": (q.staging_sentiment_contract, quality.STAGING_SENTIMENT_CONTRACT_SQL),
    "gated_refresh": (q.gated_refresh, quality.GATED_REFRESH_SQL),
    "quarantine_report": (q.quarantine_report, quality.QUARANTINE_REPORT_SQL),
    "unknown_tickers": (q.unknown_tickers, quality.UNKNOWN_TICKERS_SQL),
    "duplicate_ticks": (q.duplicate_ticks, quality.DUPLICATE_TICKS_SQL),
    "quarantined_rows": (q.quarantined_rows, quality.QUARANTINED_ROWS_SQL),
    "distinct_assets": (q.distinct_assets, serving.DISTINCT_ASSETS_SQL),
    "consumer_lag": (q.consumer_lag, feedops.CONSUMER_LAG_SQL),
    "ingest_resume": (q.ingest_resume, feedops.INGEST_RESUME_SQL),
    "replay_duplicates": (q.replay_duplicates, feedops.REPLAY_DUPLICATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, folder):
    root = f"{data_dir()}/{folder}"
    fn, sql = CASES[name]
    actual = fn(spark, root).toPandas()
    expected = duck(root).sql(sql).df()
    assert_same_rows(actual, expected)
