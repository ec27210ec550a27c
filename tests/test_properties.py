"""Property tests: chunked windows equal the plain form on random series."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickwatch.operators import marts

from .helpers import assert_same_rows

BASE = dt.datetime(2026, 3, 2)
TICK_SCHEMA = "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double"
POST_SCHEMA = (
    "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, "
    "simulated_sentiment_score double, analytics_source string"
)

times = st.one_of(st.none(), st.integers(0, 900).map(lambda s: BASE + dt.timedelta(seconds=s * 7)))
tickers = st.sampled_from(["BTCUSDT", "ETHUSDT", "x", None])
prices = st.one_of(st.none(), st.sampled_from([0.0, -5.0, 1.0, 2.5, 100.0, 99.5]))
scores = st.one_of(st.none(), st.sampled_from([-1.5, -1.0, -0.2, 0.0, 0.3, 1.0]))
tick_rows = st.lists(st.tuples(times, tickers, prices, prices), min_size=1, max_size=60)
post_rows = st.lists(st.tuples(times, tickers, st.sampled_from(["a", "bb", "ccc"]), scores, st.just("s")), max_size=40)
chunk_counts = st.integers(2, 12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticks=tick_rows, posts=post_rows, chunks=chunk_counts)
def test_chunked_marts_equal_plain(spark, ticks, posts, chunks):
    # Duplicate a few rows so exact repeats are always present.
    ticks = ticks + ticks[: len(ticks) // 4]
    stg_p = spark.createDataFrame(ticks, TICK_SCHEMA)
    stg_s = spark.createDataFrame(posts, POST_SCHEMA)
    plain, chunked = 1, chunks
    assert_same_rows(
        marts.fact_market_panic_index(stg_p, stg_s, chunked).toPandas(),
        marts.fact_market_panic_index(stg_p, stg_s, plain).toPandas(),
    )
    assert_same_rows(
        marts.int_volatility(stg_p, chunked).toPandas(), marts.int_volatility(stg_p, plain).toPandas()
    )
    assert_same_rows(
        marts.minute_sentiment(stg_s, chunked).toPandas(), marts.minute_sentiment(stg_s, plain).toPandas()
    )
    index = marts.fact_market_panic_index(stg_p, stg_s, chunked).toPandas()["market_panic_index"]
    assert index.between(0, 1).all() and index.notna().all()
