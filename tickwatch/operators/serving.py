"""Serving queries behind the dashboards: feeds, scorecards, labels and summaries.

The feeds (``recent_panic``, ``recent_sentiment``, ``recent_volatility``) take
the newest rows across all tickers under a total order, so Spark plans them as
a distributed top-k (``TakeOrderedAndProject``): each task keeps its own top
rows and only those reach the final merge. Per-ticker views of a feed apply
the feed's limit first, so a quiet ticker can be missing from them.

Per-ticker "latest" picks use ``max_by`` in a grouped aggregate, which Spark
partially aggregates before the shuffle, so a hot ticker costs one row per
task rather than one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions import scoring
from tickwatch.operators import rolling
from tickwatch.functions.timecols import minute_floor
from tickwatch.operators.marts import FRAME_ROWS, PANIC_COLUMNS, POST_ORDER, TICK_ORDER, attach_minute_sentiment

PANIC_FEED_ROWS = 200
SENTIMENT_FEED_ROWS = 100
VOLATILITY_FEED_ROWS = 200
TAIL_ROWS = 10

PANIC_FEED_COLUMNS = ["fact_timestamp", "asset_ticker", "asset_price", "market_panic_index"]
SENTIMENT_FEED_COLUMNS = [
    "fact_timestamp", "asset_ticker", "raw_text", "simulated_sentiment_score", "analytics_source",
]
VOLATILITY_FEED_COLUMNS = [
    "fact_timestamp", "asset_ticker", "spot_price", "trading_volume", "rolling_volatility",
    "is_structural_anomaly",
]

# Feed orders: newest first, then the remaining columns ascending; nulls last.
PANIC_FEED_SORT = ("fact_timestamp", "asset_ticker", "asset_price", "market_panic_index")
SENTIMENT_FEED_SORT = (
    "fact_timestamp", "asset_ticker", "simulated_sentiment_score", "raw_text", "analytics_source",
)
# Exact repeats share the four sort columns but not their volatility, which
# is added as the last tie-breaker so that the first row of a ticker is defined.
VOLATILITY_FEED_SORT = (
    "fact_timestamp", "asset_ticker", "spot_price", "trading_volume", "rolling_volatility",
)


def newest_first(sort: tuple[str, ...]) -> list[Column]:
    """Time descending, then the other columns ascending, nulls last throughout."""
    return [F.col(sort[0]).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in sort[1:]]


def oldest_first(sort: tuple[str, ...]) -> list[Column]:
    """The exact reverse of :func:`newest_first`."""
    return [F.col(sort[0]).asc_nulls_first()] + [F.col(c).desc_nulls_first() for c in sort[1:]]


def _for_ticker(df: DataFrame, ticker: str | None) -> DataFrame:
    return df if ticker is None else df.filter(F.col("asset_ticker") == F.lit(ticker))


def series_latest_key() -> Column:
    """Ordering key of "latest row": latest time (null oldest), then last in series."""
    return F.struct(
        F.col("fact_timestamp").isNotNull(),
        F.col("fact_timestamp"),
        F.col(rolling.CHUNK),
        F.col(rolling.POS),
    )


def feed_inputs(stg_prices: DataFrame, stg_posts: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """The ticks and posts that decide the newest ``rows`` rows of a mart.

    These are the rows since the oldest time such a feed shows, with their context. A feed
    that reaches ticks without a time shows all the others too, and needs every row. What is left is
    a few rows per ticker, so that its series need no cuts.
    """
    newest = stg_prices.select("fact_timestamp").orderBy(F.col("fact_timestamp").desc_nulls_last()).limit(rows)
    oldest = newest.agg(F.min("fact_timestamp").cast("string").alias("time"), F.count("fact_timestamp").alias("timed")).first()
    if oldest["timed"] < rows:
        return stg_prices, stg_posts
    since = F.lit(oldest["time"]).cast("timestamp_ntz")
    return (
        rolling.recent_rows(stg_prices, "asset_ticker", TICK_ORDER, since),
        rolling.recent_rows(stg_posts, "asset_ticker", POST_ORDER, minute_floor(since)),
    )


def latest_inputs(stg_prices: DataFrame, stg_posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ticks and posts that decide each ticker's newest panic row.

    These are its newest tick and the one before, and the last five posts up to the end of that minute.
    """
    newest_last = Window.partitionBy("asset_ticker").orderBy(F.col("fact_timestamp").isNull(), *rolling.descending(TICK_ORDER))
    ticks = stg_prices.withColumn("_rn", F.row_number().over(newest_last)).filter(F.col("_rn") <= 2).drop("_rn")
    minutes = ticks.groupBy("asset_ticker").agg(minute_floor(F.max("fact_timestamp")).alias("_minute"))
    until = stg_posts.join(minutes, "asset_ticker").filter(minute_floor(F.col("fact_timestamp")) <= F.col("_minute"))
    last_posts = Window.partitionBy("asset_ticker").orderBy(*rolling.descending(POST_ORDER))
    posts = until.withColumn("_rn", F.row_number().over(last_posts)).filter(F.col("_rn") <= FRAME_ROWS)
    return ticks, posts.select(*stg_posts.columns)


def latest_per_asset(panic_with_pos: DataFrame) -> DataFrame:
    """Newest panic row of each ticker, sorted by ticker, with ``rn`` (always 1).

    Only the rows the series window flagged as candidates (about two per
    chunk) enter the per-ticker pick, so the aggregate is tiny.
    """
    candidates = panic_with_pos.filter(F.col(rolling.LATEST_CANDIDATE))
    latest = candidates.groupBy("asset_ticker").agg(
        F.max_by(F.struct(*PANIC_COLUMNS), series_latest_key()).alias("r")
    )
    return latest.select(
        *[F.col(f"r.{c}").alias(c) for c in PANIC_COLUMNS], F.lit(1).cast("long").alias("rn")
    ).orderBy(F.col("asset_ticker").asc_nulls_last())


def recent_panic(panic: DataFrame, rows: int = PANIC_FEED_ROWS) -> DataFrame:
    return panic.select(*PANIC_FEED_COLUMNS).orderBy(*newest_first(PANIC_FEED_SORT)).limit(rows)


def recent_sentiment(stg_posts: DataFrame, rows: int = SENTIMENT_FEED_ROWS) -> DataFrame:
    return stg_posts.select(*SENTIMENT_FEED_COLUMNS).orderBy(*newest_first(SENTIMENT_FEED_SORT)).limit(rows)


def recent_volatility(anomalies: DataFrame, rows: int = VOLATILITY_FEED_ROWS) -> DataFrame:
    return anomalies.select(
        "fact_timestamp",
        "asset_ticker",
        F.col("asset_price").alias("spot_price"),
        F.col("traded_volume").alias("trading_volume"),
        F.col("local_volatility_score").alias("rolling_volatility"),
        "is_structural_anomaly",
    ).orderBy(*newest_first(VOLATILITY_FEED_SORT)).limit(rows)


def panic_tail(feed: DataFrame, ticker: str | None = None, rows: int = TAIL_ROWS) -> DataFrame:
    """Per ticker of the panic feed, its ``rows`` newest rows, returned oldest first."""
    w = Window.partitionBy("asset_ticker").orderBy(*newest_first(PANIC_FEED_SORT))
    tail = _for_ticker(feed, ticker).withColumn("_rn", F.row_number().over(w))
    return tail.filter(F.col("_rn") <= rows).drop("_rn").orderBy(
        F.col("asset_ticker").asc_nulls_last(), *oldest_first(PANIC_FEED_SORT)
    )


def latest_volatility(feed: DataFrame, ticker: str | None = None) -> DataFrame:
    """Per ticker of the volatility feed, spot price and volatility of its newest row."""
    w = Window.partitionBy("asset_ticker").orderBy(*newest_first(VOLATILITY_FEED_SORT))
    first = _for_ticker(feed, ticker).withColumn("_rn", F.row_number().over(w))
    return first.filter(F.col("_rn") == 1).select("asset_ticker", "spot_price", "rolling_volatility")


def ranked_anomalies(feed: DataFrame, ticker: str | None = None) -> DataFrame:
    """Flagged rows of the volatility feed, most volatile first within each ticker."""
    return _for_ticker(feed, ticker).filter(F.col("is_structural_anomaly")).select(
        "asset_ticker", "fact_timestamp", "spot_price", "rolling_volatility", "trading_volume"
    ).orderBy(
        F.col("asset_ticker").asc_nulls_last(),
        F.col("rolling_volatility").desc_nulls_last(),
        F.col("fact_timestamp").asc_nulls_last(),
    )


def sentiment_pulse(feed: DataFrame, ticker: str | None = None) -> DataFrame:
    """Mean raw score per ticker of the sentiment feed, its label and 2-decimal display."""
    mean = F.avg("simulated_sentiment_score")
    grouped = _for_ticker(feed, ticker).filter(F.col("asset_ticker").isNotNull()).groupBy(
        "asset_ticker"
    ).agg(mean.alias("mean_score"))
    return grouped.select(
        "asset_ticker",
        "mean_score",
        scoring.sentiment_label(F.col("mean_score")).alias("label"),
        F.bround(F.col("mean_score"), 2).alias("shown_score"),
    )


def asset_series(feed: DataFrame, ticker: str = "BTCUSDT") -> DataFrame:
    """One ticker's rows of a feed, oldest first (the feed's limit applies first)."""
    return feed.filter(F.col("asset_ticker") == F.lit(ticker)).orderBy(
        F.col("fact_timestamp").asc_nulls_first()
    )


def panic_index_range(panic: DataFrame) -> DataFrame:
    return panic.agg(
        F.min("market_panic_index").alias("min_index"),
        F.max("market_panic_index").alias("max_index"),
    )


def panic_regime(panic: DataFrame) -> DataFrame:
    return panic.select(
        "fact_timestamp",
        "asset_ticker",
        "market_panic_index",
        scoring.panic_regime(F.col("market_panic_index")).alias("regime"),
    )


def distinct_assets(stg_prices: DataFrame, stg_posts: DataFrame) -> DataFrame:
    """Distinct tickers per feed ('prices', 'posts'); null is one value."""
    prices = stg_prices.select(F.lit("prices").alias("feed"), "asset_ticker").distinct()
    posts = stg_posts.select(F.lit("posts").alias("feed"), "asset_ticker").distinct()
    return prices.unionByName(posts)


def asset_scorecard(
    dim: DataFrame, anomalies_with_pos: DataFrame, panic_with_pos: DataFrame
) -> DataFrame:
    """Per asset: name, tick and anomaly counts, latest panic index and volatility."""
    candidate = F.col(rolling.LATEST_CANDIDATE)
    # Counts over every tick stay a hash aggregate; the struct-keyed "latest" picks
    # (a sort-based aggregate) only see the few rows flagged as candidates.
    counts = anomalies_with_pos.groupBy("asset_ticker").agg(
        F.count(F.lit(1)).alias("tick_count"),
        F.count_if(F.col("is_structural_anomaly")).alias("anomaly_count"),
    )
    volatility = anomalies_with_pos.filter(candidate).groupBy("asset_ticker").agg(
        F.max_by(F.col("local_volatility_score"), series_latest_key()).alias("latest_volatility")
    )
    v = volatility.withColumnRenamed("asset_ticker", "_v_ticker")
    ticks = counts.join(v, counts["asset_ticker"].eqNullSafe(v["_v_ticker"]), "left").drop("_v_ticker")
    panic = panic_with_pos.filter(candidate).groupBy("asset_ticker").agg(
        F.max_by(F.col("market_panic_index"), series_latest_key()).alias("latest_panic_index")
    )
    t = ticks.withColumnRenamed("asset_ticker", "_t_ticker")
    p = panic.withColumnRenamed("asset_ticker", "_p_ticker")
    out = dim.join(t, dim["asset_ticker"].eqNullSafe(t["_t_ticker"]), "left").join(
        p, dim["asset_ticker"].eqNullSafe(p["_p_ticker"]), "left"
    )
    return out.select(
        "asset_ticker",
        "asset_key",
        "asset_fullname",
        F.coalesce(F.col("tick_count"), F.lit(0)).cast("long").alias("tick_count"),
        F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("long").alias("anomaly_count"),
        "latest_panic_index",
        "latest_volatility",
    )


def sentiment_match_rate(ticks: DataFrame, minutes: DataFrame) -> DataFrame:
    """Per ticker, ticks whose (ticker, minute) has minute sentiment, and their share.

    ``ticks`` is :func:`tick_series` output and ``minutes`` that of
    :func:`minute_sentiment`. Null keys never match.
    """
    matched = attach_minute_sentiment(ticks, minutes)
    agg = matched.groupBy("asset_ticker").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("_m_found")).alias("matched_ticks"),
    )
    return agg.select(
        "asset_ticker", "ticks", "matched_ticks",
        (F.col("matched_ticks") / F.col("ticks")).alias("match_share"),
    )


def panic_distribution_approx(panic: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of the panic index per ticker, with exact tick counts.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a hot
    ticker is summarised in parallel; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("market_panic_index", [0.5, 0.9, 0.99], accuracy)
    agg = panic.groupBy("asset_ticker").agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
    return agg.select(
        "asset_ticker",
        "ticks",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


# DuckDB SQL for the tests.
DISTINCT_ASSETS_SQL = """
select distinct 'prices' as feed, ticker as asset_ticker from raw_market_prices
union all
select distinct 'posts' as feed, asset_tag as asset_ticker from raw_sentiment
"""
