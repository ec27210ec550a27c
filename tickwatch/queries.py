"""Named queries over a table root: one function per query, each ``(spark, root) -> DataFrame``.

``root`` is a folder holding the landing tables (``raw_market_prices``,
``raw_sentiment``), the topic log (``feed_messages``) and the commit log
(``consumer_offsets``) as Parquet. Every query reads those tables (or data
Spark derives from them) in full, so its work grows with them. Queries that
write (refresh, ingest, model builds) write below a fresh folder under the
session's ``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import feedops, forecast, history, marts, quality, serving, staging
from tickwatch.plans import refresh, timeline, warehouse
from tickwatch.session import checkpoint_root, new_run_dir, stored
from tickwatch.sources import feed, publish, seeds, tables


def _stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_market_prices(tables.raw_market_prices(spark, root))


def _stg_posts(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_sentiment(tables.raw_sentiment(spark, root))


class _Models:
    """Staged inputs and one tick series shared by a query's marts."""

    def __init__(self, spark: SparkSession, root: str, rolling_stats: bool = True):
        self.stg_prices = _stg_prices(spark, root)
        self.stg_posts = _stg_posts(spark, root)
        self.ticks = marts.tick_series(self.stg_prices, rolling_stats=rolling_stats)

    def minutes(self) -> DataFrame:
        return marts.minute_sentiment(self.stg_posts)

    def panic_with_position(self) -> DataFrame:
        return marts.panic_rows(self.ticks, self.minutes())

    def anomalies_with_position(self) -> DataFrame:
        return marts.anomalies_from_series(self.ticks)

    def dim(self) -> DataFrame:
        return marts.dim_assets(self.stg_prices)


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return feed.decode(tables.spread(tables.feed_messages(spark, root)))


# --- staging, intermediate relations and marts -------------------------------

def stg_market_prices(spark: SparkSession, root: str) -> DataFrame:
    """Staged ticks: landing columns typed and renamed, nothing filtered."""
    return _stg_prices(spark, root)


def stg_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Staged posts: landing columns typed and renamed, nothing filtered."""
    return _stg_posts(spark, root)


def int_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Each tick with the mean and population deviation of its ticker's last five prices."""
    return marts.int_volatility(_stg_prices(spark, root))


def int_sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each post with the mean score of its ticker's last five posts."""
    return marts.int_sentiment_scores(_stg_posts(spark, root))


def minute_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and minute, the rolling score carried by the minute's last post."""
    return marts.minute_sentiment(_stg_posts(spark, root))


def dim_assets(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker seen in prices, with MD5 key, display name and asset class."""
    return marts.dim_assets(_stg_prices(spark, root))


def _panic_with_position(spark: SparkSession, root: str) -> DataFrame:
    return marts.panic_with_position(
        _stg_prices(spark, root), _stg_posts(spark, root)
    )


def fact_market_panic_index(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, min(1, 0.6 * price drop + 0.4 * negative sentiment of its minute)."""
    return marts.strip_position(_panic_with_position(spark, root)).select(*marts.PANIC_COLUMNS)


def _anomalies_with_position(spark: SparkSession, root: str) -> DataFrame:
    return marts.anomalies_from_series(
        marts.tick_series(_stg_prices(spark, root))
    )


def fact_market_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every tick with an MD5 key, its five-tick volatility and the anomaly flag."""
    return _anomalies_with_position(spark, root).select(*marts.ANOMALY_COLUMNS)


# --- data quality ------------------------------------------------------------

def raw_price_contract(spark: SparkSession, root: str) -> DataFrame:
    """The six price rules on the price landing table, with failing-row counts."""
    return quality.raw_price_contract(tables.raw_market_prices(spark, root))


def raw_sentiment_contract(spark: SparkSession, root: str) -> DataFrame:
    """The five post rules on the post landing table, with failing-row counts."""
    return quality.raw_sentiment_contract(tables.raw_sentiment(spark, root))


def staging_price_contract(spark: SparkSession, root: str) -> DataFrame:
    """The gate's six price rules on staged ticks."""
    return quality.staging_price_contract(_stg_prices(spark, root))


def staging_sentiment_contract(spark: SparkSession, root: str) -> DataFrame:
    """The gate's five post rules on staged posts."""
    return quality.staging_sentiment_contract(_stg_posts(spark, root))


def model_tests(spark: SparkSession, root: str) -> DataFrame:
    """The 23 declared not-null, accepted-ticker and uniqueness checks of staging and marts."""
    m = _Models(spark, root)
    return quality.model_tests({
        "stg_market_prices": m.stg_prices,
        "stg_sentiment": m.stg_posts,
        "dim_assets": m.dim(),
        "fact_market_panic_index": marts.strip_position(m.panic_with_position()),
        "fact_market_anomalies": marts.strip_position(m.anomalies_with_position()),
    })


def panic_violations(spark: SparkSession, root: str) -> DataFrame:
    """Panic rows outside [0, 1] and repeated (ticker, time) grains; empty means pass."""
    return quality.panic_violations(fact_market_panic_index(spark, root))


def duplicate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every (ticker, time) held by several staged ticks, with row and distinct-row counts."""
    return quality.duplicate_ticks(_stg_prices(spark, root))


def quarantined_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every staged tick or post that breaks a gate rule, with the rules it breaks."""
    return stored(quality.quarantined_rows(_stg_prices(spark, root), _stg_posts(spark, root)), "quarantined_rows")


def unknown_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers outside the accepted set per feed, with row counts."""
    return quality.unknown_tickers(_stg_prices(spark, root), _stg_posts(spark, root))


# --- serving -----------------------------------------------------------------

def latest_per_asset(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard: the newest panic row of each ticker, sorted by ticker."""
    inputs = serving.latest_inputs(_stg_prices(spark, root), _stg_posts(spark, root))
    return serving.latest_per_asset(marts.panic_with_position(*inputs, chunks=1))


def recent_panic(spark: SparkSession, root: str) -> DataFrame:
    """Panic feed: the newest 200 panic rows across all tickers."""
    inputs = serving.feed_inputs(_stg_prices(spark, root), _stg_posts(spark, root), serving.PANIC_FEED_ROWS)
    return serving.recent_panic(marts.fact_market_panic_index(*inputs, chunks=1))


def recent_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment feed: the newest 100 staged posts, before any gate."""
    return serving.recent_sentiment(_stg_posts(spark, root))


def recent_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Volatility feed: the newest 200 anomaly rows under display names."""
    ticks, _ = serving.feed_inputs(_stg_prices(spark, root), _stg_posts(spark, root), serving.VOLATILITY_FEED_ROWS)
    return serving.recent_volatility(marts.fact_market_anomalies(ticks, chunks=1))


def panic_tail(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker of the panic feed, its ten newest rows, oldest first."""
    return serving.panic_tail(recent_panic(spark, root))


def latest_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker of the volatility feed, its newest spot price and volatility."""
    return serving.latest_volatility(recent_volatility(spark, root))


def ranked_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flagged anomalies of the volatility feed, most volatile first per ticker."""
    return serving.ranked_anomalies(recent_volatility(spark, root))


def sentiment_pulse(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker of the sentiment feed, mean raw score, label and 2-decimal display."""
    return serving.sentiment_pulse(recent_sentiment(spark, root))


def asset_series(spark: SparkSession, root: str, ticker: str = "BTCUSDT", feed_name: str = "panic") -> DataFrame:
    feeds = {"panic": recent_panic, "sentiment": recent_sentiment, "volatility": recent_volatility}
    return serving.asset_series(feeds[feed_name](spark, root), ticker)


def panic_index_range(spark: SparkSession, root: str) -> DataFrame:
    """Global minimum and maximum of the panic index."""
    return serving.panic_index_range(fact_market_panic_index(spark, root))


def panic_regime(spark: SparkSession, root: str) -> DataFrame:
    """Each panic row labelled panic selling, quiet accumulation, or neither."""
    return serving.panic_regime(fact_market_panic_index(spark, root))


def distinct_assets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers of each feed, for selection lists."""
    return serving.distinct_assets(_stg_prices(spark, root), _stg_posts(spark, root))


def asset_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per asset: name, tick and anomaly counts, latest panic index and volatility."""
    m = _Models(spark, root)
    return serving.asset_scorecard(m.dim(), m.anomalies_with_position(), m.panic_with_position())


def sentiment_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, how many ticks find minute sentiment, and the share."""
    m = _Models(spark, root, rolling_stats=False)
    return serving.sentiment_match_rate(m.ticks, m.minutes())


def panic_distribution_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the panic index per ticker, exact tick counts."""
    return serving.panic_distribution_approx(fact_market_panic_index(spark, root))


def market_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute, hour and day bars per ticker, with price range, volume and peak panic."""
    return history.market_bars(_panic_with_position(spark, root))


def anomaly_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of structural anomalies per ticker, for alerting."""
    return history.anomaly_incidents(fact_market_anomalies(spark, root))


def anomaly_contagion(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tickers of which one's anomaly incidents are soon followed by the other's."""
    return history.anomaly_contagion(anomaly_incidents(spark, root))


def panic_forward_returns(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved after each panic reading, per ticker and horizon."""
    return history.panic_forward_returns(fact_market_panic_index(spark, root))


def fall_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the first 70 % of readings how likely each is to drop within five minutes; forecast the rest."""
    return forecast.fall_forecast(_stg_prices(spark, root), _stg_posts(spark, root), new_run_dir(spark, "fall_forecast"))


# --- ingest and the topic log ------------------------------------------------

def landed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price rows the ingest job lands from the topic log."""
    return feed.landed_prices(_decoded(spark, root))


def landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Post rows the ingest job lands from the topic log."""
    return feed.landed_posts(_decoded(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Messages the ingest job does not land, with raw bytes and reason."""
    return stored(feed.rejects(_decoded(spark, root)), "ingest_rejects")


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the ingest job's outcome per message (same rows as the stream)."""
    return feed.outcomes(_decoded(spark, root))


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and UTC hour: received, landed, rejected, dropped."""
    return feedops.feed_quality(_decoded(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages whose event time trails broker time by more than five minutes."""
    return feedops.late_arrivals(_decoded(spark, root))


def replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Producer retries: identical messages stored again, with the first copy and count."""
    return feedops.replay_duplicates(tables.feed_messages(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group and partition: committed position, log end and unread count."""
    return feedops.consumer_lag(tables.feed_messages(spark, root), tables.consumer_offsets(spark, root))


def ingest_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume the ingest consumer group: land what it has not read, commit its positions, return where it began."""
    from tickwatch.streaming import ingest

    work = new_run_dir(spark, "ingest_resume")
    resume = stored(feedops.ingest_resume(tables.feed_messages(spark, root), tables.consumer_offsets(spark, root)), "resume_points")
    messages = ingest.stored_messages(spark, tables.stream_path(root, "feed_messages"))
    ingest.run_available(ingest.from_resume_points(messages, resume), f"{work}/ingest_log", f"{work}/checkpoint")
    ingest.commit_positions(spark, f"{work}/ingest_log", f"{work}/commits", "landing_sink")
    return resume


def late_row_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Panic values that changed between the refresh halfway through the log and the final one."""
    return timeline.late_row_restatements(tables.spread(tables.feed_messages(spark, root)))


def gate_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The five-minute refresh schedule replayed over the topic log: counts and verdict."""
    return timeline.gate_timeline(tables.spread(tables.feed_messages(spark, root)))


# --- sources, sinks and ad-hoc SQL ---------------------------------------------

def source_select(spark: SparkSession, root: str) -> DataFrame:
    """The raw price feed from the local landing table (or a lake location)."""
    return tables.source_select(spark, root, "prices", use_seed_data=True)


def keyed_json_publish(spark: SparkSession, root: str) -> DataFrame:
    """Landed price rows as JSON messages keyed by ticker, the form the ingest job reads."""
    return publish.price_messages(tables.raw_market_prices(spark, root))


def warehouse_query(spark: SparkSession, root: str) -> DataFrame:
    """Example ad-hoc query: tickers whose panic index exceeded a threshold, by tick count."""
    warehouse.register_relations(spark, {
        "stg_market_prices": _stg_prices(spark, root),
        "stg_sentiment": _stg_posts(spark, root),
        "fact_market_panic_index": fact_market_panic_index(spark, root),
    })
    return warehouse.warehouse_query(
        spark,
        "select asset_ticker, count(*) as ticks, max(market_panic_index) as max_index "
        "from fact_market_panic_index where market_panic_index > ? group by asset_ticker",
        [0.5],
    )


def seed_load(spark: SparkSession, root: str) -> DataFrame:
    """Write both landing tables as seed CSV, load them back with declared types, return posts."""
    work = new_run_dir(spark, "seed_load")
    paths = {}
    for name in ("raw_market_prices", "raw_sentiment"):
        seeds.write_seed(tables.read_table(spark, root, name), f"{work}/csv/{name}")
        paths[name] = f"{work}/csv/{name}"
    loaded = seeds.seed_load(spark, paths, f"{work}/landing")
    return loaded["raw_sentiment"]


# --- refresh -----------------------------------------------------------------

def gated_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Gate one snapshot and publish the three marts or quarantine; returns the gate report."""
    work = new_run_dir(spark, "gated_refresh")
    result = refresh.gated_refresh(
        spark, lambda: tables.raw_market_prices(spark, root), lambda: tables.raw_sentiment(spark, root),
        f"{work}/marts",
    )
    return result.gate


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of a failed gate, appended to one quarantine table: failing rules with counts and table sizes."""
    raw_p, raw_s = tables.raw_market_prices(spark, root), tables.raw_sentiment(spark, root)
    report = refresh.quarantine_report(staging.stg_market_prices(raw_p), staging.stg_sentiment(raw_s), raw_p, raw_s)
    path, run_id = f"{checkpoint_root(spark)}/quarantine_report/reports", uuid.uuid4().hex
    refresh.store_report(report, path, run_id)
    return refresh.stored_report(spark, path, run_id)


def build_models(spark: SparkSession, root: str) -> DataFrame:
    """Build every model without a gate; returns each relation's kind and row count."""
    work = new_run_dir(spark, "build_models")
    return refresh.build_models(
        spark, tables.raw_market_prices(spark, root), tables.raw_sentiment(spark, root), f"{work}/marts"
    )


def ingest_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed price and post rows per outcome, a quick check of an ingest run."""
    return _decoded(spark, root).groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("messages"))


# --- streaming jobs ------------------------------------------------------------

def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest stream over the stored topic log; return each message's outcome."""
    from tickwatch.streaming import ingest

    work = new_run_dir(spark, "stream_ingest")
    messages = ingest.stored_messages(spark, tables.stream_path(root, "feed_messages"))
    ingest.run_available(
        messages, f"{work}/ingest_log", f"{work}/checkpoint",
    )
    return ingest.outcomes(spark, f"{work}/ingest_log")


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the refresh stream over the landing tables; return the newest gate report."""
    from tickwatch.streaming import refresh as stream_refresh_job

    work = new_run_dir(spark, "stream_refresh")
    query = stream_refresh_job.start_stream_refresh(
        spark,
        tables.stream_path(root, "raw_market_prices"),
        tables.stream_path(root, "raw_sentiment"),
        f"{work}/marts",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return stream_refresh_job.latest_gate_report(spark, f"{work}/marts")


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental panic-mart stream over the landing tables; return the published mart."""
    from tickwatch.streaming import incremental

    work = new_run_dir(spark, "incremental_refresh")
    query = incremental.start_incremental(
        spark,
        tables.stream_path(root, "raw_market_prices"),
        tables.stream_path(root, "raw_sentiment"),
        f"{work}/marts",
        f"{work}/checkpoint",
        trigger={"availableNow": True},
    )
    query.awaitTermination()
    return incremental.published_panic(spark, f"{work}/marts")


def live_panic_index(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the stored topic log; return the panic index of all rows that pass the gate."""
    from tickwatch.streaming import ingest, live

    work = new_run_dir(spark, "live_panic_index")
    messages = ingest.stored_messages(spark, tables.stream_path(root, "feed_messages"))
    live.start_live(live.topic_rows(messages), f"{work}/lake", f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return live.published_mart(spark, f"{work}/lake", "fact_market_panic_index")


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Run the live job over the landing tables; return the lines of all dashboard pages."""
    from tickwatch.streaming import live

    work = new_run_dir(spark, "live_dashboard")
    rows = live.landing_rows(spark, *[tables.stream_path(root, name) for name in ("raw_market_prices", "raw_sentiment")])
    live.start_live(rows, f"{work}/lake", f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return live.dashboard(spark, f"{work}/lake")


def lake_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the stored topic log in lake tables, each event once; return what each event date holds."""
    from tickwatch.streaming import ingest, landing

    work = new_run_dir(spark, "lake_landing")
    messages = ingest.stored_messages(spark, tables.stream_path(root, "feed_messages"))
    landing.start_landing(messages, f"{work}/lake", f"{work}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return landing.landed_days(spark, f"{work}/lake")
