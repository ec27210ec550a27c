"""The live job against batch marts of the rows that pass the gate, for different cuts and after stops."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwatch import queries as q
from tickwatch import schemas
from tickwatch.operators import feedops, marts, quality, serving, staging
from tickwatch.sources import lake, tables
from tickwatch.streaming import ingest, live

from .helpers import assert_same_rows


def passing(staged, rules):
    return staged.filter(F.size(quality.broken_rules(staged, rules)) == 0)


def expected_inputs(prices, posts):
    return (passing(staging.stg_market_prices(prices), quality.STAGING_PRICE_RULES),
            passing(staging.stg_sentiment(posts), quality.STAGING_SENTIMENT_RULES))


def run(spark, path, work, **options):
    rows = live.topic_rows(ingest.stored_messages(spark, path, max_files_per_trigger=1))
    live.start_live(rows, f"{work}/lake", f"{work}/ckpt", trigger={"availableNow": True}, **options).awaitTermination()
    return f"{work}/lake"


@pytest.fixture(scope="module")
def log(spark, sf0001, tmp_path_factory):
    """The topic log in three files, cut by hash, so that every file holds rows older than the one before."""
    folder = str(tmp_path_factory.mktemp("log"))
    messages = tables.feed_messages(spark, sf0001)
    for i in range(3):
        messages.filter(F.pmod(F.xxhash64("kafka_offset"), F.lit(3)) == i).coalesce(1).write.parquet(f"{folder}/part-{i}")
    return f"{folder}/part-*"


def assert_same_summaries(spark, root, panic, **dates):
    """Stored summaries against all rows of the mart: the range exactly, percentiles within 1 % of the ranks."""
    assert tuple(live.panic_range(spark, root, **dates).first()) == (panic.market_panic_index.min(), panic.market_panic_index.max())
    rows = live.panic_distribution(spark, root, **dates).collect()
    assert {r.asset_ticker: r.ticks for r in rows} == panic.asset_ticker.value_counts().to_dict()
    for r in rows:
        values = panic.market_panic_index[panic.asset_ticker == r.asset_ticker]
        for share, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(share * len(values))
            assert (values == found).any()
            assert (values < found).sum() + 1 - 0.01 * len(values) <= rank <= (values <= found).sum() + 0.01 * len(values)


def test_result_holds_for_any_cut_and_after_stops(spark, sf0001, log, workdir, monkeypatch):
    ticks, posts = expected_inputs(q.landed_prices(spark, sf0001), q.landed_posts(spark, sf0001))
    expected = marts.fact_market_panic_index(ticks, posts).toPandas()
    assert set(expected.asset_ticker) == set(schemas.ACCEPTED_TICKERS)
    assert_same_rows(q.live_panic_index(spark, sf0001).toPandas(), expected)

    publish, calls = lake.publish, []

    def stopped(*args):
        calls.append(args[2])
        if len(calls) == 2:
            raise RuntimeError("stopped before publishing")
        publish(*args)
        if len(calls) == 3:
            raise RuntimeError("stopped after publishing")

    monkeypatch.setattr(lake, "publish", stopped)
    monkeypatch.setattr(live, "MOST_PARTS", 2)
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            run(spark, log, workdir)
    root = run(spark, log, workdir)
    assert calls == [0, 1, 1, 2]
    assert_same_rows(live.published_mart(spark, root, "fact_market_panic_index").toPandas(), expected)
    assert_same_rows(live.published_mart(spark, root, "fact_market_anomalies").toPandas(), marts.fact_market_anomalies(ticks).toPandas(), 1e-6)

    assert_same_summaries(spark, root, expected)

    done, parts = lake.current(spark, root)
    stored = {table: sum(p.rows for p in parts if p.table == table) for table in live.LANDED}
    assert stored["raw_market_prices"] + stored["quarantined_prices"] == q.landed_prices(spark, sf0001).count()
    assert stored["raw_sentiment"] + stored["quarantined_posts"] == q.landed_posts(spark, sf0001).count()
    assert stored["ingest_rejects"] == q.ingest_rejects(spark, sf0001).count()
    assert not lake.crowded([p for p in parts if p.table in live.LANDED], 2)
    aside = quality.quarantined_rows(staging.stg_market_prices(q.landed_prices(spark, sf0001)), staging.stg_sentiment(q.landed_posts(spark, sf0001)))
    assert_same_rows(live.quarantined(spark, root).toPandas(), aside.toPandas())
    ends = tables.feed_messages(spark, sf0001).groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    assert_same_rows(live.commit_log(spark, root).drop("consumer_group").toPandas(), ends.toPandas())


def batch_pages(spark, root):
    prices, posts = tables.raw_market_prices(spark, root), tables.raw_sentiment(spark, root)
    ticks, good = expected_inputs(prices, posts)
    panic = marts.panic_with_position(ticks, good)
    volatile = marts.fact_market_anomalies(ticks)
    pages = {
        "scorecard": (serving.latest_per_asset(panic), [F.col("asset_ticker").asc_nulls_last()]),
        "panic": (serving.recent_panic(panic), serving.newest_first(serving.PANIC_FEED_SORT)),
        "sentiment": (serving.recent_sentiment(staging.stg_sentiment(posts)), serving.newest_first(serving.SENTIMENT_FEED_SORT)),
        "volatility": (serving.recent_volatility(volatile), serving.newest_first(serving.VOLATILITY_FEED_SORT)),
    }
    return {page: lines.withColumn("position", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order))).toPandas()
            for page, (lines, order) in pages.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pages_match_batch_serving(spark, sf0001, workdir, folder):
    source = sf0001 if folder == "sf0001" else sf0001.replace("sf0.001", "odd")
    for name in ("raw_market_prices", "raw_sentiment"):
        rows = tables.read_table(spark, source, name)
        late = F.pmod(F.xxhash64("timestamp"), F.lit(2)) == 0
        rows.filter(F.coalesce(late, F.lit(True))).coalesce(1).write.parquet(f"{workdir}/{name}/part-0")
        rows.filter(~late).coalesce(1).write.parquet(f"{workdir}/{name}/part-1")
    stream = live.landing_rows(spark, f"{workdir}/raw_market_prices/part-*", f"{workdir}/raw_sentiment/part-*", max_files_per_trigger=1)
    live.start_live(stream, f"{workdir}/lake", f"{workdir}/ckpt", trigger={"availableNow": True}).awaitTermination()
    whole = live.dashboard(spark, f"{workdir}/lake")
    assert whole.groupBy("page", "position").count().filter("count > 1").count() == 0
    for page, lines in batch_pages(spark, source).items():
        shown = live.published_page(spark, f"{workdir}/lake", page)
        assert_same_rows(shown.toPandas(), lines, 1e-6)
        assert whole.filter(F.col("page") == page).count() == len(lines)


def test_one_day_is_read_for_one_day(spark, sf001, workdir):
    # The week of the sample, as one batch.
    rows = live.landing_rows(spark, *[tables.stream_path(sf001, name) for name in ("raw_market_prices", "raw_sentiment")])
    live.start_live(rows, f"{workdir}/lake", f"{workdir}/ckpt", trigger={"availableNow": True}).awaitTermination()
    whole = live.published_mart(spark, f"{workdir}/lake", "fact_market_panic_index")
    last = whole.agg(F.max("fact_timestamp")).first()[0].date().isoformat()
    day = live.published_mart(spark, f"{workdir}/lake", "fact_market_panic_index", since=last, until=last)
    assert day.count() == whole.filter(F.to_date("fact_timestamp") == last).count()
    assert all(f"event_date={last}" in path for path in day.inputFiles())
    assert_same_summaries(spark, f"{workdir}/lake", whole.toPandas())
    assert_same_summaries(spark, f"{workdir}/lake", day.toPandas(), since=last, until=last)
