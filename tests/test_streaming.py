"""Streaming jobs: parity with batch, restarts, late rows and gated publishing."""

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwatch import queries as q
from tickwatch import schemas
from tickwatch.operators import marts, staging
from tickwatch.plans import refresh
from tickwatch.sources import feed, tables
from tickwatch.streaming import incremental, ingest
from tickwatch.streaming import refresh as stream_refresh

from .helpers import assert_same_rows


def _split_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``folder``, one per slice of ``order_col`` ranks."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(F.col(order_col).asc_nulls_last())))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_ingest_stream_equals_batch_and_restarts(spark, sf0001, workdir):
    messages = tables.feed_messages(spark, sf0001)
    src = f"{workdir}/log"
    _split_files(messages, src, 3, "broker_ts")
    out, ckpt = f"{workdir}/ingest", f"{workdir}/ckpt"
    ingest.run_available(ingest.stored_messages(spark, f"{src}/part-00[12]"), out, ckpt)
    # Restart from the same checkpoint with one more file: nothing lost or repeated.
    ingest.run_available(ingest.stored_messages(spark, f"{src}/part-00[123]"), out, ckpt)
    streamed = ingest.outcomes(spark, out).toPandas()
    batch = feed.outcomes(feed.decode(messages)).toPandas()
    assert_same_rows(streamed, batch)
    decoded = feed.decode(messages)
    assert_same_rows(ingest.landing_table(spark, out, "raw_market_prices").toPandas(),
                     feed.landed_prices(decoded).toPandas())
    assert_same_rows(ingest.landing_table(spark, out, "raw_sentiment").toPandas(),
                     feed.landed_posts(decoded).toPandas())
    assert_same_rows(ingest.landing_table(spark, out, "ingest_rejects").toPandas(),
                     feed.rejects(decoded).toPandas())


def test_incremental_equals_full_rebuild(spark, sf0001, workdir):
    raw_p = tables.raw_market_prices(spark, sf0001)
    raw_s = tables.raw_sentiment(spark, sf0001)
    # Arrival order: mostly by time, but every 13th row arrives in the last file (late rows).
    def arrivals(df):
        return df.withColumn("_arrival", F.when(F.hash(*df.columns) % 13 == 0, F.lit(9e18)).otherwise(
            F.coalesce(F.unix_micros(F.col("timestamp").cast("timestamp")).cast("double"), F.lit(8e18))))
    _split_files(arrivals(raw_p), f"{workdir}/prices", 4, "_arrival")
    _split_files(arrivals(raw_s), f"{workdir}/posts", 4, "_arrival")
    marts_root = f"{workdir}/marts"
    query = incremental.start_incremental(
        spark, f"{workdir}/prices/part-*", f"{workdir}/posts/part-*", marts_root, f"{workdir}/ckpt",
        trigger={"availableNow": True}, max_files_per_trigger=1, chunks=5,
    )
    query.awaitTermination()
    manifests = spark.read.parquet(f"{marts_root}/_manifests").select("batch_id").distinct().count()
    assert manifests >= 4
    published = incremental.published_panic(spark, marts_root).toPandas()
    full = marts.fact_market_panic_index(staging.stg_market_prices(raw_p), staging.stg_sentiment(raw_s)).toPandas()
    assert_same_rows(published, full)


def _clean_landing(spark, folder):
    ticks, posts = [], []
    for i in range(40):
        ts = dt.datetime(2026, 3, 2, 0, i)
        ticks.append((ts, ["BTCUSDT", "ETHUSDT", "SOLUSDT"][i % 3], 100.0 + (i % 5), 3.0))
        # Made-up post text for the test.
        posts.append((ts, "BTCUSDT", f"post number {i}", ((i % 7) - 3) / 4, "feed"))
    spark.createDataFrame(ticks, tables.schemas.RAW_MARKET_PRICES).coalesce(1).write.parquet(f"{folder}/prices")
    spark.createDataFrame(posts, tables.schemas.RAW_SENTIMENT).coalesce(1).write.parquet(f"{folder}/posts")


def test_failed_gate_keeps_published_marts(spark, workdir):
    _clean_landing(spark, workdir)
    raw_p = spark.read.parquet(f"{workdir}/prices")
    raw_s = spark.read.parquet(f"{workdir}/posts")
    root = f"{workdir}/marts"
    ok = refresh.gated_refresh(spark, lambda: raw_p, lambda: raw_s, root)
    assert ok.published and ok.gate.filter("not passed").count() == 0
    first = refresh.published_mart(spark, root, "fact_market_panic_index").toPandas()
    bad = raw_p.unionByName(spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 1, 0), "DOGEUSDT", -5.0, 1.0)], tables.schemas.RAW_MARKET_PRICES))
    failed = refresh.gated_refresh(spark, lambda: bad, lambda: raw_s, root)
    assert not failed.published
    assert {r.rule for r in failed.quarantine.collect()} == {"asset_ticker_in_set", "asset_price_positive"}
    assert refresh.current_run(spark, root) == ok.run_id
    assert_same_rows(refresh.published_mart(spark, root, "fact_market_panic_index").toPandas(), first)
    stored = spark.read.parquet(f"{root}/quarantine_report")
    assert stored.filter(F.col("run_id") == failed.run_id).count() == 2
    rows = spark.read.parquet(f"{root}/quarantined_rows").filter(F.col("run_id") == failed.run_id).collect()
    assert [r.asset_ticker for r in rows] == ["DOGEUSDT"]
    assert list(rows[0].failed_rules) == ["asset_price_positive", "asset_ticker_in_set"]


def test_stream_refresh_publishes_once_per_batch(spark, workdir):
    _clean_landing(spark, workdir)
    root, ckpt = f"{workdir}/marts", f"{workdir}/ckpt"
    for _ in range(2):  # the second start resumes from the checkpoint with nothing new
        stream_refresh.start_stream_refresh(
            spark, f"{workdir}/prices", f"{workdir}/posts", root, ckpt, trigger={"availableNow": True}
        ).awaitTermination()
    runs = refresh.published_runs(spark, root).count()
    assert runs == 1
    report = stream_refresh.latest_gate_report(spark, root)
    assert report.count() == 11 and report.filter("published").count() == 11
    raw_p = spark.read.parquet(f"{workdir}/prices")
    raw_s = spark.read.parquet(f"{workdir}/posts")
    expected = marts.fact_market_panic_index(staging.stg_market_prices(raw_p), staging.stg_sentiment(raw_s))
    final = refresh.published_mart(spark, root, "fact_market_panic_index").toPandas()
    assert_same_rows(final, expected.toPandas())


def test_registered_stream_queries_match_batch(spark, sf0001):
    assert_same_rows(q.stream_ingest(spark, sf0001).toPandas(), q.ingest_outcomes(spark, sf0001).toPandas())
    assert_same_rows(q.stream_refresh(spark, sf0001).toPandas(), q.gated_refresh(spark, sf0001).toPandas())


def test_ingest_resumes_from_committed_offsets(spark, sf0001, workdir):
    from tickwatch.operators import feedops

    messages = tables.feed_messages(spark, sf0001)
    resume = feedops.ingest_resume(messages, tables.consumer_offsets(spark, sf0001))
    out, ckpt = f"{workdir}/ingest", f"{workdir}/ckpt"
    stream = ingest.from_resume_points(ingest.stored_messages(spark, tables.stream_path(sf0001, "feed_messages")), resume)
    ingest.run_available(stream, out, ckpt)
    landed = ingest.outcomes(spark, out).count()
    expected = messages.join(resume, ["topic", "kafka_partition"]).filter("kafka_offset >= start_offset").count()
    assert landed == expected == resume.agg(F.sum("to_read")).first()[0]
    ingest.commit_positions(spark, out, f"{workdir}/commits", "landing_sink")
    commits = tables.consumer_offsets(spark, sf0001).unionByName(spark.read.parquet(f"{workdir}/commits"))
    assert feedops.ingest_resume(messages, commits).agg(F.sum("to_read")).first()[0] == 0
    spec = ingest.starting_offsets_json(resume)
    assert "market_prices" in spec and "social_sentiment" in spec


def test_stream_refresh_restates_with_late_rows(spark, workdir):
    """Two micro-batches; the second brings rows older than the first one's."""
    ticks, posts = [], []
    for i in range(30):
        ts = dt.datetime(2026, 3, 2, 0, i)
        ticks.append((ts, "BTCUSDT", 100.0 - (i % 4), 3.0))
        # Made-up post text for the test.
        posts.append((ts, "BTCUSDT", f"post {i}", -0.1 * (i % 5), "feed"))
    late_ticks = [(dt.datetime(2026, 3, 2, 0, i, 30), "BTCUSDT", 90.0, 3.0) for i in range(0, 30, 7)]
    late_posts = [(dt.datetime(2026, 3, 2, 0, i, 40), "BTCUSDT", "late post", -0.9, "feed") for i in range(0, 30, 6)]
    root, ckpt = f"{workdir}/marts", f"{workdir}/ckpt"

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/{name}")

    def run():
        stream_refresh.start_stream_refresh(
            spark, f"{workdir}/prices/*", f"{workdir}/posts/*", root, ckpt,
            trigger={"availableNow": True}, max_files_per_trigger=1,
        ).awaitTermination()

    land("prices/a", ticks, tables.schemas.RAW_MARKET_PRICES)
    land("posts/a", posts, tables.schemas.RAW_SENTIMENT)
    run()
    first = refresh.published_mart(spark, root, "fact_market_panic_index").toPandas()
    land("prices/b", late_ticks, tables.schemas.RAW_MARKET_PRICES)
    land("posts/b", late_posts, tables.schemas.RAW_SENTIMENT)
    run()
    assert refresh.published_runs(spark, root).count() == 2
    raw_p = spark.read.parquet(f"{workdir}/prices/*")
    raw_s = spark.read.parquet(f"{workdir}/posts/*")
    expected = marts.fact_market_panic_index(staging.stg_market_prices(raw_p), staging.stg_sentiment(raw_s))
    final = refresh.published_mart(spark, root, "fact_market_panic_index").toPandas()
    assert_same_rows(final, expected.toPandas())
    # Late rows restate rows published by the first refresh.
    merged = first.merge(final, on=["fact_timestamp", "asset_ticker", "asset_price"], suffixes=("_first", "_final"))
    assert (merged["market_panic_index_first"] != merged["market_panic_index_final"]).any()


def test_incremental_context_across_days(spark, workdir):
    """Sparse tickers need context from several days back; late rows arrive in later batches."""
    base = dt.datetime(2026, 3, 1)
    ticks, posts = [], []
    for day in range(6):
        for i in range(12):
            ts = base + dt.timedelta(days=day, hours=i * 2, minutes=7)
            ticks.append((ts, "BTCUSDT", 100.0 + (i * 7 + day) % 9, 3.0))
            # Made-up post text for the test.
            posts.append((ts + dt.timedelta(seconds=20), "BTCUSDT", f"day {day} post {i}", ((i + day) % 7 - 3) / 3, "feed"))
        ticks.append((base + dt.timedelta(days=day, hours=5), "SPARSE", 10.0 + day, 1.0))
    ticks.append((None, "BTCUSDT", 50.0, 1.0))
    late_ticks = [(base + dt.timedelta(days=d, hours=3), "SPARSE", 5.0, 1.0) for d in (1, 3)]
    late_ticks += [(base + dt.timedelta(days=2, hours=4, minutes=7, seconds=5), "BTCUSDT", 60.0, 3.0)]
    late_posts = [(base + dt.timedelta(days=4, hours=6, minutes=7, seconds=1), "BTCUSDT", "late news", -1.0, "feed")]
    schema_p, schema_s = tables.schemas.RAW_MARKET_PRICES, tables.schemas.RAW_SENTIMENT
    batches = [
        ([t for t in ticks if t[0] is None or t[0] < base + dt.timedelta(days=3)],
         [p for p in posts if p[0] < base + dt.timedelta(days=3)]),
        ([t for t in ticks if t[0] is not None and t[0] >= base + dt.timedelta(days=3)],
         [p for p in posts if p[0] >= base + dt.timedelta(days=3)]),
        (late_ticks, late_posts),
    ]
    for i, (bt, bp) in enumerate(batches):
        spark.createDataFrame(bt, schema_p).coalesce(1).write.parquet(f"{workdir}/prices/part-{i}")
        spark.createDataFrame(bp, schema_s).coalesce(1).write.parquet(f"{workdir}/posts/part-{i}")
    root = f"{workdir}/marts"
    incremental.start_incremental(
        spark, f"{workdir}/prices/part-*", f"{workdir}/posts/part-*", root, f"{workdir}/ckpt",
        trigger={"availableNow": True}, max_files_per_trigger=1,
    ).awaitTermination()
    assert spark.read.parquet(f"{root}/_manifests").select("batch_id").distinct().count() == 3
    raw_p = spark.read.parquet(f"{workdir}/prices/part-*")
    raw_s = spark.read.parquet(f"{workdir}/posts/part-*")
    full = marts.fact_market_panic_index(staging.stg_market_prices(raw_p), staging.stg_sentiment(raw_s))
    assert_same_rows(incremental.published_panic(spark, root).toPandas(), full.toPandas())


def test_missing_table_fails_the_gate_and_keeps_marts(spark, sf0001, workdir):
    def missing():
        return spark.read.parquet(f"{workdir}/nowhere")

    result = refresh.gated_refresh(spark, missing, lambda: tables.raw_sentiment(spark, sf0001), f"{workdir}/marts")
    assert not result.published and result.gate.filter("passed").count() == 0
    assert spark.read.parquet(f"{workdir}/marts/quarantine_report").filter("error is not null").count() == 11
    assert refresh.current_run(spark, f"{workdir}/marts") is None


def test_stop_between_publish_and_report_publishes_once(spark, workdir):
    spark.createDataFrame([(dt.datetime(2026, 4, 1), "SOLUSDT", 5.0, 1.0)], schemas.RAW_MARKET_PRICES).write.parquet(f"{workdir}/p")
    spark.createDataFrame([], schemas.RAW_SENTIMENT).write.parquet(f"{workdir}/s")
    refresh.gated_refresh(
        spark, lambda: spark.read.parquet(f"{workdir}/p"), lambda: spark.read.parquet(f"{workdir}/s"),
        f"{workdir}/marts", run_id=f"batch-{0:012d}-stopped")
    stream_refresh.refresh_once(spark, f"{workdir}/p", f"{workdir}/s", f"{workdir}/marts", 0)
    assert refresh.published_runs(spark, f"{workdir}/marts").count() == 1
    assert stream_refresh.latest_gate_report(spark, f"{workdir}/marts").filter("published").count() == 11


def test_refreshes_follow_the_ingest_log(spark, sf0001, workdir):
    """Both refresh jobs read what ingest committed, and not a file that a stopped task left behind."""
    log = f"{workdir}/log"
    ingest.run_available(ingest.stored_messages(spark, tables.stream_path(sf0001, "feed_messages")), log, f"{workdir}/c1")
    landed = next(Path(log, "route=raw_market_prices").glob("*.parquet"))
    shutil.copy(landed, landed.with_name("part-left-behind.parquet"))
    prices, posts = (ingest.landing_table(spark, log, name) for name in ("raw_market_prices", "raw_sentiment"))
    assert prices.count() == q.landed_prices(spark, sf0001).count()

    stream_refresh.start_stream_refresh(
        spark, log, log, f"{workdir}/marts", f"{workdir}/c2", trigger={"availableNow": True}).awaitTermination()
    gate = refresh.gated_refresh(spark, lambda: prices, lambda: posts, f"{workdir}/batch").gate
    assert_same_rows(stream_refresh.latest_gate_report(spark, f"{workdir}/marts").toPandas(), gate.toPandas())

    incremental.start_incremental(
        spark, log, log, f"{workdir}/panic", f"{workdir}/c3", trigger={"availableNow": True}).awaitTermination()
    expected = marts.fact_market_panic_index(staging.stg_market_prices(prices), staging.stg_sentiment(posts))
    assert_same_rows(incremental.published_panic(spark, f"{workdir}/panic").toPandas(), expected.toPandas())


def test_an_update_filters_old_rows_in_the_scan(spark, sf0001):
    files = spark.createDataFrame([], "relation string, file string")
    path = tables.stream_path(sf0001, "raw_market_prices")
    ticks = incremental._stage_prices(incremental._read(spark, path, "raw_market_prices", files))
    recent = ticks.filter(F.col("fact_timestamp") >= incremental._midnight(dt.date(2026, 3, 2)))
    assert "GreaterThanOrEqual(timestamp," in recent._jdf.queryExecution().executedPlan().toString()
