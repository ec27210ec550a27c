"""The whole feed as one streaming job: land rows, set bad ones aside, keep marts and dashboard pages current.

Each micro-batch goes through the same steps, on tables split by event date (:mod:`tickwatch.sources.lake`):

1. Its rows are stored once. Each row meets the gate's rules by itself: those that break one go to the
   quarantine tables with the rules they break, the others to the landing tables, and
   messages that did not land to ``ingest_rejects`` with their bytes and reason.
2. The last four rows of every ticker and date, the *tails*, are merged with the new rows. Tails are all that a
   later date needs of an earlier one, so they also tell which later dates the new rows change.
3. Marts of the changed dates are computed again from the landed rows of these dates and the tails before them.
   No other date is read, however old a late row is.
4. The newest rows of each ticker, a summary of its panic index with a quantile sketch, and the dashboard pages
   follow from the published dates.
5. One manifest publishes all of it, consumer positions included.

A batch that was published is skipped when it comes again after a stop, and one that was not leaves
nothing that a reader sees. The result depends neither on the cut into batches nor on restarts.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

from tickwatch import schemas
from tickwatch.functions import scoring
from tickwatch.operators import marts, quality, rolling, serving, staging
from tickwatch.sources import lake, tables
from tickwatch.sources.lake import Part, of_table, read_parts, write_parts
from tickwatch.streaming import ingest

PRICES, POSTS = "raw_market_prices", "raw_sentiment"
QUARANTINE = {PRICES: "quarantined_prices", POSTS: "quarantined_posts"}
LANDED = (PRICES, POSTS, *QUARANTINE.values(), "ingest_rejects")
CONSUMER = "live_marts"
#: Parts of one date and table that may add up before they are merged.
MOST_PARTS = 16

STAGE = {PRICES: staging.stg_market_prices, POSTS: staging.stg_sentiment}
ORDER = {PRICES: marts.TICK_ORDER, POSTS: marts.POST_ORDER}
STAGED = {PRICES: schemas.STG_MARKET_PRICES, POSTS: schemas.STG_SENTIMENT}
SCORED = (
    "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double, market_panic_index double, "
    "social_sentiment_score double, anomaly_key string, local_volatility_score double, is_structural_anomaly boolean"
)
NEWEST = "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, market_panic_index double, social_sentiment_score double"
#: Numbers of a ticker's panic index on one date; those of several dates merge.
SUMMARY = "asset_ticker string, ticks long, min_index double, max_index double, index_sketch binary"
#: Size of the quantile sketches; merged ones miss a rank by about 0.3 % of the rows.
SKETCH_SIZE = 1000
POSITIONS = "topic string, kafka_partition int, committed_offset long"
PAGES = (
    "page string, position int, fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, market_panic_index double, "
    "social_sentiment_score double, rn long, raw_text string, simulated_sentiment_score double, analytics_source string, "
    "spot_price double, trading_volume double, rolling_volatility double, is_structural_anomaly boolean"
)
PAGE_COLUMNS = {
    "scorecard": [*marts.PANIC_COLUMNS, "rn"], "panic": serving.PANIC_FEED_COLUMNS,
    "sentiment": serving.SENTIMENT_FEED_COLUMNS, "volatility": serving.VOLATILITY_FEED_COLUMNS,
}


def _date(time: str) -> Column:
    return F.to_date(time).cast("string")


def landed_date(table: Column) -> Column:
    """The event date, or for messages that did not land and have none, the date they arrived."""
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("broker_ts") / 86_400_000_000).cast("int")).cast("string")
    return F.when(table == "ingest_rejects", arrived).otherwise(_date("timestamp"))


def _and(schema: StructType, name: str, kind: DataType) -> StructType:
    return StructType([*schema, StructField(name, kind)])


def gated_rows(rows: DataFrame) -> DataFrame:
    """Rows of the ingest log with the table each belongs to, its event date and the rules it breaks."""
    route = F.col("route")
    broken = F.when(route == PRICES, quality.broken_rules(rows, quality.LANDED_ROW_RULES[PRICES])).when(
        route == POSTS, quality.broken_rules(rows, quality.LANDED_ROW_RULES[POSTS]))
    aside = F.size("failed_rules") > 0
    table = F.when(aside & (route == PRICES), QUARANTINE[PRICES]).when(aside & (route == POSTS), QUARANTINE[POSTS]).otherwise(route)
    return rows.withColumn("failed_rules", broken).withColumn("table", table).withColumn("event_date", landed_date(route)).drop("route")


def merge_parts(spark: SparkSession, parts: Sequence[Part], columns: StructType, root: str, batch_id: int) -> list[Part]:
    """Landed parts, with those of crowded dates written together again."""
    crowded = [p for p in lake.crowded(parts, MOST_PARTS) if p.table in LANDED]
    out = [p for p in parts if p not in crowded]
    for table in {p.table for p in crowded}:
        rows = read_parts(spark, of_table(crowded, table), columns).withColumn("table", F.lit(table))
        out += write_parts(rows.withColumn("event_date", landed_date(F.col("table"))), root, batch_id, "timestamp")
    return out


def staged_rows(spark: SparkSession, parts: Sequence[Part], name: str) -> DataFrame:
    return STAGE[name](read_parts(spark, parts, schemas.LANDING[name]))


def merged_tails(spark: SparkSession, old: Sequence[Part], new: Sequence[Part], name: str, batch_id: int) -> DataFrame:
    """The last rows of each ticker on the dates that have new rows, with the batch that each came with."""
    dates = {part.event_date for part in new}
    stored = read_parts(spark, [p for p in of_table(old, f"{name}_tails") if p.event_date in dates], _and(STAGED[name], "batch", LongType()))
    both = stored.unionByName(staged_rows(spark, new, name).withColumn("batch", F.lit(batch_id).cast("long"))).withColumn(
        "event_date", _date("fact_timestamp"))
    last = Window.partitionBy("asset_ticker", "event_date").orderBy(*rolling.descending(ORDER[name]))
    return both.withColumn("_nth", F.row_number().over(last)).filter(F.col("_nth") <= rolling.DEFAULT_LOOKBACK).drop("_nth").withColumn(
        "table", F.lit(f"{name}_tails"))


def day_contexts(tails: DataFrame, name: str) -> DataFrame:
    """For each ticker and date, the ``before`` rows: the last ones of the ticker on earlier dates."""
    series = Window.partitionBy("asset_ticker").orderBy(*rolling.ascending(ORDER[name]))
    begins = ~F.lag("event_date").over(series).eqNullSafe(F.col("event_date"))
    before = F.collect_list(F.struct(*STAGED[name].names, "batch")).over(series.rowsBetween(-rolling.DEFAULT_LOOKBACK, -1))
    return tails.withColumn("begins", begins).withColumn("before", before).filter("begins").select("event_date", "before")


def whole_days(rows: DataFrame, contexts: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Rows of some dates, each ticker and date a series of its own, after the rows before it as ``context``."""
    own = rows.withColumn("event_date", _date("fact_timestamp")).withColumn("context", F.lit(False))
    earlier = contexts.filter(F.col("event_date").isin(*dates)).select("event_date", F.inline("before")).drop("batch")
    return own.unionByName(earlier.withColumn("context", F.lit(True))).withColumn("day_series", F.struct("event_date", "asset_ticker"))


def scored_days(ticks: DataFrame, posts: DataFrame, chunks: int | None) -> DataFrame:
    """Every tick of :func:`whole_days` with the columns of both fact marts and its place in the series."""
    keep = ("event_date", "context", "day_series")
    series = marts.tick_series(ticks, chunks, series="day_series", keep=keep).filter(~F.col("context"))
    minutes = marts.last_of_minute(marts.post_series(posts, chunks, series="day_series", keep=keep).filter(~F.col("context")))
    joined = marts.attach_minute_sentiment(series, minutes).withColumn("social_sentiment_score", F.coalesce("_m_score", F.lit(0.0)))
    drop = scoring.price_drop_ratio(F.col("prior_price"), F.col("asset_price"))
    return joined.select(
        *marts.STG_PRICE_COLUMNS,
        scoring.panic_score(drop, scoring.negative_sentiment(F.col("social_sentiment_score"))).alias("market_panic_index"),
        "social_sentiment_score",
        scoring.tick_key(F.col("asset_ticker"), F.col("fact_timestamp")).alias("anomaly_key"),
        F.coalesce("rolling_price_volatility", F.lit(0.0)).alias("local_volatility_score"),
        scoring.anomaly_flag(F.col("rolling_price_volatility"), F.col("rolling_avg_price"), F.col("traded_volume")).alias("is_structural_anomaly"),
        rolling.CHUNK, rolling.POS, rolling.LATEST_CANDIDATE, "event_date", F.lit("scored_ticks").alias("table"),
    )


def newest_of_days(spark: SparkSession, scored: Sequence[Part]) -> DataFrame:
    """The newest row of each ticker on each date of ``scored``, a small table that stands for all history."""
    place = f"{SCORED}, {rolling.CHUNK} int, {rolling.POS} int, {rolling.LATEST_CANDIDATE} boolean"
    last = read_parts(spark, scored, place).filter(rolling.LATEST_CANDIDATE).groupBy("asset_ticker", _date("fact_timestamp").alias("event_date")).agg(
        F.max_by(F.struct(*marts.PANIC_COLUMNS), serving.series_latest_key()).alias("r"))
    return last.select("event_date", "r.*").withColumn("table", F.lit("newest_ticks"))


def day_summaries(spark: SparkSession, scored: Sequence[Part]) -> DataFrame:
    """The panic index of each ticker on each date of ``scored`` in a few numbers and a sketch."""
    index = F.col("market_panic_index")
    return read_parts(spark, scored, SCORED).groupBy("asset_ticker", _date("fact_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("ticks"), F.min(index).alias("min_index"), F.max(index).alias("max_index"),
        F.kll_sketch_agg_double(index, SKETCH_SIZE).alias("index_sketch")).withColumn("table", F.lit("day_summaries"))


def dashboard_pages(spark: SparkSession, parts: Sequence[Part], new: Sequence[Part]) -> DataFrame:
    """The lines of all four pages in order, from the newest dates of the marts, the newest rows and the new posts."""
    def numbered(page: str, lines: DataFrame, order: Sequence[Column]) -> DataFrame:
        # At most a few hundred lines each.
        return lines.select(F.lit(page).alias("page"), F.row_number().over(Window.partitionBy(F.lit(page)).orderBy(*order)).alias("position"), *PAGE_COLUMNS[page])

    newest = read_parts(spark, of_table(parts, "newest_ticks"), NEWEST)
    card = newest.groupBy("asset_ticker").agg(F.max_by(F.struct(*marts.PANIC_COLUMNS), "fact_timestamp").alias("r")).select("r.*", F.lit(1).cast("long").alias("rn"))
    scored = of_table(parts, "scored_ticks")
    panic = read_parts(spark, lake.newest_parts(scored, serving.PANIC_FEED_ROWS), SCORED)
    volatile = read_parts(spark, lake.newest_parts(scored, serving.VOLATILITY_FEED_ROWS), SCORED)
    shown = page_lines(spark, parts, "sentiment").select(*PAGE_COLUMNS["sentiment"])
    posts = staged_rows(spark, of_table(new, POSTS, QUARANTINE[POSTS]), POSTS).select(*PAGE_COLUMNS["sentiment"])
    pages = [
        numbered("scorecard", card, [F.col("asset_ticker").asc_nulls_last()]),
        numbered("panic", serving.recent_panic(panic), serving.newest_first(serving.PANIC_FEED_SORT)),
        numbered("sentiment", serving.recent_sentiment(shown.unionByName(posts)), serving.newest_first(serving.SENTIMENT_FEED_SORT)),
        numbered("volatility", serving.recent_volatility(volatile), serving.newest_first(serving.VOLATILITY_FEED_SORT)),
    ]
    lines = read_parts(spark, [], PAGES)
    for page in pages:
        lines = lines.unionByName(page, allowMissingColumns=True)
    return lines.withColumn("table", F.lit("pages"))


def read_positions(spark: SparkSession, old: Sequence[Part], new: Sequence[Part]) -> DataFrame:
    """One past the last stored message of each topic partition."""
    messages = read_parts(spark, new, "topic string, kafka_partition int, kafka_offset long").filter("topic is not null")
    seen = messages.select("topic", "kafka_partition", (F.col("kafka_offset") + 1).alias("committed_offset"))
    return read_parts(spark, of_table(old, "consumer_positions"), POSITIONS).unionByName(seen).groupBy("topic", "kafka_partition").agg(
        F.max("committed_offset").alias("committed_offset")).withColumn("table", F.lit("consumer_positions"))


def apply_batch(rows: DataFrame, batch_id: int, root: str, chunks: int | None = None) -> None:
    """Take in one batch of ingest-log rows and publish everything that follows from it."""
    spark = rows.sparkSession
    done, old = lake.current(spark, root)
    if batch_id <= done:
        return
    new = write_parts(gated_rows(rows), root, batch_id, "timestamp")
    if not new:
        return
    landed = merge_parts(spark, [*old, *new], gated_rows(rows).drop("table", "event_date").schema, root, batch_id)
    passed = {name: of_table(new, name) for name in (PRICES, POSTS)}
    parts, contexts, dates = landed, {}, {p.event_date for own in passed.values() for p in own}
    tails = [merged_tails(spark, old, own, name, batch_id) for name, own in passed.items() if own]
    if tails:
        written = write_parts(functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tails), root, batch_id)
        parts = [p for p in parts if (p.table, p.event_date) not in {part[:2] for part in written}] + written
    for name, own in passed.items():
        known = read_parts(spark, of_table(parts, f"{name}_tails"), _and(STAGED[name], "batch", LongType()))
        contexts[name] = day_contexts(known.withColumn("event_date", _date("fact_timestamp")), name)
        if own:
            changed = contexts[name].filter(F.exists("before", lambda row: row["batch"] == batch_id))
            dates |= {row.event_date for row in changed.select("event_date").distinct().collect()}
    if dates:
        own = {name: [p for p in of_table(parts, name) if p.event_date in dates] for name in (PRICES, POSTS)}
        days = {name: whole_days(staged_rows(spark, own[name], name), contexts[name], sorted(dates)) for name in own}
        if chunks is None and max(sum(p.rows for p in some) for some in own.values()) <= rolling.LEAST_CHUNK_ROWS:
            chunks = 1  # no series can need a cut
        scored = write_parts(scored_days(days[PRICES], days[POSTS], chunks), root, batch_id, "asset_ticker", "fact_timestamp")
        parts = [p for p in parts if p.table not in ("scored_ticks", "newest_ticks", "day_summaries") or p.event_date not in dates]
        parts += scored + write_parts(newest_of_days(spark, scored).unionByName(day_summaries(spark, scored), allowMissingColumns=True), root, batch_id)
    small = dashboard_pages(spark, parts, new).unionByName(read_positions(spark, old, new), allowMissingColumns=True)
    written = write_parts(small.withColumn("event_date", F.lit(None).cast("string")), root, batch_id)
    parts = [p for p in parts if p.table not in ("pages", "consumer_positions")] + written
    lake.publish(spark, root, batch_id, parts)


def topic_rows(messages: DataFrame) -> DataFrame:
    """Rows of the job from a stream of topic messages."""
    return ingest.ingest_log_rows(messages)


def landing_rows(spark: SparkSession, prices_path: str, posts_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the job from streams of both landing tables."""
    def stream(path: str, name: str) -> DataFrame:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return tables.landed_rows(reader, path, name).select(*schemas.LANDING[name].names).withColumn("route", F.lit(name))

    empty = topic_rows(spark.createDataFrame([], schemas.FEED_MESSAGES)).schema
    both = stream(prices_path, PRICES).unionByName(stream(posts_path, POSTS), allowMissingColumns=True)
    return both.select(*[F.col(f.name) if f.name in both.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in empty])


def start_live(rows: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, chunks: int | None = None) -> StreamingQuery:
    """Start the job on :func:`topic_rows` or :func:`landing_rows`; by default it takes a batch every five minutes."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, root, chunks)

    return (
        rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 minutes"})).start()
    )


def published_days(spark: SparkSession, root: str, table: str, since: str | None, until: str | None) -> list[Part]:
    """The published parts of a table from date ``since`` to ``until`` (ISO dates); rows without a date count as oldest."""
    parts = of_table(lake.current(spark, root)[1], table)
    return [p for p in parts if (since or "") <= (p.event_date or "") <= (until or "9")]


def published_mart(spark: SparkSession, root: str, name: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """A fact mart as published, of all dates or of those from ``since`` to ``until`` (ISO dates); other dates are not read."""
    columns = {"fact_market_panic_index": marts.PANIC_COLUMNS, "fact_market_anomalies": marts.ANOMALY_COLUMNS}[name]
    return read_parts(spark, published_days(spark, root, "scored_ticks", since, until), SCORED).select(*columns)


def panic_range(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Least and greatest panic index of all dates or some, from the dates' summaries; no mart is read."""
    days = read_parts(spark, published_days(spark, root, "day_summaries", since, until), SUMMARY)
    return days.agg(F.min("min_index").alias("min_index"), F.max("max_index").alias("max_index"))


def panic_distribution(spark: SparkSession, root: str, since: str | None = None, until: str | None = None) -> DataFrame:
    """Each ticker's number of ticks and its approximate median, 90th and 99th percentile of the panic index, from the same summaries."""
    days = read_parts(spark, published_days(spark, root, "day_summaries", since, until), SUMMARY)
    merged = days.groupBy("asset_ticker").agg(F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("index_sketch", SKETCH_SIZE).alias("sketch"))
    points = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.withColumn("p", points).select("asset_ticker", "ticks", *[F.col("p")[i].alias(f"p{n}") for i, n in enumerate((50, 90, 99))])


def page_lines(spark: SparkSession, parts: Sequence[Part], page: str) -> DataFrame:
    return read_parts(spark, of_table(parts, "pages"), PAGES).filter(F.col("page") == page).select("position", *PAGE_COLUMNS[page])


def published_page(spark: SparkSession, root: str, page: str) -> DataFrame:
    """The lines of a dashboard page with all its columns: 'scorecard', 'panic', 'sentiment' or 'volatility'."""
    return page_lines(spark, lake.current(spark, root)[1], page)


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All pages with one price and one value a line."""
    parts = of_table(lake.current(spark, root)[1], "pages")
    page = F.col("page")
    value = F.when(page == "volatility", F.col("rolling_volatility")).when(page == "sentiment", F.col("simulated_sentiment_score")).otherwise(
        F.col("market_panic_index"))
    return read_parts(spark, parts, PAGES).select(
        "page", "position", "fact_timestamp", "asset_ticker", F.coalesce("asset_price", "spot_price").alias("asset_price"), value.alias("page_value"))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row that the gate set aside, with the rules it breaks."""
    parts = lake.current(spark, root)[1]
    prices, posts = (read_parts(spark, of_table(parts, QUARANTINE[name]), _and(schemas.LANDING[name], "failed_rules", ArrayType(StringType()))) for name in (PRICES, POSTS))
    return prices.select(F.lit("stg_market_prices").alias("relation"), F.col("timestamp").alias("fact_timestamp"), F.col("ticker").alias("asset_ticker"), "failed_rules").unionByName(
        posts.select(F.lit("stg_sentiment").alias("relation"), F.col("timestamp").alias("fact_timestamp"), F.col("asset_tag").alias("asset_ticker"), "failed_rules"))


def commit_log(spark: SparkSession, root: str, group: str = CONSUMER) -> DataFrame:
    """Where the job goes on in each topic partition; published with the rows read up to there."""
    return read_parts(spark, of_table(lake.current(spark, root)[1], "consumer_positions"), POSITIONS).withColumn("consumer_group", F.lit(group))
