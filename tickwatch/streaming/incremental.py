"""Incremental panic mart: rewrite only the event dates that new rows change.

The landing tables are read as file streams. For each micro-batch:

1. The new files and the earliest date in them come from the batch itself. Rows
   of these files are flagged in a fresh read of each landing table.
2. Only rows dated on or after the earliest new row's date are read. Their
   frame context, the last four rows of each ticker before that date, comes
   from the stored per-date tails (four rows per ticker and date, written with
   every update), so older landing rows are not read again; the first update
   computes the tails from the landing tables.
3. A row is *affected* when its five-row frame holds a new row: a late tick
   changes up to four later volatility rows and the next tick's drop; a late
   post changes up to four later rolling scores and so every tick of their
   minutes. The affected event dates of both feeds are collected (one row per
   date, a short list).
4. The panic mart is recomputed over the rows read in step 2 and only the
   affected dates are written, as a new version folder partitioned by date.
5. A new manifest (event date -> version folder, plus the new tails folder) is
   written last; it is the atomic publish step. Readers (:func:`published_panic`) follow the newest
   manifest, so they see each update whole or not at all.

A manifest is keyed by micro-batch id, so a replayed batch after a restart is
skipped, and nothing is ever deleted: superseded versions stay on storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwatch.operators import marts, rolling
from tickwatch.session import stored
from tickwatch.sources import tables

_NULL_DATE = "__HIVE_DEFAULT_PARTITION__"


def _read(spark: SparkSession, path: str, name: str, new_files: DataFrame) -> DataFrame:
    raw = tables.landed_rows(spark.read, path, name).withColumn("_file", F.col("_metadata.file_path"))
    new = new_files.filter(F.col("relation") == name).select(F.col("file").alias("_file"), F.lit(True).alias("_new"))
    return raw.join(new, "_file", "left").withColumn("_is_new", F.coalesce("_new", F.lit(False))).drop("_file", "_new")


def _stage_prices(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("timestamp").alias("fact_timestamp"),
        F.col("ticker").alias("asset_ticker"),
        F.col("price").alias("asset_price"),
        F.col("volume").alias("traded_volume"),
        "_is_new",
    )


def _stage_posts(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("timestamp").alias("fact_timestamp"),
        F.col("asset_tag").alias("asset_ticker"),
        F.col("text_payload").alias("raw_text"),
        F.col("sentiment_score").alias("simulated_sentiment_score"),
        F.col("source").alias("analytics_source"),
        "_is_new",
    )


def _date(df: DataFrame):
    return F.to_date(F.col("fact_timestamp"))


def _midnight(date) -> Column:
    """The start of a date, in a form that filters reach the scan with."""
    return F.lit(f"{date.isoformat()} 00:00:00").cast("timestamp_ntz")


def _from_date(stg: DataFrame, order, first_date, tails: DataFrame | None) -> DataFrame:
    """Rows dated on or after ``first_date`` (null times too) plus four rows of context per ticker.

    The context comes from the stored per-date tails when there are any (a
    table of four rows per ticker and date), otherwise from the older rows.
    """
    if first_date is None:
        keep = stg.filter(F.col("fact_timestamp").isNull())
    else:
        keep = stg.filter(F.col("fact_timestamp").isNull() | (F.col("fact_timestamp") >= _midnight(first_date)))
    if tails is not None:
        older = tails if first_date is None else tails.filter(F.col("event_date") < F.lit(first_date.isoformat()))
        before = older.drop("event_date").withColumn("_is_new", F.lit(False))
    elif first_date is None:
        before = stg.filter(F.col("fact_timestamp").isNotNull())
    else:
        before = stg.filter(F.col("fact_timestamp") < _midnight(first_date))
    w = Window.partitionBy("asset_ticker").orderBy(*rolling.descending(order))
    context = before.withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= rolling.DEFAULT_LOOKBACK
    ).drop("_r")
    return keep.unionByName(context.select(*keep.columns))


def _tails_by_date(stg: DataFrame, order) -> DataFrame:
    """The last four rows of every (ticker, event date): the context any later date can need."""
    dated = stg.filter(F.col("fact_timestamp").isNotNull()).withColumn(
        "event_date", F.to_date(F.col("fact_timestamp")).cast("string")
    )
    w = Window.partitionBy("asset_ticker", "event_date").orderBy(*rolling.descending(order))
    return dated.withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= rolling.DEFAULT_LOOKBACK
    ).drop("_r")


def _next_tails(
    stg: DataFrame, order, first_date, tails: DataFrame | None, columns: list[str]
) -> DataFrame:
    """Tails after this update: stored tails before ``first_date``, recomputed ones from it on."""
    staged = stg.select(*columns)
    if first_date is None:
        return tails if tails is not None else _tails_by_date(staged, order)
    recent = _tails_by_date(staged.filter(F.col("fact_timestamp") >= _midnight(first_date)), order)
    if tails is not None:
        kept = tails.filter(F.col("event_date") < F.lit(first_date.isoformat()))
    else:
        kept = _tails_by_date(staged.filter(F.col("fact_timestamp") < _midnight(first_date)), order)
    return kept.unionByName(recent)


def _affected_dates(stg: DataFrame, order, chunks: int | None) -> DataFrame:
    def compute(w):
        frame = w.rowsBetween(-rolling.DEFAULT_LOOKBACK, 0)
        return {"_touched": F.max(F.col("_is_new").cast("int")).over(frame)}

    flagged = rolling.rolling_apply(
        stg, "asset_ticker", order, compute, chunks
    )
    return flagged.filter(F.col("_touched") == 1).select(_date(flagged).alias("event_date")).distinct()


def _manifest_path(mart_root: str) -> str:
    return f"{mart_root}/_manifests"


_MANIFEST_SCHEMA = "event_date string, version string, batch_id long, context string"
_TICK_TAILS_SCHEMA = (
    "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, traded_volume double, "
    "event_date string"
)
_POST_TAILS_SCHEMA = (
    "fact_timestamp timestamp_ntz, asset_ticker string, raw_text string, "
    "simulated_sentiment_score double, analytics_source string, event_date string"
)


def _manifests(spark: SparkSession, mart_root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(_manifest_path(mart_root))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _latest_manifest(
    spark: SparkSession, mart_root: str
) -> tuple[int | None, list[tuple[str, str]], str | None]:
    """(batch id, [(event date, version folder)], context folder) of the newest manifest."""
    manifests = _manifests(spark, mart_root)
    if manifests is None:
        return None, [], None
    last = manifests.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None, [], None
    rows = manifests.filter(F.col("batch_id") == last).collect()
    entries = [(r["event_date"], r["version"]) for r in rows if r["version"] is not None]
    context = next((r["context"] for r in rows if r["context"] is not None), None)
    return last, entries, context


def update_once(
    spark: SparkSession,
    prices_path: str,
    posts_path: str,
    mart_root: str,
    batch_id: int,
    new_rows: DataFrame,
    chunks: int | None = None,
) -> None:
    """Apply one batch of new landing rows to the published panic mart.

    ``new_rows`` has the ``relation``, ``file`` and event ``date`` of each.
    """
    manifests = _manifests(spark, mart_root)
    if manifests is not None and manifests.filter(F.col("batch_id") == batch_id).limit(1).count():
        return
    new_files = stored(new_rows.groupBy("relation", "file").agg(F.min("date").alias("date")), "new-files")
    found = new_files.agg(F.min("date").alias("first"), F.count(F.lit(1)).alias("files")).first()
    if not found["files"]:
        return
    first = found["first"]
    ticks = _stage_prices(_read(spark, prices_path, "raw_market_prices", new_files))
    posts = _stage_posts(_read(spark, posts_path, "raw_sentiment", new_files))

    _, current, context = _latest_manifest(spark, mart_root)
    tick_tails = post_tails = None
    if context is not None:
        tick_tails = spark.read.schema(_TICK_TAILS_SCHEMA).parquet(f"{context}/ticks")
        post_tails = spark.read.schema(_POST_TAILS_SCHEMA).parquet(f"{context}/posts")
    recent_ticks = _from_date(ticks, marts.TICK_ORDER, first, tick_tails)
    recent_posts = _from_date(posts, marts.POST_ORDER, first, post_tails)
    affected = _affected_dates(recent_ticks, marts.TICK_ORDER, chunks).unionByName(
        _affected_dates(recent_posts, marts.POST_ORDER, chunks)
    ).distinct()
    dates = [r[0] for r in affected.collect()]
    date_text = [None if d is None else d.isoformat() for d in dates]

    stg_ticks = recent_ticks.drop("_is_new")
    stg_posts = recent_posts.drop("_is_new")
    panic = marts.strip_position(
        marts.panic_rows(
            marts.tick_series(stg_ticks, chunks, rolling_stats=False),
            marts.minute_sentiment(stg_posts, chunks),
        )
    ).select(*marts.PANIC_COLUMNS)
    day = F.to_date(F.col("fact_timestamp")).cast("string")
    wanted = [d for d in date_text if d is not None]
    keep = day.isin(wanted) if wanted else F.lit(False)
    if None in date_text:
        keep = keep | day.isNull()
    version = f"{mart_root}/versions/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    out = panic.filter(keep).withColumn("event_date", day)
    # Rows of a date lie together, so that each date gets few files.
    out.repartitionByRange("event_date", "asset_ticker", "fact_timestamp").write.mode("errorifexists").partitionBy(
        "event_date"
    ).parquet(version)
    # Dates that received rows: a short list, one row per date.
    published = spark.read.schema(f"{marts_schema()}, event_date string").parquet(version)
    written = {r[0] for r in published.select("event_date").distinct().collect()}
    # Per-date tails for later updates: four rows per ticker and date, all dates.
    context_dir = f"{mart_root}/_context/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    _next_tails(ticks, marts.TICK_ORDER, first, tick_tails, marts.STG_PRICE_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(f"{context_dir}/ticks")
    _next_tails(posts, marts.POST_ORDER, first, post_tails, marts.STG_POST_COLUMNS).write.mode(
        "errorifexists"
    ).parquet(f"{context_dir}/posts")
    replaced = set(date_text)
    rows = [(d, v) for d, v in current if (None if d == _NULL_DATE else d) not in replaced]
    rows += [(_NULL_DATE if d is None else d, version) for d in written]
    manifest_rows = [(d, v, batch_id, context_dir) for d, v in rows] or [(None, None, batch_id, context_dir)]
    manifest = spark.createDataFrame(manifest_rows, _MANIFEST_SCHEMA)
    # The manifest is written last: it publishes the new dates and the new tails together.
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{_manifest_path(mart_root)}/batch={batch_id:012d}"
    )


def published_panic(spark: SparkSession, mart_root: str) -> DataFrame:
    """The panic mart as of the newest manifest."""
    _, entries, _ = _latest_manifest(spark, mart_root)
    empty = spark.createDataFrame([], marts_schema())
    if not entries:
        return empty
    paths = [f"{version}/event_date={date}" for date, version in entries]
    return spark.read.schema(marts_schema()).parquet(*paths).select(*marts.PANIC_COLUMNS)


def marts_schema() -> str:
    return (
        "fact_timestamp timestamp_ntz, asset_ticker string, asset_price double, "
        "market_panic_index double, social_sentiment_score double"
    )


def start_incremental(
    spark: SparkSession,
    prices_path: str,
    posts_path: str,
    mart_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    chunks: int | None = None,
) -> StreamingQuery:
    """Start the incremental query over both landing tables' file streams.

    To follow what the ingest job lands, give its ingest log as both paths.
    """

    def stream(path: str, name: str) -> DataFrame:
        reader = spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return tables.landed_rows(reader, path, name).select(
            F.lit(name).alias("relation"), F.col("_metadata.file_path").alias("file"), F.to_date("timestamp").alias("date")
        )

    rows = stream(prices_path, "raw_market_prices").unionByName(stream(posts_path, "raw_sentiment"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        update_once(batch.sparkSession, prices_path, posts_path, mart_root, batch_id, batch, chunks)

    writer = rows.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
