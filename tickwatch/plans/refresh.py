"""Gated refresh: check one snapshot of the landing tables, then publish or quarantine.

Publishing layout below a mart root::

    runs/<run_id>/dim_assets/                 Parquet
    runs/<run_id>/fact_market_panic_index/    Parquet, split by event date
    runs/<run_id>/fact_market_anomalies/      Parquet, split by event date
    _published/run_id=<run_id>/               one-row commit marker, written last
    quarantine_report/                        appended on every failed gate
    quarantined_rows/                         the failing rows of every failed gate

A run writes its three marts into a fresh folder and only then writes its
commit marker, so readers (``published_mart``) see all three marts of one run
or none of it; a failed or interrupted run leaves the previous marts current.
Nothing is deleted. The gate and the marts use the same DataFrames, whose
file listings are fixed when they are created, so rows that land meanwhile
reach neither the gate nor the marts of this run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwatch.operators import marts, quality, staging

MART_NAMES = ("dim_assets", "fact_market_panic_index", "fact_market_anomalies")

GATE_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("published", T.BooleanType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("relation", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("failing_rows", T.LongType()),
    T.StructField("market_rows", T.LongType()),
    T.StructField("sentiment_rows", T.LongType()),
])


@dataclass
class RefreshResult:
    run_id: str
    published: bool
    gate: DataFrame
    quarantine: DataFrame
    error: str | None = None


def build_marts(
    stg_prices: DataFrame,
    stg_posts: DataFrame,
    chunks: int | None = None,
) -> dict[str, DataFrame]:
    """The three marts as lazy DataFrames sharing one tick-series computation.

    The tick series (rolling mean, deviation, prior price) feeds both fact
    marts; it is persisted (memory and disk, recomputable from lineage if an
    executor is lost) so the window runs once. Call :func:`release` after use.
    """
    ticks = marts.tick_series(stg_prices, chunks).persist(StorageLevel.MEMORY_AND_DISK)
    minutes = marts.minute_sentiment(stg_posts, chunks)
    return {
        "dim_assets": marts.dim_assets(stg_prices),
        "fact_market_panic_index": marts.strip_position(
            marts.panic_rows(ticks, minutes)
        ).select(*marts.PANIC_COLUMNS),
        "fact_market_anomalies": marts.anomalies_from_series(ticks).select(*marts.ANOMALY_COLUMNS),
        "_ticks": ticks,
    }


def release(built: dict[str, DataFrame]) -> None:
    ticks = built.get("_ticks")
    if ticks is not None:
        ticks.unpersist()


def write_marts(built: dict[str, DataFrame], mart_root: str, run_id: str) -> None:
    """Write the marts of a run, the fact marts by event date; rows of a date lie together in few files."""
    for name in MART_NAMES:
        mart, path = built[name], f"{mart_root}/runs/{run_id}/{name}"
        if "fact_timestamp" in mart.columns:
            dated = mart.withColumn("event_date", F.to_date("fact_timestamp").cast("string"))
            dated.repartitionByRange("event_date", "asset_ticker", "fact_timestamp").write.partitionBy("event_date").parquet(path)
        else:
            mart.write.parquet(path)


def commit_run(spark: SparkSession, mart_root: str, run_id: str) -> None:
    """Write the run's commit marker; from now on readers see this run's marts."""
    now = _dt.datetime.now(_dt.timezone.utc)
    marker = spark.createDataFrame(
        [(run_id, now)], "run_id string, published_at timestamp"
    )
    marker.write.mode("errorifexists").parquet(f"{mart_root}/_published/run_id={run_id}")


def published_runs(spark: SparkSession, mart_root: str) -> DataFrame:
    return spark.read.schema("published_at timestamp, run_id string").parquet(
        f"{mart_root}/_published"
    )


def current_run(spark: SparkSession, mart_root: str) -> str | None:
    """The newest committed run id, or None before the first publish."""
    try:
        row = published_runs(spark, mart_root).orderBy(
            F.col("published_at").desc(), F.col("run_id").desc()
        ).select("run_id").first()
    except Exception as exc:  # no marker folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row[0]


def published_mart(
    spark: SparkSession, mart_root: str, name: str, since: str | None = None, until: str | None = None
) -> DataFrame:
    """Read mart ``name`` of the newest committed run.

    Of a fact mart, ``since`` and ``until`` (ISO dates) choose event dates; files of other dates are not read.
    """
    run_id = current_run(spark, mart_root)
    if run_id is None:
        raise FileNotFoundError(f"no published marts below {mart_root}")
    mart = spark.read.parquet(f"{mart_root}/runs/{run_id}/{name}")
    if since:
        mart = mart.filter(F.col("event_date") >= F.lit(since))
    if until:
        mart = mart.filter(F.col("event_date") <= F.lit(until))
    return mart.drop("event_date")


def store_report(report: DataFrame, path: str, run_id: str, error: str | None = None) -> None:
    """Append the report of a failed gate to the quarantine table at ``path``; earlier reports stay."""
    report.select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("reported_at"), "*", F.lit(error).cast("string").alias("error"),
    ).write.mode("append").parquet(path)


def stored_report(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """The report that a run appended to the quarantine table."""
    columns = T.StructType([T.StructField("run_id", T.StringType()), *QUARANTINE_SCHEMA])
    return spark.read.schema(columns).parquet(path).filter(F.col("run_id") == run_id).drop("run_id")


def gate_rules() -> list[tuple[str, str]]:
    """Relation and name of every rule of the gate."""
    return [("stg_market_prices", r.name) for r in quality.STAGING_PRICE_RULES] + [
        ("stg_sentiment", r.name) for r in quality.STAGING_SENTIMENT_RULES
    ]


def passed_gate(spark: SparkSession) -> DataFrame:
    """The report of a gate that published."""
    return spark.createDataFrame([(rel, rule, 0, True, True) for rel, rule in gate_rules()], GATE_SCHEMA)


def gated_refresh(
    spark: SparkSession,
    raw_prices: Callable[[], DataFrame],
    raw_posts: Callable[[], DataFrame],
    mart_root: str,
    run_id: str | None = None,
    chunks: int | None = None,
) -> RefreshResult:
    """Gate one snapshot and publish all three marts, or append a quarantine report.

    ``raw_prices`` and ``raw_posts`` open the landing tables. An empty relation passes its rules. A read or evaluation error is not an
    empty relation: it fails the gate and is quarantined with null counts.
    """
    run_id = run_id or f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    error = None
    try:
        stg_prices = staging.stg_market_prices(raw_prices())
        stg_posts = staging.stg_sentiment(raw_posts())
        report = quality.gate_report(stg_prices, stg_posts, with_rows=True).collect()
        rows_of = {r["relation"]: r["relation_rows"] for r in report}
        counts = rows_of["stg_market_prices"], rows_of["stg_sentiment"]
        gate_rows = [tuple(r)[:5] for r in report]
    except Exception as exc:  # a read error must fail the gate, not pass it
        error = f"{type(exc).__name__}: {str(exc)[:500]}"
        gate_rows = [(rel, rule, None, False, False) for rel, rule in gate_rules()]
        counts = (None, None)
    gate_rows = [tuple(r) for r in gate_rows]
    published = error is None and all(r[3] for r in gate_rows)
    gate = spark.createDataFrame(gate_rows, GATE_SCHEMA)
    failed = [(r[0], r[1], r[2], counts[0], counts[1]) for r in gate_rows if not r[3]]
    quarantine = spark.createDataFrame(failed, QUARANTINE_SCHEMA)
    if published:
        built = build_marts(stg_prices, stg_posts, chunks)
        try:
            write_marts(built, mart_root, run_id)
        finally:
            release(built)
        commit_run(spark, mart_root, run_id)
    else:
        store_report(quarantine, f"{mart_root}/quarantine_report", run_id, error)
        if error is None:
            quality.quarantined_rows(stg_prices, stg_posts).select(
                F.lit(run_id).alias("run_id"), "*"
            ).write.mode("append").parquet(f"{mart_root}/quarantined_rows")
    return RefreshResult(run_id, published, gate, quarantine, error)


def quarantine_report(stg_prices: DataFrame, stg_posts: DataFrame, raw_prices: DataFrame,
                      raw_posts: DataFrame) -> DataFrame:
    """The report a failed gate stores (no rows when the gate passes).

    The two landing row counts are scalars, counted once and attached as literals.
    """
    gate = quality.gate_report(stg_prices, stg_posts).filter(~F.col("passed"))
    market_rows = raw_prices.count()
    sentiment_rows = raw_posts.count()
    return gate.select(
        "relation",
        "rule",
        "failing_rows",
        F.lit(market_rows).cast("long").alias("market_rows"),
        F.lit(sentiment_rows).cast("long").alias("sentiment_rows"),
    )


def build_models(
    spark: SparkSession,
    raw_prices: DataFrame,
    raw_posts: DataFrame,
    mart_root: str,
    chunks: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Build every model without a gate: views registered, marts replaced.

    Staging and intermediate relations are registered as temporary views
    under their names. The marts are published like a gated refresh (a new
    run folder, then its commit marker), so the new marts replace the earlier
    ones for every reader at once and nothing is deleted. Returns one row per
    relation with its kind and row count (marts counted as written).
    """
    run_id = run_id or f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    stg_prices = staging.stg_market_prices(raw_prices)
    stg_posts = staging.stg_sentiment(raw_posts)
    built = build_marts(stg_prices, stg_posts, chunks)
    views = {
        "stg_market_prices": stg_prices,
        "stg_sentiment": stg_posts,
        "int_volatility": built["_ticks"].select(
            *marts.STG_PRICE_COLUMNS, "rolling_avg_price", "rolling_price_volatility"
        ),
        "int_sentiment_scores": marts.int_sentiment_scores(stg_posts, chunks),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        write_marts(built, mart_root, run_id)
        commit_run(spark, mart_root, run_id)
        # Seven counts, taken while the shared tick series is still cached.
        rows = [
            (name, "view", spark.table(name).count()) for name in views
        ] + [
            (name, "table", published_mart(spark, mart_root, name).count()) for name in MART_NAMES
        ]
    finally:
        release(built)
    return spark.createDataFrame(rows, "relation string, kind string, row_count long")
