"""Replay of the five-minute refresh schedule over the topic log.

At every trigger T (a whole multiple of five minutes since 1970 UTC, from the
first T at or after the earliest append to the first T at or after the
latest) the landed rows are those the ingest job lands from messages appended
at or before T. The gate verdict at T is whether none of those rows breaks a
staging rule. Rule failures only accumulate, so instead of re-running the gate
per trigger each landed row is checked once, counts are aggregated per
trigger bucket, and running sums over the (short) list of triggers give every
trigger's counts and verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.timecols import MICROS_PER_MINUTE, instant_ceil
from tickwatch.operators import quality
from tickwatch.schemas import PRICE_TOPIC
from tickwatch.session import stored
from tickwatch.sources import feed

TRIGGER_MINUTES = 5


def _fails_any(df: DataFrame, rules: list[quality.Rule]):
    cond = F.lit(False)
    for rule in rules:
        cond = cond | rule.failing(df)
    return cond


def gate_timeline(messages: DataFrame, trigger_minutes: int = TRIGGER_MINUTES) -> DataFrame:
    """Per trigger: landed price and post rows so far, and whether the gate passes on them."""
    step = trigger_minutes * MICROS_PER_MINUTE
    decoded = feed.decode(messages)
    is_price = F.col("topic") == PRICE_TOPIC
    landed = decoded.filter(F.col("outcome") == "landed")
    # Both feeds in one pass, under staging column names (the other feed's columns are null).
    staged = landed.select(
        instant_ceil(F.col("broker_ts"), step).alias("trigger_time"),
        is_price.alias("_is_price"),
        F.col("timestamp").alias("fact_timestamp"),
        F.when(is_price, F.col("ticker")).otherwise(F.col("asset_tag")).alias("asset_ticker"),
        F.col("price").alias("asset_price"),
        F.col("volume").alias("traded_volume"),
        F.col("text_payload").alias("raw_text"),
        F.col("sentiment_score").alias("simulated_sentiment_score"),
    )
    bad = F.when(
        F.col("_is_price"), _fails_any(staged, quality.STAGING_PRICE_RULES)
    ).otherwise(_fails_any(staged, quality.STAGING_SENTIMENT_RULES))
    per_bucket = staged.groupBy("trigger_time").agg(
        F.count_if(F.col("_is_price")).alias("m"),
        F.count_if(~F.col("_is_price")).alias("s"),
        F.count_if(bad).alias("bad"),
    )
    extent = messages.agg(
        instant_ceil(F.min("broker_ts"), step).alias("first"),
        instant_ceil(F.max("broker_ts"), step).alias("last"),
    )
    triggers = extent.select(
        F.explode(
            F.sequence("first", "last", F.expr(f"INTERVAL {trigger_minutes} MINUTES"))
        ).alias("trigger_time")
    )
    joined = triggers.join(per_bucket, "trigger_time", "left").na.fill(0, ["m", "s", "bad"])
    # One row per trigger (a week is about two thousand rows), so a single ordered
    # window for the running sums is small.
    running = Window.partitionBy(F.lit(0)).orderBy("trigger_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.select(
        "trigger_time",
        F.sum("m").over(running).cast("long").alias("market_rows"),
        F.sum("s").over(running).cast("long").alias("sentiment_rows"),
        (F.sum("bad").over(running) == 0).alias("passed"),
    )


_TICK_KEY = ["asset_ticker", "fact_timestamp", "asset_price", "traded_volume"]


def _landed_staging(decoded: DataFrame, cutoff=None) -> tuple[DataFrame, DataFrame]:
    rows = decoded.filter(F.col("outcome") == "landed")
    if cutoff is not None:
        rows = rows.filter(F.col("broker_ts") <= cutoff)
    prices = rows.filter(F.col("topic") == PRICE_TOPIC).select(
        F.col("timestamp").alias("fact_timestamp"),
        F.col("ticker").alias("asset_ticker"),
        F.col("price").alias("asset_price"),
        F.col("volume").alias("traded_volume"),
    )
    posts = rows.filter(F.col("topic") != PRICE_TOPIC).select(
        F.col("timestamp").alias("fact_timestamp"),
        F.col("asset_tag").alias("asset_ticker"),
        F.col("text_payload").alias("raw_text"),
        F.col("sentiment_score").alias("simulated_sentiment_score"),
        F.col("source").alias("analytics_source"),
    )
    return prices, posts


def halfway_trigger(messages: DataFrame, trigger_minutes: int = TRIGGER_MINUTES):
    """The refresh trigger halfway through the topic log (a default 'earlier refresh')."""
    step = trigger_minutes * MICROS_PER_MINUTE
    row = messages.agg(
        ((F.unix_micros(F.min("broker_ts")) + F.unix_micros(F.max("broker_ts"))) / 2)
        .cast("long").alias("mid")
    ).first()
    if row["mid"] is None:
        return None
    mid = int(row["mid"])
    return mid + (-mid) % step


def late_row_restatements(messages: DataFrame, earlier_micros: int | None = None) -> DataFrame:
    """Panic-mart values that changed between an earlier refresh and the final one.

    The earlier refresh is the mart over the rows landed from messages appended
    at or before the trigger ``earlier_micros`` (epoch microseconds; default:
    the trigger halfway through the log); the final one uses every landed row.
    Late ticks change the drop of the next tick and up to four volatility
    rows; late posts change rolling scores and so whole minutes of ticks.

    The two marts are compared as multisets of (ticker, time, price, volume,
    index): each output row is one such value with its row count in either
    mart, kept where the counts differ and a value of the tick went away. A
    changed tick therefore shows its old value (present earlier, gone later) and
    its new one; a tick that was only delivered again is left out. Only grouped counts and joins on the
    full key are used, so repeated ticks never gather in one task.
    """
    from tickwatch.operators import marts

    decoded = stored(feed.decode(messages), "decoded")
    if earlier_micros is None:
        earlier_micros = halfway_trigger(messages)
    cutoff = F.timestamp_micros(F.lit(earlier_micros))

    def mart(prices: DataFrame, posts: DataFrame) -> DataFrame:
        return marts.strip_position(
            marts.panic_rows(
                marts.tick_series(prices, rolling_stats=False),
                marts.minute_sentiment(posts),
            )
        )

    key = _TICK_KEY + ["market_panic_index"]
    early = mart(*_landed_staging(decoded, cutoff)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("earlier_rows")
    )
    final = mart(*_landed_staging(decoded)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("final_rows")
    )
    diff = early.join(final, [early[c].eqNullSafe(final[c]) for c in key], "full_outer").select(
        *[F.coalesce(early[c], final[c]).alias(c) for c in key],
        F.coalesce(F.col("earlier_rows"), F.lit(0)).alias("earlier_rows"),
        F.coalesce(F.col("final_rows"), F.lit(0)).alias("final_rows"),
    ).filter(F.col("earlier_rows") != F.col("final_rows"))
    diff = stored(diff, "restatements")
    changed = diff.filter(F.col("earlier_rows") > F.col("final_rows")).select(
        *[F.col(c).alias(f"_{c}") for c in _TICK_KEY]
    ).distinct()
    kept = diff.join(changed, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _TICK_KEY], "left_semi")
    return kept.select(
        F.timestamp_micros(F.lit(earlier_micros)).alias("earlier_refresh"),
        *key,
        F.col("earlier_rows").cast("long").alias("earlier_rows"),
        F.col("final_rows").cast("long").alias("final_rows"),
    )
