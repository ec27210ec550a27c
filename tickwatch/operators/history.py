"""Long-term views of the marts: price bars, anomaly incidents, who announces whom, and returns after panic.

Each first condenses ticks with grouped aggregates, which Spark combines before
it shuffles. Windows run over what is left, one row per ticker and minute, so a hot
ticker's share grows with the calendar and not with its trading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.functions.timecols import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div, floor_micros, micros_to_ntz, minute_floor, ntz_micros
from tickwatch.session import stored

BAR_MINUTES = (1, 60, 1440)
HORIZON_MINUTES = (5, 60, 1440)
INCIDENT_GAP_MINUTES = 5


def _named_and_timed() -> Column:
    return F.col("fact_timestamp").isNotNull() & (F.col("asset_ticker") != "")


def market_bars(panic: DataFrame, bar_minutes: Sequence[int] = BAR_MINUTES) -> DataFrame:
    """Price range, volume and peak panic per ticker and bar; exact repeats of a tick count once.

    ``panic`` is the panic mart with ``traded_volume``. Longer bars are put together from minutes.
    """
    ticks = panic.filter(_named_and_timed() & (F.col("asset_price") > 0)).groupBy(
        "asset_ticker", "fact_timestamp", "asset_price", "traded_volume"
    ).agg(F.max("market_panic_index").alias("peak_panic"))
    place = F.struct("fact_timestamp", "asset_price")
    minutes = ticks.groupBy("asset_ticker", minute_floor(F.col("fact_timestamp")).alias("minute")).agg(
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.max("asset_price").alias("high_price"),
        F.min("asset_price").alias("low_price"),
        F.sum(F.when(F.col("traded_volume") >= 0, F.col("traded_volume")).otherwise(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("ticks"),
        F.max("peak_panic").alias("peak_panic"),
    )
    start = floor_micros(ntz_micros(F.col("minute")), F.col("bar_minutes").cast("long") * MICROS_PER_MINUTE)
    bars = minutes.withColumn("bar_minutes", F.explode(F.array(*map(F.lit, bar_minutes)))).groupBy(
        "asset_ticker", "bar_minutes", micros_to_ntz(start).alias("bar_start")
    )
    return bars.agg(
        F.min("first")["asset_price"].alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("last")["asset_price"].alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("ticks").alias("ticks"),
        F.max("peak_panic").alias("peak_panic"),
    )


def anomaly_incidents(anomalies: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Runs of flagged ticks of one ticker with at most ``gap_minutes`` between neighbours.

    Flagged ticks of one minute always belong together, so they are merged first.
    """
    minutes = anomalies.filter(F.col("is_structural_anomaly") & _named_and_timed()).groupBy(
        "asset_ticker", minute_floor(F.col("fact_timestamp")).alias("minute")
    ).agg(
        F.min("fact_timestamp").alias("started_at"),
        F.max("fact_timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("flagged_ticks"),
        F.max("local_volatility_score").alias("peak_volatility"),
        F.min("asset_price").alias("low_price"),
        F.max("asset_price").alias("high_price"),
    )
    in_time = Window.partitionBy("asset_ticker").orderBy("minute")
    pause = ntz_micros(F.col("started_at")) - ntz_micros(F.lag("ended_at").over(in_time))
    begins = F.coalesce(pause > gap_minutes * MICROS_PER_MINUTE, F.lit(True)).cast("int")
    runs = minutes.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_time))
    return runs.groupBy("asset_ticker", "run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("flagged_ticks").alias("flagged_ticks"),
        F.max("peak_volatility").alias("peak_volatility"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
    ).drop("run")


def anomaly_contagion(incidents: DataFrame, minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """How often an incident of one ticker, the leader, is followed within ``minutes`` by one of another.

    One row per pair with such a case. ``lift`` compares the leader's share of followed incidents with that of
    all tickers but the follower. An incident meets only those of its own stretch of ``minutes`` and of the next, and
    a ticker has few incidents in one: the work grows with time and with the pairs that the result may list.
    """
    starts = stored(incidents.select("asset_ticker", "started_at"), "incident-starts")
    per_ticker = starts.groupBy("asset_ticker").agg(F.count(F.lit(1)).alias("leader_incidents"))
    total = per_ticker.agg(F.sum("leader_incidents")).first()[0] or 0
    span = minutes * MICROS_PER_MINUTE
    at = ntz_micros(F.col("started_at"))
    stretch = F.floor(at / span)
    leaders = starts.select(F.col("asset_ticker").alias("leader"), at.alias("led_at"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    followers = starts.select(F.col("asset_ticker").alias("follower"), at.alias("followed_at"), stretch.alias("stretch"))
    wait = F.col("followed_at") - F.col("led_at")
    cases = leaders.join(followers, "stretch").filter((wait > 0) & (wait <= span) & (F.col("leader") != F.col("follower")))
    pairs = cases.groupBy("leader", "follower").agg(F.count_distinct("led_at").alias("followed"))
    of_follower = per_ticker.select(F.col("asset_ticker").alias("follower"), F.col("leader_incidents").alias("own"))
    usual = F.sum("followed").over(Window.partitionBy("follower")) / (F.lit(total) - F.col("own"))
    return (
        pairs.join(per_ticker.withColumnRenamed("asset_ticker", "leader"), "leader").join(of_follower, "follower")
        .withColumn("follow_share", F.col("followed") / F.col("leader_incidents")).withColumn("usual_share", usual)
        .select("leader", "follower", "leader_incidents", "followed", "follow_share", "usual_share",
                (F.col("follow_share") / F.col("usual_share")).alias("lift"))
    )


def panic_forward_returns(panic: DataFrame, minutes: Sequence[int] = HORIZON_MINUTES) -> DataFrame:
    """Mean return from each reading to the first one ``minutes`` later, plain and weighted by panic.

    Readings of one time share their exit, and the sum of ``exit / price - 1`` over them
    needs only their count and the sum of ``1 / price``. For each horizon, exits are moved back in time by it, as they
    have fewer columns than readings. A reading's exit is then the next one of its hour, or the first of the next hour that has any.
    """
    price, weight = F.col("asset_price"), F.col("market_panic_index")
    times = stored(
        panic.filter(_named_and_timed() & (price > 0)).groupBy("asset_ticker", "fact_timestamp").agg(
            F.count(F.lit(1)).alias("readings"), F.sum(1 / price).alias("inverse"), F.sum(weight).alias("weight"),
            F.sum(weight / price).alias("weighted_inverse"), F.min(price).alias("lowest")),
        "readings").withColumn("at", ntz_micros(F.col("fact_timestamp"))).drop("fact_timestamp")
    horizons = sorted(set(minutes))
    exits = times.select("asset_ticker", "at", F.col("lowest").alias("exit"), F.explode(F.array(*map(F.lit, horizons))).alias("horizon_minutes"))
    exits = exits.withColumn("at", F.col("at") - F.col("horizon_minutes").cast("long") * MICROS_PER_MINUTE)
    both = times.drop("lowest").unionByName(exits, allowMissingColumns=True).withColumn("hour", floor_div(F.col("at"), MICROS_PER_HOUR))

    within = Window.partitionBy("asset_ticker", "hour").orderBy(F.col("at").desc())
    before = Window.partitionBy("asset_ticker").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    of_horizon = {m: F.when(F.col("horizon_minutes") == m, F.col("exit")) for m in horizons}
    hours = both.groupBy("asset_ticker", "hour").agg(
        *[F.min_by("exit", F.when(F.col("horizon_minutes") == m, F.col("at"))).alias(f"first_{m}") for m in horizons])
    later = hours.select("asset_ticker", "hour", *[F.last(f"first_{m}", ignorenulls=True).over(before).alias(f"later_{m}") for m in horizons])
    found = both.select("*", *[F.last(exit_price, ignorenulls=True).over(within).alias(f"next_{m}") for m, exit_price in of_horizon.items()])
    returns = F.explode(F.array(*[
        F.struct(F.lit(m).alias("horizon_minutes"), F.coalesce(f"next_{m}", f"later_{m}").alias("exit")) for m in horizons]))
    sums = ["readings", "inverse", "weight", "weighted_inverse"]
    found = (
        found.filter(F.col("readings").isNotNull()).join(later, ["asset_ticker", "hour"])
        .select("asset_ticker", *sums, returns.alias("found")).select("asset_ticker", *sums, "found.*").filter(F.col("exit").isNotNull())
    )
    exit_price = F.col("exit")
    return found.groupBy("asset_ticker", "horizon_minutes").agg(
        F.sum("readings").alias("readings"),
        (F.sum(exit_price * F.col("inverse") - F.col("readings")) / F.sum("readings")).alias("mean_return"),
        F.try_divide(F.sum(exit_price * F.col("weighted_inverse") - F.col("weight")), F.sum("weight")).alias("panic_weighted_return"),
    )
