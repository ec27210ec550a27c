"""Warnings of price falls: how likely each ticker is to drop within minutes, learnt from past ticks and posts.

A reading *fell* if a later one of its ticker, at most ``WARNING_MINUTES`` after it, lies more than ``FALL`` below it.
Time is cut into blocks as long as the warning. What follows a reading within the warning is then the rest of its own
block and the start of the next, so two running minima find it. No frame grows with trading, and a hot ticker is spread
over as many tasks as it has blocks.

The model is a logistic regression over a few signals. It is stored as a table of weights, and judging a tick is
one expression in the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.functions.timecols import MICROS_PER_MINUTE, floor_div, micros_to_ntz, minute_floor, ntz_micros
from tickwatch.session import stored

WARNING_MINUTES = 5
FALL = 0.02
TRAINING_SHARE = (7, 10)
# The weights are drawn towards zero as if by this many readings, which matters only where few teach.
CAUTION = 20
# Whole blocks before a reading's own that its short and its long memory cover.
MEMORIES = {"near": 2, "far": 12}
_BLOCK = WARNING_MINUTES * MICROS_PER_MINUTE
_SUMS = ("ticks", "level", "squares")
_INTERCEPT = "intercept"


@dataclass(frozen=True)
class FallModel:
    """Weights by signal; ``share`` is the share of falls among the readings that it learnt from."""

    weights: dict[str, float]
    share: float | None
    readings: int


def price_readings(prices: DataFrame) -> DataFrame:
    """Staged ticks with a time, a ticker and a positive price; repeats stay."""
    return prices.filter(F.col("fact_timestamp").isNotNull() & (F.col("asset_ticker") != "") & (F.col("asset_price") > 0)).select(
        "fact_timestamp", "asset_ticker", "asset_price")


def _blocks(readings: DataFrame, posts: DataFrame) -> DataFrame:
    """Per ticker and block with readings: sums over the whole blocks before it, of both memories."""
    level, score = F.ln("asset_price"), F.col("simulated_sentiment_score")
    block = floor_div(ntz_micros(F.col("fact_timestamp")), _BLOCK).alias("block")
    traded = readings.groupBy("asset_ticker", block).agg(
        F.count(F.lit(1)).alias("ticks"), F.sum(level).alias("level"), F.sum(level * level).alias("squares"))
    told = posts.filter(F.col("fact_timestamp").isNotNull() & score.between(-1, 1)).groupBy("asset_ticker", block).agg(
        F.count(F.lit(1)).alias("posts"), F.sum(score).alias("mood"))
    series = Window.partitionBy("asset_ticker").orderBy("block")
    sums = [
        F.coalesce(F.sum(name).over(series.rangeBetween(-blocks, -1)), F.lit(0)).alias(f"{memory}_{name}")
        for memory, blocks in MEMORIES.items() for name in (*_SUMS, "posts", "mood")
    ]
    both = traded.join(told, ["asset_ticker", "block"], "full")
    return both.select("asset_ticker", "block", "ticks", *sums).filter(F.col("ticks").isNotNull()).drop("ticks")


def with_signals(readings: DataFrame, posts: DataFrame) -> DataFrame:
    """Each reading with ``fell`` (null if nothing follows in time) and what was known at its time.

    Posts count from the end of their block on.
    """
    at, price = ntz_micros(F.col("fact_timestamp")), F.col("asset_price")
    # Each price stands in its own block, and once more in the one before, at the first time whose warning covers it.
    shown = readings.select("asset_ticker", "asset_price", at.alias("at"), F.explode(F.array(F.lit(False), F.lit(True))).alias("ahead"))
    shown = shown.select("asset_ticker", "asset_price", "ahead", F.when(F.col("ahead"), F.col("at") - _BLOCK).otherwise(F.col("at")).alias("at"))
    shown = shown.withColumn("block", floor_div(F.col("at"), _BLOCK))
    own = F.when(~F.col("ahead"), price)
    block = Window.partitionBy("asset_ticker", "block")
    so_far, rest = block.orderBy("at"), block.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    running = shown.select(
        "asset_ticker", "asset_price", "at", "block", "ahead",
        F.least(F.min(F.when(F.col("ahead"), price)).over(so_far), F.min(own).over(rest)).alias("later"),
        F.count(own).over(so_far).alias("ticks"), F.sum(F.ln(own)).over(so_far).alias("level"),
        F.sum(F.ln(own) * F.ln(own)).over(so_far).alias("squares")).filter(~F.col("ahead"))
    sums = [(F.col(f"{memory}_{name}") + F.col(name)).alias(f"{memory}_{name}") for memory in MEMORIES for name in _SUMS]
    told = [f"{memory}_{name}" for memory in MEMORIES for name in ("posts", "mood")]
    known = running.join(_blocks(readings, posts), ["asset_ticker", "block"]).select("asset_ticker", "asset_price", "at", "later", *sums, *told)
    return known.select(
        micros_to_ntz(F.col("at")).alias("fact_timestamp"), "asset_ticker", "asset_price",
        (F.col("later") < (1 - FALL) * price).alias("fell"),
        *[_finite(signal).alias(name) for name, signal in _signals().items()])


def _finite(signal: Column) -> Column:
    """Prices can be so large or small that a signal is no number; it then says nothing."""
    return F.when(F.isnan(signal) | signal.isNull(), 0.0).otherwise(signal.cast("double"))


def _signals() -> dict[str, Column]:
    """What the model weighs, each within narrow bounds."""
    signals = {}
    for memory in MEMORIES:
        ticks, level, squares, posts, mood = [F.col(f"{memory}_{name}") for name in (*_SUMS, "posts", "mood")]
        mean = level / ticks
        spread = F.sqrt(F.greatest(squares / ticks - mean * mean, F.lit(0.0)))
        rise = F.ln("asset_price") - mean
        signals |= {
            f"{memory}_rise": F.greatest(F.least(rise, F.lit(0.1)), F.lit(-0.1)),
            f"{memory}_relative_rise": F.greatest(F.least(rise / (spread + FALL / 4), F.lit(3.0)), F.lit(-3.0)),
            f"{memory}_calm": F.greatest(-F.ln(spread + FALL / 4), F.lit(0.0)),
            f"{memory}_pace": F.ln(ticks),
            f"{memory}_single": (ticks == 1).cast("double"),
            f"{memory}_mood": mood / (posts + 1),
            f"{memory}_talk": F.ln(posts + 1.0),
        }
    return signals


def split_time(readings: DataFrame) -> Column:
    """The first whole minute with at least ``TRAINING_SHARE`` of all readings before it (null without readings)."""
    part, whole = TRAINING_SHARE
    minutes = readings.groupBy(minute_floor(F.col("fact_timestamp")).alias("minute")).agg(F.count(F.lit(1)).alias("ticks"))
    # One row for each minute of the calendar, however many readings it has.
    everything = Window.partitionBy(F.lit(0))
    before = F.sum("ticks").over(everything.orderBy("minute"))
    enough = minutes.select("minute", (whole * before >= part * F.sum("ticks").over(everything)).alias("enough"))
    last = enough.filter("enough").agg(F.min(ntz_micros(F.col("minute")))).first()[0]
    return micros_to_ntz(F.lit(last).cast("long") + MICROS_PER_MINUTE)


def learn(judged: DataFrame) -> FallModel:
    """Fit the weights to readings with signals; those without ``fell`` teach nothing.

    If all fell or none did, the model is that share, drawn slightly towards a half.
    """
    known = judged.filter(F.col("fell").isNotNull()).withColumn("label", F.col("fell").cast("double"))
    readings, falls = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = falls / readings if readings else None
    if share in (None, 0.0, 1.0):
        return FallModel({_INTERCEPT: math.log((falls + 1) / (readings - falls + 1))}, share, readings)
    names = list(_signals())
    fitted = LogisticRegression(maxIter=30, regParam=CAUTION / readings).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(known))
    weights = dict(zip(names, map(float, fitted.coefficients)))
    return FallModel({_INTERCEPT: float(fitted.intercept), **weights}, share, readings)


def fall_chance(model: FallModel) -> Column:
    """The chance that a reading with signals falls within the warning."""
    total = F.lit(model.weights[_INTERCEPT])
    for name, weight in model.weights.items():
        if name != _INTERCEPT:
            total += weight * F.col(name)
    return 1 / (1 + F.exp(-total))


def store_model(spark: SparkSession, model: FallModel, path: str) -> None:
    """Write the model to ``path``, which must not exist yet."""
    rows = [(name, weight, model.share, model.readings) for name, weight in model.weights.items()]
    spark.createDataFrame(rows, "signal string, weight double, share double, readings long").coalesce(1).write.parquet(path)


def stored_model(spark: SparkSession, path: str) -> FallModel:
    rows = spark.read.parquet(path).collect()
    return FallModel({row["signal"]: row["weight"] for row in rows}, rows[0]["share"], rows[0]["readings"])


def judge(prices: DataFrame, posts: DataFrame, model: FallModel) -> DataFrame:
    """Every reading of ``prices`` with its chance to fall, without training.

    Give an hour of ticks and posts before those of interest as well: the signals look back that far.
    """
    return _forecasts(with_signals(price_readings(prices), posts), model)


def _forecasts(judged: DataFrame, model: FallModel) -> DataFrame:
    return judged.select("fact_timestamp", "asset_ticker", "asset_price", "fell", fall_chance(model).alias("fall_chance"))


def forecast_error(forecasts: DataFrame, model: FallModel) -> DataFrame:
    """One row: mean squared error of the chances, and that of always giving the training share of falls."""
    fell = F.col("fell").cast("double")
    return forecasts.filter(F.col("fell").isNotNull()).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg((F.col("fall_chance") - fell) ** 2).alias("model_error"),
        F.avg((F.lit(model.share).cast("double") - fell) ** 2).alias("share_error"))


def fall_forecast(prices: DataFrame, posts: DataFrame, folder: str) -> DataFrame:
    """Learn from the first part of the readings and forecast the rest.

    Only readings whose warning ends before the split teach, so nothing after it is known to the model.
    ``folder`` receives the ``model`` and its ``report``, the errors of :func:`forecast_error`.
    """
    spark = prices.sparkSession
    readings = price_readings(prices)
    split = split_time(readings)
    # Training reads the signals once for each of its steps.
    judged = stored(with_signals(readings, posts), "fall-signals")
    time = F.col("fact_timestamp")
    model = learn(judged.filter(F.timestamp_add("MINUTE", F.lit(WARNING_MINUTES), time) < split))
    store_model(spark, model, f"{folder}/model")
    forecasts = _forecasts(judged.filter(time >= split), model)
    forecast_error(forecasts, model).write.parquet(f"{folder}/report")
    return forecasts
