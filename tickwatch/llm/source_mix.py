"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often: the source's target over its size.
Documents in order of size lie side by side on a line, each as long as its expected copies, and
one random offset per source sets marks one apart; a document is taken once for every mark on it.
So a source's total comes close to its target, and no document exceeds its expected copies by one or more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: About so many documents of one source are numbered in one task.
ROWS_PER_CHUNK = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size``, ``source_rows`` and ``target`` from rows with ``source`` and ``size``.

    Sources in order, null last, have the weights in turn and split ``share`` of all sizes by them. A target
    stops at ``most`` times its source's size; the excess goes to the others by weight. With the sources in order
    of size over weight, those that stop come first, and the level that the others reach is the greatest of what
    would be left for each weight if all before a source had stopped.
    """
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy("room", "position").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    table = F.array(*[F.lit(float(weight)) for weight in weights])
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .withColumn("position", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.get(table, F.col("position") % len(weights)))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("room", F.col("cap") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), zero))
        .withColumn("level", F.max(F.col("left") / (
            F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), zero))).over(every))
        .select("source", "source_size", "source_rows",
                F.least("cap", F.col("weight") * F.greatest("level", zero)).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
                source: str = "source", text: str = "text", order: str = "doc_id", seed: int = 0) -> DataFrame:
    """All columns of ``docs`` with ``mix``: size, source_size, target and copies of each document.

    ``size`` counts words, 0 for null and empty texts; a null source is a source. Copies may be 0. A column ``mix`` is replaced.
    ``order`` breaks ties of size by its hash; equal rows are told apart arbitrarily, to the same total. No documents: no rows.
    """
    sized = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")).select(
        "doc", F.col(f"doc.`{source}`").alias("source"), word_count(F.col(f"doc.`{text}`")).alias("size"),
        F.xxhash64(F.col(f"doc.`{order}`"), F.lit(seed)).alias("tie"))
    targets = source_targets(sized, weights, share, most)
    chunks = F.ceil(F.col("source_rows") / ROWS_PER_CHUNK)
    octave = F.floor(F.log2(F.col("size") + 1) * 4)
    chunked = (
        sized.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("octave", octave).withColumn("part", F.pmod("tie", chunks))
    )
    group = ["its_source", "octave", "part"]
    earlier = Window.partitionBy("its_source").orderBy("octave", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunked.groupBy(*group).agg(F.count("*").alias("rows"))
        .select(*[F.col(name).alias(f"at_{name}") for name in group],
                F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    )
    same = F.lit(True)
    for name in group:
        same = same & F.col(name).eqNullSafe(F.col(f"at_{name}"))
    place = F.col("start") + F.row_number().over(Window.partitionBy(*group).orderBy("size", "tie"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("its_source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    return (
        chunked.join(starts, same).withColumn("place", place)
        .withColumn("copies", F.floor(offset + rate * F.col("place")) - F.floor(offset + rate * (F.col("place") - 1)))
        .select(*[F.col(f"doc.`{name}`") for name in docs.columns if name != "mix"], F.struct("size", "source_size", "target", "copies").alias("mix"))
    )
