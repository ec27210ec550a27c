"""Exact histogram of encoded lengths, and what every context limit would keep.

Documents are encoded where they are read and only counted by length, so one small row
for each different length answers all questions about totals, quantiles and truncation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.encoding import token_ids, vocabulary_path
from tickwatch.llm.words import in_small_batches
from tickwatch.session import stored

#: Lengths that share one partition of the running sums.
BAND = 4096


def encoded_lengths(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``tokens``: the encoded length of each text; null and empty texts have length 0."""
    path = vocabulary or vocabulary_path()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(token_ids(value.as_py(), path)) for value in batch.column(0)]
            yield pa.record_batch([pa.array(lengths, pa.int64())], ["tokens"])

    return in_small_batches(docs.select(F.col(text))).mapInArrow(measure, "tokens long")


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per different encoded length, taken as a context limit.

    ``limit_tokens``: the length; ``documents``: how many have it; ``fitting``: how many are no
    longer; ``longer``: how many are; ``total_tokens``: tokens of all documents; ``kept_tokens``:
    tokens left when every document is cut at the limit; ``quantile``: the share of documents
    no longer than the limit. Between two rows, ``kept_tokens`` grows by ``longer`` of the
    lower row for each token. No documents: no rows.
    """
    counted = (
        encoded_lengths(docs, text, vocabulary)
        .groupBy(F.col("tokens").alias("limit_tokens")).agg(F.count("*").alias("documents"))
        .withColumn("band", F.floor(F.col("limit_tokens") / BAND))
    )
    return suffix_sums(stored(counted, "length-counts"))  # read twice, encoded once


def suffix_sums(counted: DataFrame) -> DataFrame:
    """Sums over all greater lengths: within a band of lengths, then over the few bands."""
    own = Window.partitionBy("band").orderBy(F.desc("limit_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    greater = Window.partitionBy("all").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("documents") * F.col("limit_tokens")
    zero = F.lit(0).cast("long")
    bands = (
        counted.groupBy("band").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
        .withColumn("all", F.lit(0))
        .select(
            "band",
            F.coalesce(F.sum("n").over(greater), zero).alias("n_above"),
            F.coalesce(F.sum("t").over(greater), zero).alias("t_above"),
            F.sum("n").over(Window.partitionBy("all")).alias("n_all"),
            F.sum("t").over(Window.partitionBy("all")).alias("t_all"),
        )
    )
    longer = F.coalesce(F.sum("documents").over(own), zero) + F.col("n_above")
    longer_tokens = F.coalesce(F.sum(tokens).over(own), zero) + F.col("t_above")
    return (
        counted.join(bands, "band")
        .withColumn("longer", longer)
        .withColumn("longer_tokens", longer_tokens)
        .select(
            "limit_tokens", "documents",
            (F.col("n_all") - F.col("longer")).alias("fitting"),
            "longer",
            F.col("t_all").alias("total_tokens"),
            (F.col("t_all") - F.col("longer_tokens") + F.col("longer") * F.col("limit_tokens")).alias("kept_tokens"),
            ((F.col("n_all") - F.col("longer")) / F.col("n_all")).alias("quantile"),
        )
    )
