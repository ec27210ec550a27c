"""Prepare a corpus for training: drop poor text, repeats and near copies, mix the sources, pack sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.line_dedup import dedup_lines
from tickwatch.llm.ngram_join import similar_documents
from tickwatch.llm.packing import pack_documents
from tickwatch.llm.quality_model import score_quality, train_quality
from tickwatch.llm.queries import KEEP_FROM, SOURCE_WEIGHTS
from tickwatch.llm.source_mix import mix_sources
from tickwatch.session import new_run_dir, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored too, and repeated rows alike."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), "quality")
    score = "_".join(["quality", *docs.columns])
    return score_quality(docs, model, keep=docs.columns, into=score).filter(F.col(f"`{score}`") >= KEEP_FROM).drop(score)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those with nothing else go.

    Null texts and rows without ``doc_id`` stay as they are.
    """
    cut = F.col("deleted_lines") > 0
    return (
        dedup_lines(docs).filter(~cut | (F.trim("text") != "") | F.col("text").isNull())
        .withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares four fifths of its five-word n-grams.

    Rows are told apart by their place and not by ``doc_id``: of repeated rows one stays, a null ``doc_id`` is a row like any other,
    and texts that share an id are judged apart. Rows without words all stay.
    """
    row = "_".join(["row", *docs.columns])
    placed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "placed-documents")
    groups = similar_documents(placed.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.filter("doc_id != component_id").select(F.col("doc_id").alias(row))
    return placed.join(copies, row, "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a null source is one source, and texts without words are not taken."""
    mixed = mix_sources(docs, SOURCE_WEIGHTS).filter("mix.copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "mix.copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in full training sequences; a null text is an empty one, of one end token."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table root; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
