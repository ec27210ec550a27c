"""The operators with production settings, each over a whole table of a table root."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.fingerprints import compare_with_edits
from tickwatch.llm.lattice_model import score_texts
from tickwatch.llm.line_dedup import dedup_lines
from tickwatch.llm.ngram_join import similar_documents
from tickwatch.llm.packing import pack_documents
from tickwatch.llm.private_data import KINDS, find_private_data, train_tagger
from tickwatch.llm.quality_model import score_quality, train_quality
from tickwatch.llm.source_mix import mix_sources
from tickwatch.llm.token_lengths import length_histogram
from tickwatch.llm.top_k import exact_top_k

KEEP_FROM = 0.7
SOURCE_WEIGHTS = (3, 1, 2)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def remainder(key: str, parts: int) -> Column:
    """A share of keys that stays the same in every table and run."""
    return F.crc32(F.col(key).cast("string")) % parts


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that earlier documents hold."""
    return dedup_lines(table(spark, root, "documents").select("doc_id", "text"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a subword model of six sevenths of them."""
    held_out = F.coalesce(remainder("doc_id", 7) == 2, F.lit(False))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = score_texts(table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("train")), vocabulary)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, by whole-number inner product."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, root, "embeddings").filter(finite).select(
        F.col("vec_id").cast("long").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    found = exact_top_k(vectors.filter(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many documents and tokens each context limit would keep."""
    return length_histogram(table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train_quality(docs, labels.filter(remainder("doc_id", 4) != 2), "quality")
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(table(spark, root, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return similar_documents(table(spark, root, "documents"), size=3, percent=90)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited text from another one."""
    return compare_with_edits(table(spark, root, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken when sources are mixed to one and a half times their words."""
    mixed = mix_sources(table(spark, root, "documents").select("doc_id", "source", "text"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents.

    Counts and ``base_sha256`` cover what the patterns find, ``spans`` also what the trained tagger adds.
    """
    docs = table(spark, root, "documents")
    found = find_private_data(docs, train_tagger(docs))
    by_pattern = F.filter("spans", lambda span: ~span["added"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    kinds = F.transform(by_pattern, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
