"""Batch access to the landing tables and the topic log.

A *table root* is a folder holding one Parquet dataset per relation, named
``<relation>.parquet`` (a file or a folder of part files). Every read uses the
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickwatch import schemas
from tickwatch.sources import lake


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path pattern a file stream can watch for relation ``name``.

    A file stream watches a folder or a glob; the last character is written as a
    one-letter class so the pattern matches ``<name>.parquet`` whether it is a
    single file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read relation ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def raw_market_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_market_prices")


def raw_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_sentiment")


def feed_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_messages")


def consumer_offsets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "consumer_offsets")


def spread(df: DataFrame) -> DataFrame:
    """Rebalance an input that reads as fewer partitions than the session has task slots.

    A few large files with single row groups scan as one task each; CPU-heavy
    per-row work (JSON decoding) then runs on a handful of cores. Inputs that
    already have enough partitions (any large table) are returned unchanged,
    so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)


def source_select(
    spark: SparkSession,
    root: str,
    feed: str = "prices",
    use_seed_data: bool = True,
    lake_root: str | None = None,
) -> DataFrame:
    """Scan a raw feed from the local landing tables or from a lake location.

    With ``use_seed_data`` the rows come from the landing table below ``root``
    unchanged, every repeat kept. Otherwise the same schema is read from
    ``lake_root``: the lake that :mod:`tickwatch.streaming.landing` fills, or any location
    holding ``prices.parquet`` and ``sentiment.parquet``.
    """
    name = {"prices": "raw_market_prices", "posts": "raw_sentiment"}[feed]
    if use_seed_data:
        return read_table(spark, root, name)
    if not lake_root:
        raise ValueError("lake_root is required when use_seed_data is false")
    batch, parts = lake.current(spark, lake_root)
    if batch >= 0:
        return lake.read_parts(spark, lake.of_table(parts, name), schemas.LANDING[name])
    lake_name = {"prices": "prices", "posts": "sentiment"}[feed]
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(lake_root, lake_name))


def landed_rows(reader: DataFrameReader | DataStreamReader, path: str, name: str) -> DataFrame:
    """Landing table ``name`` at ``path``, which may also be the ingest log that holds it.

    Of an ingest log, Spark reads the files that the ingest job committed.
    """
    rows = reader.schema(schemas.LANDING[name]).parquet(path)
    return rows.filter(F.col("route") == name) if "route" in rows.columns else rows


def landing_append(df: DataFrame, root: str, name: str) -> None:
    """Append rows to landing table ``name`` below ``root``; no de-duplication."""
    df.select(*schemas.LANDING[name].fieldNames()).write.mode("append").parquet(
        table_path(root, name)
    )


# Oracle SQL (DuckDB) of the default scan: the price landing table unchanged.
SOURCE_SELECT_SQL = "select * from raw_market_prices"
