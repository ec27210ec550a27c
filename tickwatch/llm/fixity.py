"""Fixity audit of archive replicas with Merkle trees over offset ranges.

Each record is hashed once. A leaf of the tree is the hash of all records that start in one range of offsets, and each
further level joins a fixed number of neighbouring ranges. Replicas whose root hashes agree hold the same
bytes. Where they differ, only branches that differ are followed down, to the records that do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.session import stored

#: Bytes of offsets under one leaf, and branches of a node, as powers of two.
LEAF_BITS, BRANCH_BITS = 16, 4


def joined_hash(*order: str):
    """One hash of the hashes in a group, in order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "hash"))), lambda x: F.concat_ws(
        ":", *[x[name] for name in order], x["hash"])), ","), 256)


def tree_levels(records: DataFrame, leaf_bits: int, branch_bits: int) -> list[DataFrame]:
    """Nodes ``archive``, ``replica``, ``range`` and ``hash`` of each level, leaves first, up to one node per archive and replica."""
    leaves = records.groupBy("archive", "replica", F.shiftright("offset", leaf_bits).alias("range")).agg(joined_hash("offset").alias("hash"))
    levels = [stored(leaves, "fixity-leaves")]
    top = levels[0].agg(F.max("range")).first()[0] or 0
    while top:
        top >>= branch_bits
        below = levels[-1].withColumnRenamed("range", "child")
        levels.append(below.groupBy("archive", "replica", F.shiftright("child", branch_bits).alias("range")).agg(joined_hash("child").alias("hash")))
    return levels


def differing(nodes: DataFrame, place: str, holders: DataFrame) -> DataFrame:
    """``archive`` and ``place`` of nodes that one of the archive's replicas lacks or holds with another hash."""
    return nodes.groupBy("archive", place).agg(
        F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n")
    ).join(holders, "archive").filter((F.col("low") != F.col("high")) | (F.col("n") != F.size("names"))).select("archive", place)


def audit_replicas(records: DataFrame, leaf_bits: int = LEAF_BITS, branch_bits: int = BRANCH_BITS) -> DataFrame:
    """Records that replicas of an archive do not all hold alike.

    ``records`` has ``archive``, ``replica``, ``offset`` (long, from 0) and ``content`` (string or binary). Returns ``archive``, ``offset``, ``replica``,
    ``hash`` (null if the replica lacks the record), ``agreed_hash``, what most replicas hold, and ``state``: 'missing', 'extra' (most lack it),
    'corrupt', or 'disputed' if no version has a majority. Replicas that agree with the majority have no row. An archive's replicas are those that
    hold any of its records. A null content is a
    record of its own kind, unlike an empty one; rows without archive, replica or offset take no part; a record that repeats at its offset
    counts with all its hashes.
    """
    placed = records.filter("archive is not null and replica is not null and offset is not null")
    hashed = placed.select(
        F.col("archive").cast("string").alias("archive"), F.col("replica").cast("string").alias("replica"),
        F.col("offset").cast("long").alias("offset"), F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null")).alias("hash"))
    kept = stored(hashed, "record-hashes").groupBy("archive", "replica", "offset").agg(
        F.array_join(F.array_sort(F.collect_list("hash")), "+").alias("hash"))
    levels = tree_levels(kept, leaf_bits, branch_bits)
    holders = levels[0].groupBy("archive").agg(F.collect_set("replica").alias("names"))
    suspects = differing(levels[-1], "range", holders)
    for level in reversed(levels[:-1]):
        parent = (F.shiftright(level["range"], branch_bits) == suspects["range"]) & (level["archive"] == suspects["archive"])
        suspects = differing(level.join(suspects, parent, "left_semi"), "range", holders)
    suspects = suspects.withColumnRenamed("archive", "its_archive")
    within = (F.shiftright("offset", leaf_bits) == F.col("range")) & (F.col("archive") == F.col("its_archive"))
    held = stored(kept.join(suspects, within, "left_semi"), "suspect-records")
    every = held.select("archive", "offset").distinct().join(holders, "archive").select(
        "archive", "offset", F.size("names").alias("replicas"), F.explode("names").alias("replica"))
    versions = every.join(held, ["archive", "offset", "replica"], "left").withColumn("version", F.coalesce("hash", F.lit("")))
    replicas = F.col("replicas")
    votes = versions.groupBy("archive", "offset", "version").agg(F.count("*").alias("votes"))
    most = votes.groupBy("archive", "offset").agg(F.max_by("version", "votes").alias("agreed"), F.max("votes").alias("votes"))
    majority = F.col("votes") * 2 > replicas
    state = (
        F.when(~majority, "disputed").when(F.col("hash").isNull(), "missing").when(F.col("agreed") == "", "extra").otherwise("corrupt"))
    return (
        versions.join(most, ["archive", "offset"]).filter(~majority | (F.col("version") != F.col("agreed")))
        .filter(F.col("votes") < replicas)
        .select("archive", "offset", "replica", "hash", F.when(majority & (F.col("agreed") != ""), F.col("agreed")).alias("agreed_hash"), state.alias("state"))
    )
