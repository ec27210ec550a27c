"""Near-duplicate texts by the Jaccard similarity of their word n-grams, exactly.

The overlaps of all texts are the product of the sparse matrix of texts by n-grams with its transpose. Three steps keep
that product small without losing a link:

* Texts with equal sets are one row of the matrix.
* A row can only link to another if they share one of its first few n-grams in any common order, few because two sets that
  overlap by 90 % miss a tenth of each at most. With the rarest first, most rows share none of those and drop out. Rows of
  very different sizes can't link, so they don't meet either.
* Rows that may link are gathered in blocks, and the product is formed block by block. It adds up overlap counts and
  discards pairs below the bound that their sizes set. A block counts all links of each row, and returns those that connect
  its rows. Where a cluster is dealt to pairs of blocks, each pair of rows is counted in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.components import connected_components
from tickwatch.llm.words import hash_words, in_small_batches, mix
from tickwatch.session import stored

#: The n-grams that matter are the rarest of those whose frequency is counted: up to so many of a hundred of these.
MATTER = 60
#: Rows in one block of the product; a larger cluster is dealt to pairs of blocks.
BLOCK_ROWS = 1500
#: At most so many tasks of rows, about 40 bytes each, are sent to all executors; beyond it both sides are shuffled.
BROADCAST_TASKS = 500_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashed n-grams of each text; a text with fewer words has one of all its words."""
    words, ranges = hash_words(texts)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        grams = mix(grams + words[i:i + len(grams)] + np.uint64(i + 1))
    for low, high in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if high - low >= size:
            yield np.unique(grams[low:high - size + 1])
        elif high > low:
            yield np.frombuffer(xxhash.xxh3_64_digest(words[low:high].tobytes()), np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def set_key(grams: np.ndarray) -> int:
    """A signed 64-bit key of a set; among a billion sets, the odds that any two share one are 1 in 37."""
    return int.from_bytes(xxhash.xxh3_64_digest(grams.tobytes()), "big", signed=True)


def counted_one_in(percent: int) -> int:
    """Frequencies are counted for one n-gram in so many, four at most; those come first in the common order.

    The lower the similarity, the more n-grams matter and the more are counted, so that those which many texts share stay out.
    """
    return min(4, max(1, MATTER // max(1, 100 - percent)))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``node`` (the set's key, null if empty), ``grams`` and ``room`` of each text.

    ``grams`` has all n-grams whose frequency is counted and, where those are fewer than the first ones that matter, the next
    in order. ``room`` is how many matter, less those counted.
    """

    one_in = np.uint64(counted_one_in(percent))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for grams in shingle_sets(batch.column(1), size):
                n = len(grams)
                matter = n + (-n * percent // 100) + 1
                counted = (grams >> np.uint64(1)) % one_in == 0
                room = matter - int(counted.sum())
                chosen = np.concatenate([grams[counted], grams[~counted][:max(0, room)]])
                rows.append((n, set_key(grams) if n else None, chosen.view(np.int64) if n else np.zeros(0, np.int64), room))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32())
            yield pa.record_batch([batch.column(0), *[pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]],
                                  ["doc_id", "n_shingles", "node", "grams", "room"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, node long, grams array<bigint>, room int")


def first_shared_grams(signed: DataFrame, percent: int) -> DataFrame:
    """``gram``, ``node`` and ``n_shingles``: the first n-grams of each set, without those that no other set has."""
    rows = signed.filter("node is not null").select("node", "room", "n_shingles", F.explode("grams").alias("gram"))
    # Most n-grams stand in one text only: grouping them apart from the rows would shuffle them all twice.
    of_gram, of_set = Window.partitionBy("gram"), Window.partitionBy("node", "counted")
    shared = rows.select(
        "*", F.min("node").over(of_gram).alias("low"), F.max("node").over(of_gram).alias("high"), F.count("*").over(of_gram).alias("uses")
    ).filter("low < high")
    counted = F.shiftrightunsigned("gram", 1) % counted_one_in(percent) == 0
    return (
        shared.groupBy("node", "gram", "room", "n_shingles", "uses").agg(F.lit(0)).withColumn("counted", counted)
        .withColumn("after", F.count("*").over(of_set) - F.row_number().over(of_set.orderBy("uses", "gram")))
        # counted n-grams that no other set has come first, then those shared by few
        .filter(~F.col("counted") | (F.col("after") >= -F.col("room"))).select("gram", "node", "n_shingles")
    )


def clusters(signed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that share one of their first n-grams with another set of a similar size.

    Linked sets differ in size by the factor of one size class at most, so they meet in the class of one of them or the next.
    """
    first = stored(first_shared_grams(signed, percent), "shared-grams")
    # a little wider than the bound, for rounding
    own = F.floor(F.log(F.col("n_shingles")) / (1.001 * math.log(100 / percent))) if percent < 100 else F.col("n_shingles")
    sized = first.select("gram", "node", F.explode(F.array(own, own + 1)).alias("size_class"))
    hubs = sized.groupBy("gram", "size_class").agg(F.min("node").alias("hub"))
    near = sized.join(hubs, ["gram", "size_class"]).filter("node != hub")
    return connected_components(near.select(F.col("node").alias("a"), F.col("hub").alias("b")))


def block_links(grams: list[np.ndarray], percent: int, sides: np.ndarray, copies: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all similar rows of one block, and the ``copies`` that each row's links reach.

    They come from the product of the block's incidence matrix. Rows with equal ``sides`` are not compared, unless that is -1.
    """
    sizes = np.array([len(g) for g in grams])
    _, columns, uses = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(grams)), sizes)
    by_column = owner[np.argsort(columns, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(uses)])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    root = list(range(len(grams)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    reached = np.zeros(len(grams), np.int64)
    for i in range(len(grams)):
        own = columns[ends[i]:ends[i + 1]]
        own = own[uses[own] > 1]
        counts = uses[own]
        places = np.arange(counts.sum()) + np.repeat(starts[own] - np.cumsum(counts) + counts, counts)
        overlap = np.bincount(by_column[places], minlength=len(grams))[:i]
        alike = (100 * overlap >= percent * (sizes[:i] + sizes[i] - overlap)) & ((sides[:i] != sides[i]) | (sides[i] < 0))
        others = np.flatnonzero(alike)
        reached[i] += copies[others].sum()
        reached[others] += copies[i]
        for j in others.tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                links.append((i, j))
    return links, reached


def set_links(docs: DataFrame, signed: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between keys of similar sets, enough to connect all that are connected.

    Rows with equal keys tell in ``reached`` how many documents with other sets that set is linked with; they add up.
    """
    members = stored(clusters(signed, percent), "clusters")
    parts = F.ceil(F.col("rows") / BLOCK_ROWS)
    sizes = members.groupBy("component").agg(F.count("*").alias("rows"))
    total, dealt = (n or 0 for n in sizes.agg(F.sum("rows"), F.sum(F.col("rows") * parts)).first())
    own = F.pmod("node", F.col("parts"))
    # the side is -1 where a task compares all its rows, and else the row's part, of which the task has two
    whole = F.array(F.struct(
        F.concat(F.lit("c"), F.pmod(F.xxhash64("component"), F.lit(max(1, math.ceil(2 * total / BLOCK_ROWS))))).alias("name"),
        F.lit(-1).cast("long").alias("side")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.concat_ws(".", F.col("component"), F.least(own, other), F.greatest(own, other)).alias("name"),
        F.when(own == other, F.lit(-1).cast("long")).otherwise(own).alias("side")))
    tasks = (
        members.join(sizes, "component").withColumn("parts", parts)
        .select("node", F.when(F.col("parts") == 1, whole).otherwise(pairs).alias("tasks"))
        .join(signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "node")
    )
    wanted = tasks.select(F.col("doc_id").alias("its_id"), F.col("node").alias("its_node"), "tasks", "copies")
    wanted = F.broadcast(wanted) if dealt <= BROADCAST_TASKS else wanted

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column(1), size))
            same = pa.array([len(g) > 0 and set_key(g) == node for g, node in zip(sets, batch.column(0).to_pylist())], pa.bool_())
            yield pa.record_batch([batch.column(0), batch.column(2), batch.column(3), pa.array([g.tobytes() for g in sets], pa.binary())],
                                  ["node", "tasks", "copies", "grams"]).filter(same)

    def multiply(table: pa.Table) -> pa.Table:
        # a row that the input repeats comes as often
        nodes, rows = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(rows))
        grams = [np.frombuffer(g.as_py(), np.uint64) for g in table["grams"]]
        found, reached = block_links(grams, percent, table["side"].to_numpy(), table["copies"].to_numpy())
        links = nodes[np.array(found, np.int64).reshape(-1, 2)]
        linked = reached > 0
        return pa.table({
            "a": np.concatenate([links[:, 0], nodes[linked]]), "b": np.concatenate([links[:, 1], nodes[linked]]),
            "reached": np.concatenate([np.zeros(len(links), np.int64), reached[linked]])})

    return (
        docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("its_id")).select("its_node", "text", "tasks", "copies")
        .mapInArrow(shingle, "node long, tasks array<struct<name:string,side:bigint>>, copies long, grams binary")
        .select("node", "copies", "grams", F.explode("tasks").alias("task"))
        .select("node", "copies", "grams", F.col("task.name").alias("task"), "task.side")
        .groupBy("task").applyInArrow(multiply, "a long, b long, reached long")
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (different word n-grams), ``component_id`` and ``n_links`` of each document.

    Two documents are linked when their sets of n-grams of ``size`` words overlap by ``percent`` of their union; the component is the
    least ``doc_id`` that links reach, and ``n_links`` is how many other documents one is linked with. Words are runs of bytes other than space and 0x09 to 0x0D, with A-Z folded to a-z. A text with fewer
    words is one n-gram; one without words, a null too, is linked with nothing. Repeated rows are returned and counted each. A row without ``doc_id`` is
    linked with nothing and has no component.
    """
    signed = stored(signatures(docs, size, percent), "signatures")
    known = signed.filter("doc_id is not null")
    links = stored(set_links(docs, known, size, percent), "set-links")
    reached = links.filter("a = b").groupBy("a").agg(F.sum("reached").alias("reached"))
    linked = connected_components(links.select("a", "b")).join(reached, F.col("node") == F.col("a")).select(
        F.col("node").alias("its_node"), "component", "reached")
    copies = known.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    sets = stored(copies.join(linked, F.col("node") == F.col("its_node"), "left").select(
        F.col("node").alias("its_node"), "first", F.coalesce("component", "node").alias("root"),
        (F.col("copies") - 1 + F.coalesce("reached", F.lit(0))).alias("n_links")), "sets")
    least = sets.groupBy("root").agg(F.min("first").alias("least"))
    found = sets.join(least, "root").select("its_node", "least", "n_links")
    return (
        known.join(found, F.col("node") == F.col("its_node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
        .union(signed.filter("doc_id is null").select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links")))
    )
