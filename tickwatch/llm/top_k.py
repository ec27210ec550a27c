"""Exact top-k inner products by sequential reads of sorted lists, without random access.

Every dimension is a list of its components in order. Queries read their lists from the
end that scores highest, all to the same depth, and know for each candidate a lower and an
upper bound: a component that has been read counts as it is, any other lies between the
list's far end and the value read last. As one depth serves a block of queries, the bounds of
all candidates in a block are matrix products. A query stops when its k-th lower bound
reaches the upper bound of every candidate outside, and only the candidates left get their
final scores. Blocks of candidates are searched apart; their winners are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.words import in_small_batches

#: Vectors in one block of candidates, and in one block of queries.
CANDIDATES, QUERIES = 8192, 512
#: Shares of the lists that are read before bounds are compared. Of vectors with many dimensions, bounds rarely part
#: candidates earlier.
DEPTHS = (0.9, 1.0)


def exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest type that holds every sum of products of these integers exactly."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def search_block(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of one block for each query: query ids, candidate ids and scores.

    ``ids`` rises, so that the first of equal scores is the one with the smallest id.
    """
    kind = exact_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    own = query_ids[:, None] == ids[None, :]
    up, down = np.where(queries > 0, queries, 0), np.where(queries < 0, queries, 0)
    lists = np.sort(vectors, axis=0)
    low, high = lists[0], lists[-1]
    open_queries, found = np.arange(len(queries)), []
    for depth in DEPTHS:
        if not len(open_queries):
            break
        rows = min(len(ids), max(1, int(np.ceil(depth * len(ids)))))
        a, b = up[open_queries], down[open_queries]
        if rows == len(ids):
            lower = upper = a @ vectors.T + b @ vectors.T
        else:
            top, bottom = lists[-rows], lists[rows - 1]
            upper = a @ np.maximum(vectors, top).T + b @ np.minimum(vectors, bottom).T
            lower = (a @ np.where(vectors >= top, vectors, low).T + b @ np.where(vectors <= bottom, vectors, high).T)
        masked = np.where(own[open_queries], -np.inf, lower)
        best = min(k, len(ids))
        kth = np.partition(masked, len(ids) - best, axis=1)[:, len(ids) - best]
        left = (upper >= kth[:, None]) & ~own[open_queries]
        done = left.sum(axis=1) <= 4 * k if rows < len(ids) else np.ones(len(open_queries), bool)
        for i in np.flatnonzero(done):
            query, at = open_queries[i], np.flatnonzero(left[i])
            scores = upper[i, at] if rows == len(ids) else vectors[at] @ queries[query]
            order = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(order), query_ids[query]), ids[at[order]], np.clip(scores[order], -2**63, 2**63 - 1).astype(np.int64)))
        open_queries = open_queries[~done]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(part) for part in zip(*found))


def packed_blocks(vectors: DataFrame, blocks: int) -> DataFrame:
    """Vectors in ``blocks`` blocks for each length, as ids and components in a row of 64-bit numbers."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        return pa.table({
            "dims": table["dims"][:1], "block": table["block"][:1],
            "ids": [np.asarray(table["id"], np.int64).tobytes()],
            "vectors": [np.asarray(pc.list_flatten(table["vector"]), np.int64).tobytes()],
        })

    return (
        vectors.filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .filter(~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0))
        .select("id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
        .groupBy("dims", "block").applyInArrow(pack, "dims int, block long, ids binary, vectors binary")
    )


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, itself excluded by id.

    Both frames have ``id`` (long) and ``vector`` (array of long). Returns ``query_id``, ``rank`` from
    1, ``id`` and ``score``; equal scores go to the smaller id; a query with fewer candidates gets
    them all. Rows without id or vector or with a null component take no part, and vectors
    are compared with those of their own length. Scores stop at the ends of the 64-bit range.
    """
    blocks = max(1, math.ceil(candidates.count() / CANDIDATES))
    right = packed_blocks(candidates, blocks)
    left = packed_blocks(queries, max(1, math.ceil(queries.count() / QUERIES))).select(
        "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                queries = np.frombuffer(row["queries"], np.int64).reshape(len(query_ids), -1)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), -1)
                found = search_block(query_ids, queries, ids, vectors, k)
                yield pa.record_batch([pa.array(part) for part in found], ["query_id", "id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        # A block of candidates stays in its task and meets the blocks of queries there, one at a time.
        in_small_batches(left.hint("merge").join(right, ["dims", "block"]))
        .select("query_ids", "queries", "ids", "vectors")
        .mapInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
