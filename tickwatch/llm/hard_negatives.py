"""Hard-negative mining by the threshold algorithm over sorted lists.

Each dimension of a block of candidates is a list sorted by component. An anchor reads every list from the end
that raises its inner product, scores each candidate it meets for the first time from its whole vector, and
knows that no other can score more than the *threshold*, the product with the values read last. It
stops when the threshold is below the k-th best score of each of its windows, or when it has met every candidate. Blocks are
searched apart and their winners merged.

Candidates stay where their block is. Anchors, a small share of all rows, are sent to every block and pass
it as a stream after its candidates, so a task holds one block and a few anchors.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.top_k import exact_type
from tickwatch.session import stored

#: Vectors in one block of candidates.
BLOCK = 16_384
#: Entries of each list that are read before the threshold is looked at first; then four times as many each time.
FIRST_DEPTH = 64
ENDS = 2**63


@dataclass
class Candidates:
    """A block of candidates, in order of id, with the sorted lists of its dimensions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        # The largest component stands for all vectors when the type of scores is chosen.
        self.largest = np.full((1, self.vectors.shape[1]), np.abs(self.vectors).max(initial=0))
        self.typed = {}

    def best(self, anchor: int, label: int, vector: np.ndarray, windows: list[tuple[float, float]], k: int, same: bool):
        """For each window of scores, the places and scores of its ``k`` best candidates with the anchor's label, or with another.

        Also returns how many candidates were scored.
        """
        kind = exact_type(vector, self.largest)
        if kind not in self.typed:
            self.typed[kind] = self.vectors.astype(kind)
        vector, vectors = vector.astype(kind), self.typed[kind]
        size, used = len(self.ids), np.flatnonzero(vector)
        rising = vector[used] < 0
        up, down = used[rising], used[~rising]
        met, scores, depth = np.zeros(size, bool), np.full(size, -np.inf, object if kind is object else np.float64), 0
        fits = ((self.labels == label) == same) & (self.ids != anchor)
        while True:
            deeper = min(size, max(FIRST_DEPTH, 4 * depth)) if len(used) else size
            fresh = np.full(size, not len(used))
            fresh[self.lists[up, depth:deeper]] = True
            fresh[self.lists[down, size - deeper:size - depth]] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            # Most candidates are met at once; then it is cheaper to score all than to pick them out.
            scores[new] = vectors[new] @ vector if 4 * len(new) < size else (vectors @ vector)[new]
            depth = size if met.all() else deeper
            threshold = -np.inf
            if depth < size:
                threshold = vector[up] @ vectors[self.lists[up, depth - 1], up] + vector[down] @ vectors[self.lists[down, size - depth], down]
            known = np.flatnonzero(met & fits)
            found = [self.leading(known[(scores[known] >= low) & (scores[known] <= high)], scores, k) for low, high in windows]
            if all(threshold < (scores[places[-1]] if len(places) == k else low) for places, (low, _) in zip(found, windows)) or depth == size:
                return [(places, scores[places]) for places in found], int(met.sum())

    def leading(self, places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` places with the highest scores, of equal ones those with the smallest ids."""
        if len(places) > k:
            kth = np.partition(scores[places], len(places) - k)[len(places) - k]
            places = places[scores[places] >= kth]
        return places[np.argsort(-scores[places], kind="stable")][:k]


def search(vectors: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """``anchor_id``, ``window``, ``id`` and ``score`` of the ``k`` best candidates in each window of each anchor.

    ``anchors`` has, besides the columns of ``vectors``, ``lows`` and ``highs``, the ends of its windows.
    """
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    ends = "array<long>"
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("lows", F.lit(None).cast(ends)).withColumn(
        "highs", F.lit(None).cast(ends))
    sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    both = placed.unionByName(sent).withColumn("dims", F.size("vector"))

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[
            column.to_numpy(zero_copy_only=False) if i < 5 else column.to_pylist() for i, column in enumerate(batch.columns)]))
        for _, of_block in itertools.groupby(rows, key=lambda row: (row[0], row[1])):
            ids, labels, parts, block = [], [], [], None
            for _, _, number, label, vector, lows, highs in of_block:
                if lows is None:
                    ids.append(number), labels.append(label), parts.append(vector)
                    continue
                if not ids:
                    break
                block = block or Candidates(np.array(ids), np.array(labels), np.stack(parts))
                found, _ = block.best(number, label, vector, list(zip(lows, highs)), k, same)
                counts = [len(places) for places, _ in found]
                places, scores = (np.concatenate(part) for part in zip(*found))
                yield pa.record_batch([
                    pa.array(np.full(len(places), number)), pa.array(np.repeat(np.arange(len(found)), counts)), pa.array(block.ids[places]),
                    pa.array([max(-ENDS, min(ENDS - 1, int(score))) for score in scores], pa.int64())], ["anchor_id", "window", "id", "score"])

    return (
        both.repartition("dims", "block").sortWithinPartitions("dims", "block", F.col("lows").isNotNull(), "id")
        .select("dims", "block", "id", "label", "vector", "lows", "highs")
        .mapInArrow(search_blocks, "anchor_id long, window long, id long, score long")
    )


def ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` highest scores of each group with their ``rank``, equal ones by id."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, the ``negatives`` best rows of other labels that are hard but not too near.

    A negative's score lies between ``low`` and ``high`` hundredths of the positive's. ``vectors`` has ``id`` (long), ``label`` (whole number) and ``vector`` (array of long). Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores go to the smaller id. Rows with
    a null in any of the three columns or an empty vector take no part; vectors are compared with those of their own length; rows of one id
    are no candidates for each other. An anchor without positives or without fitting negatives has no rows.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
    rows = vectors.filter(whole & F.col("id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("chosen"))
    anchors = rows.filter("chosen").drop("chosen")
    rows = rows.drop("chosen")
    anywhere = [F.array(F.lit(end).cast("long")) for end in (-ENDS, ENDS - 1)]
    near = ranked(search(rows, anchors.withColumn("lows", anywhere[0]).withColumn("highs", anywhere[1]), positives, True), positives, "anchor_id")
    # A few positives for each anchor; both uses below read the same ones.
    near = stored(near.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("window", "positive_score"))).alias("pairs"))
    ends = {name: F.transform("pairs", lambda pair: end(pair["positive_score"].cast("decimal(30,0)")).cast("long"))
            for name, end in (("lows", lambda x: F.ceil(x * low / 100)), ("highs", lambda x: F.floor(x * high / 100)))}
    with_windows = anchors.join(windows.select(F.col("anchor_id").alias("id"), *[c.alias(n) for n, c in ends.items()]), "id")
    far = ranked(search(rows, with_windows, negatives, False), negatives, "anchor_id", "window")
    return far.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
