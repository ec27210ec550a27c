"""Hard negatives against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tickwatch.llm import hard_negatives
from tickwatch.llm.hard_negatives import Candidates, mine_hard_negatives


def compared(rows, anchors, positives=5, negatives=10):
    """Every anchor with all rows, in plain Python."""
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), number, its) for number, its, other in rows
                        if number != anchor and len(other) == len(vector))
        for score, positive, _ in [row for row in scores if row[2] == label][:positives]:
            fitting = [(s, n) for s, n, its in scores if its != label and 30 * -score <= 100 * -s <= 90 * -score]
            out += [(anchor, positive, rank, n, -score, -s) for rank, (s, n) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


def test_mined_rows_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    random = np.random.default_rng(4)
    rows = [(i, int(random.integers(0, 4)), (random.integers(-40, 40, 6) + 20 * (i % 5)).tolist()) for i in range(700)]
    rows += [(700 + i, 1, rows[i][2]) for i in range(0, 100, 3)] + [(900, 2, [0] * 6), (910, 2, [3, 4]), (920, 1, [5, 5]), (930, 2, [6, 2])]
    odd = [(None, 1, [1] * 6), (940, None, [1] * 6), (950, 1, None), (960, 1, [1, None]), (970, 1, [])]
    df = spark.createDataFrame(rows + odd, "id long, label int, vector array<long>").withColumn("block", F.lit("own"))
    found = sorted(tuple(row) for row in mine_hard_negatives(df, F.col("id") % 10 == 0).collect())
    expected = compared(rows, {i for i, _, _ in rows if i % 10 == 0})
    assert len(found) > 1000 and found == expected
    assert mine_hard_negatives(df.limit(0), F.col("id") > 0).count() == 0


def test_search_stops_before_it_has_scored_all():
    random = np.random.default_rng(5)
    vectors = (random.pareto(1.5, (5000, 4)) * 100).astype(np.int64)
    block = Candidates(np.arange(5000), np.zeros(5000, int), vectors)
    (places, scores), = (found := block.best(-1, 0, np.array([3, 1, 4, 1]), [(-2**63, 2**63)], 5, True))[0]
    every = vectors @ [3, 1, 4, 1]
    assert scores.tolist() == sorted(every, reverse=True)[:5] and found[1] < 2500
    assert places.tolist() == np.argsort(-every, kind="stable")[:5].tolist()
