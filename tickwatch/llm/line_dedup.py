"""Delete passages that an earlier document holds, by patience alignment of lines.

Each shortest run of lines with enough words leads from a document to the first one that holds the run, so however many
share a passage, the pairs to align grow only with the lines. Patience diff aligns a pair: lines that are unique in both and
rise in order in both are fixed points, and equal lines next to them join in. Aligned blocks of enough words go from the
later document. So do blocks that repeat or have changed places, which no common order holds: their runs are looked up. The
first holder of a line never loses it, so one copy of all text stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.words import in_small_batches
from tickwatch.session import stored

#: Shorter blocks are common phrases, headings or licences and stay.
LEAST_WORDS = 50


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """A longest part of pairs, sorted by their first number, in which the second rises too."""
    tails: list[int] = []
    ends: list[int] = []
    back = []
    for i, (_, place) in enumerate(pairs):
        at = bisect_left(tails, place)
        tails[at:at + 1] = [place]
        ends[at:at + 1] = [i]
        back.append(ends[at - 1] if at else None)
    chain, i = [], ends[-1] if ends else None
    while i is not None:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def patience(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Places of aligned lines of two documents, in order."""
    matches: list[tuple[int, int]] = []
    spans = [(0, len(left), 0, len(right))]
    while spans:
        a, b, c, d = spans.pop()
        while a < b and c < d and left[a] == right[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        if a == b or c == d:
            continue
        once = Counter(left[a:b])
        places: dict[int, int] = {}
        for i in range(c, d):
            places[right[i]] = -1 if right[i] in places else i
        fixed = rising([(i, places[left[i]]) for i in range(a, b) if once[left[i]] == 1 and places.get(left[i], -1) >= 0])
        if fixed:
            # the spans before, between and after the fixed points; each but the first starts on one
            edges = [(a, c), *fixed, (b, d)]
            spans += [(i, k, j, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matches)


def shortest_runs(lines: list[int], words: list[int], least_words: int) -> dict[tuple[int, int], int]:
    """Start, end and hash of the shortest run with enough words from each line on, and of that up to each line.

    Every line of a passage with enough words is in such a run inside it. No run starts or ends with a blank line.
    """
    data, least = np.array(lines, np.int64).tobytes(), max(1, least_words)
    sums = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    full = np.flatnonzero(words)
    ends = np.searchsorted(sums, sums[full] + least)
    starts = np.searchsorted(sums, sums[full + 1] - least, "right") - 1
    spans = [*zip(full.tolist(), ends.tolist()), *zip(starts.tolist(), (full + 1).tolist())]
    return {(i, j): xxhash.xxh3_64_intdigest(data[8 * i:8 * j]) >> 1 for i, j in set(spans) if i >= 0 and j < len(sums)}


def shared_blocks(left: list[int], right: list[int], words: list[int], least_words: int) -> list[int]:
    """Places in ``right`` of all blocks that are consecutive in both documents and have enough words."""
    found: set[int] = set()
    block: list[int] = []
    last = (-2, -2)
    for match in [*patience(left, right), (-9, -9)]:
        if match != (last[0] + 1, last[1] + 1):
            if sum(words[i] for i in block) >= least_words:
                found.update(block)
            block = []
        block.append(match[1])
        last = match
    if any(n and i not in found for i, n in enumerate(words)):
        # blocks that repeat or have changed places are in no common order; a line that only left has ends any run
        size = dict(zip(right, words))
        held = set(shortest_runs(left, [size.get(line, least_words) for line in left], least_words).values())
        for (i, j), run in shortest_runs(right, words, least_words).items():
            if run in held:
                found.update(range(i, j))
    return sorted(found)


def hashed_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """``key``, ``order``, ``lines`` (hashes of all lines; 0 for a blank one), ``words`` and ``runs`` of each document."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, words, runs = [], [], []
            for text in batch.column(2):
                parts = text.as_py().encode().split(b"\n")
                words.append([len(part.split()) for part in parts])
                lines.append([xxhash.xxh3_64_intdigest(part) >> 1 if n else 0 for part, n in zip(parts, words[-1])])
                runs.append(list(set(shortest_runs(lines[-1], words[-1], least_words).values())))
            arrays = [pa.array(lines, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int32())), pa.array(runs, pa.list_(pa.int64()))]
            yield pa.record_batch([*batch.columns[:2], *arrays], ["key", "order", "lines", "words", "runs"])

    source = in_small_batches(docs).filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("key", F.col("doc_id").alias("order"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(split, f"key long, order {kind}, lines array<bigint>, words array<int>, runs array<bigint>")


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``key`` and ``places`` (from 0) of the lines to delete from each document that repeats an earlier one."""
    hashed = stored(hashed_lines(docs, least_words), "document-lines").dropDuplicates(["key"])
    rank = F.struct("order", "key")
    runs = hashed.select(rank.alias("doc"), F.explode("runs").alias("run"))
    first = runs.groupBy("run").agg(F.min("doc").alias("first"), F.count("*").alias("holders")).filter("holders > 1").drop("holders")
    pairs = runs.join(first, "run").filter("first != doc").select(F.col("first.key").alias("first"), F.col("doc.key").alias("later")).distinct()
    earlier = hashed.select(F.col("key").alias("first"), F.col("lines").alias("left"))
    later = hashed.select(F.col("key").alias("later"), F.col("lines").alias("right"), "words")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                rows = batch.slice(low, 1000).to_pydict()
                found = [shared_blocks(a, b, w, least_words) if sum(w) >= least_words else []
                         for a, b, w in zip(rows["left"], rows["right"], rows["words"])]
                keep = np.array([len(places) > 0 for places in found], bool)
                yield pa.record_batch([
                    pa.array(rows["later"], pa.int64()).filter(pa.array(keep)),
                    pa.array([p for p in found if p], pa.list_(pa.int32()))], ["key", "places"])

    return (
        pairs.join(earlier, "first").join(later, "later").select("later", "left", "right", "words")
        .mapInArrow(align, "key long, places array<int>")
        .groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    )


def dedup_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All columns of ``docs``, its ``text`` without repeated passages, and ``deleted_lines``, how many lines went.

    Earlier means the smaller ``doc_id``, then the smaller hash of the text. Blank lines have no words, but
    belong to blocks. Rows with equal id and text are one document and lose the same lines; rows with a null id or text
    stay as they are. A document that repeats others all through ends empty. A column ``deleted_lines`` is replaced.
    """
    at = F.xxhash64("doc_id", F.xxhash64("text"))
    cuts = repeated_lines(docs.select("doc_id", "text", at.alias("key")), least_words).select(F.col("key").alias("cut_key"), "places")
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    places = F.col("places")
    kept = F.filter(F.split("doc.text", "\n"), lambda line, i: ~F.array_contains(places, i))
    text = F.when(places.isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    columns = [text if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns if name != "deleted_lines"]
    return (
        docs.select(whole, at.alias("key")).join(cuts, F.col("key") == F.col("cut_key"), "left")
        .select(*columns, F.coalesce(F.size(places), F.lit(0)).alias("deleted_lines"))
    )
