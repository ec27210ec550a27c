"""Subword lattice likelihood: a text's probability summed over all its segmentations.

A unigram model gives every piece of an existing subword vocabulary a score. A word can be
cut into pieces in many ways; the forward recursion adds the probabilities of all cuts, in log space,
in one pass over the word. Words that the corpus repeats are pieces of their own, one
edge across the lattice, discounted to leave room for spelling out other words. Scores of words
and pieces come from counts over the whole corpus.

Words are runs of bytes other than space and 0x09 to 0x0D, with A-Z folded to a-z. Each text ends with one
end token, which the word table holds as the empty word.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.words import in_small_batches
from tickwatch.session import stored

#: A task gives on its counts when it holds so many words, about 60 MB.
COUNTED_WORDS = 400_000
#: Workers hold the scores of words that make up at least this share of all tokens, so 300,000 words at most.
FREQUENT = 1 / 300_000
END = b""


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_key(word: bytes) -> int:
    """A signed 64-bit key; among ten billion words, a few may share one."""
    return int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)


@functools.cache
def vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The subword vocabulary in a file, and the bytes of each piece, a space for the mark of a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        control = model.is_control(i) or model.is_unknown(i)
        pieces.append(b"" if control else bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode())
    return model, pieces


@dataclass
class Lattice:
    """Log scores of pieces, and the share of probability that words have as pieces of their own."""

    pieces: dict[bytes, float]
    stop: float
    end: float
    discount: float
    tokens: int
    words: int

    def __post_init__(self):
        self.longest = max(map(len, self.pieces))

    def spelled(self, word: bytes) -> float:
        """Log probability of a word over all ways to cut it into pieces."""
        text, pieces, forward = b" " + word, self.pieces, [0.0]
        for end in range(1, len(text) + 1):
            ways = []
            for start in range(max(0, end - self.longest), end):
                score = pieces.get(text[start:end])
                if score is not None:
                    ways.append(forward[start] + score)
            best = max(ways)
            forward.append(best if len(ways) == 1 else best + math.log(sum(math.exp(way - best) for way in ways)))
        return forward[-1] + self.stop

    def score(self, word: bytes, count: int) -> float:
        """Log10 probability of the next token; the empty word is the end of the text."""
        if word == END:
            return math.log10(self.end)
        whole = max(count - self.discount, 0) / self.tokens if self.tokens else 0.0
        escape = self.discount * self.words / self.tokens if self.tokens else 1.0
        spelled = self.spelled(word) + math.log(escape)
        either = spelled if not whole else max(spelled, math.log(whole)) + math.log1p(math.exp(-abs(spelled - math.log(whole))))
        return (either + math.log(1 - self.end)) / math.log(10)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` in texts with ``train``; words of other texts only are there with 0."""

    def rows(counts: Counter, others: set[bytes]) -> pa.RecordBatch:
        counts.update(dict.fromkeys(others, 0))
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, others = Counter({END: 0}), set()
        for batch in batches:
            for train, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if train:
                    counts.update(words)
                    counts[END] += 1
                else:
                    others.update(words)
            if len(counts) + len(others) > COUNTED_WORDS:
                yield rows(counts, others)
                counts, others = Counter(), set()
        yield rows(counts, others)

    return docs.select("train", "text").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_lattice(counts: DataFrame, vocabulary_file: str) -> Lattice:
    """Scores for the vocabulary's pieces, from how it cuts each different word of the training texts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, pieces = vocabulary(vocabulary_file)
        for batch in batches:
            ids = model.encode([word.decode() for word in batch.column(0).to_pylist()])
            uses = np.bincount(np.fromiter((i for word in ids for i in word), np.int64), minlength=len(pieces))
            used = np.flatnonzero(uses)
            yield pa.record_batch([pa.array(used), pa.array(uses[used])], ["piece", "uses"])

    known = counts.filter((F.col("count") > 0) & (F.length("word") > 0))
    uses = known.select("word").mapInArrow(cut, "piece long, uses long").groupBy("piece").agg(F.sum("uses")).collect()
    stats = counts.agg(
        F.sum(F.when(F.length("word") > 0, F.col("count"))), F.sum(F.when(F.length("word") == 0, F.col("count"))),
        *[F.count_if((F.length("word") > 0) & condition) for condition in (F.col("count") > 0, F.col("count") == 1, F.col("count") == 2)],
    ).first()
    tokens, texts, words, once, twice = (value or 0 for value in stats)
    weight = {bytes([byte]): 1.0 for byte in range(256)}
    pieces = vocabulary(vocabulary_file)[1]
    for piece, n in uses:
        if pieces[piece]:
            weight[pieces[piece]] = weight.get(pieces[piece], 0) + n
    total = sum(weight.values()) + words + 1
    return Lattice(
        {piece: math.log(n / total) for piece, n in weight.items()}, math.log((words + 1) / total),
        (texts + 1) / (tokens + texts + 2), once / (once + 2 * twice) if 0 < once and twice else 0.5, tokens, words)


def score_texts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Score every whole text under a model of the texts with ``train``.

    ``docs`` has ``doc_id``, ``text`` and ``train``. Returns ``doc_id``, ``train``, ``n_tokens``, ``n_known`` (tokens that the
    training texts hold), ``train_tokens``, ``score`` (log10 probability of the text with its end) and
    ``base_score`` (the same with add-one smoothed word counts). A null text is empty and has its end token
    only; a null ``train`` is false. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    docs = in_small_batches(docs).select("doc_id", F.coalesce("train", F.lit(False)).alias("train"), "text")
    counts = stored(count_words(docs), "word-counts")
    model = fit_lattice(counts, vocabulary_file)
    size = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v")).first()
    base = math.log10(size.n + size.v + 1)
    shared_model = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = shared_model.value
        for batch in batches:
            words, numbers = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            yield pa.record_batch([
                batch.column(0), batch.column(1), pa.array(map(word_key, words), pa.int64()),
                pa.array(map(lattice.score, words, numbers), pa.float64()),
            ], ["word", "count", "key", "score"])

    scored = stored(counts.mapInArrow(score, "word binary, count long, key long, score double"), "word-scores")
    frequent = scored.filter((F.col("count") >= size.n * FREQUENT) | (F.length("word") == 0)).toArrow()
    table = {
        word: (1 if n else 0, math.log10(n + 1) - base, value)
        for word, n, value in zip(*(frequent[name].to_pylist() for name in ("word", "count", "score")))
    }
    table.setdefault(END, (0, -base, math.log10(model.end)))
    shared_table = spark.sparkContext.broadcast(table)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared_table.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = Counter(words_of(text.as_py()))
                words[END] += 1
                known, base_sum, score_sum, keys, times = 0, 0.0, 0.0, [], []
                for word, n in words.items():
                    if hit := frequent.get(word):
                        known += n * hit[0]
                        base_sum += n * hit[1]
                        score_sum += n * hit[2]
                    else:
                        keys.append(word_key(word))
                        times.append(n)
                rows.append((words.total(), known, base_sum, score_sum, keys, times))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int32()))
            sums = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.record_batch([*batch.columns[:3], *sums], ["row", "doc_id", "train", "n_tokens", "known", "base", "sum", "keys", "times"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "train", "text").mapInArrow(
            add_up, f"row long, doc_id {id_type}, train boolean, n_tokens long, known long, base double, sum double, "
            "keys array<long>, times array<int>"), "text-scores")
    rare = (
        texts.select("row", F.explode(F.arrays_zip("keys", "times")).alias("word"))
        .select("row", F.col("word.keys").alias("key"), F.col("word.times").alias("times"))
        .join(scored.filter(F.col("count") < size.n * FREQUENT).select("key", "count", "score"), "key")
        .groupBy("row").agg(
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * (F.log10(F.col("count") + 1) - base)).alias("rare_base"),
            F.sum(F.col("times") * F.col("score")).alias("rare_sum"))
    )
    plus = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return texts.join(rare, "row", "left").select(
        "doc_id", "train", "n_tokens", plus("known", "rare_known").alias("n_known"),
        F.lit(size.n).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"), plus("sum", "rare_sum").alias("score"))
