"""Quality classifier: a factorisation machine over hashed words and the shape of a text.

The score of a document adds a weight for each of its features and, for each pair of features,
the product of their values and of two short vectors. By the identity
``2 * sum of pairs = (sum of vectors)**2 - sum of squared vectors`` that takes one pass over the
features. Features are the text's distinct words, hashed to buckets, and statistics
of its shape; further numeric columns can be added as metadata.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwatch.llm.words import hash_words, in_small_batches, text_bytes

BUCKETS = 1 << 15
FACTORS = 8
#: At most so many labelled rows are learned from, about 200 MB of features.
MOST_ROWS = 20_000
STEPS, BATCH, RATE, SHRINK = 300, 256, 0.05, 1e-5
#: Texts of about so many bytes are turned into features at once.
TEXT_SLICE = 4 << 20

SHAPE = ("bytes", "words", "word_length", "distinct", "repeated_next", "upper", "digits", "symbols", "bars", "lines")


def shape_of(data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, ranges: np.ndarray,
             distinct: np.ndarray) -> np.ndarray:
    """The statistics named in ``SHAPE`` for each text, from its bytes and word hashes."""
    def share(hit: np.ndarray) -> np.ndarray:
        ends = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
        return (ends[bounds[1:]] - ends[bounds[:-1]]) / np.maximum(size, 1)

    size, words = np.diff(bounds), np.diff(ranges)
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    digit = (data >= ord("0")) & (data <= ord("9"))
    plain = letter | digit | (data <= 32) | (data >= 128) | np.isin(data, list(b".,"))
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]]))])
    return np.column_stack([
        np.log1p(size), np.log1p(words), size / np.maximum(words, 1) / 10, distinct / np.maximum(words, 1),
        (again[ranges[1:]] - again[ranges[:-1]]) / np.maximum(words, 1), share(letter & (data < ord("a"))),
        share(digit), share(plain == 0), share(data == ord("|")) * 10, np.log1p(share(data == ord("\n")) * 1000),
    ]).astype(np.float32)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the distinct words of all texts in a row, their range for each text, and the shapes."""
    hashes, ranges = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ranges))
    pairs = np.unique(owner * BUCKETS + (hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
    split = np.searchsorted(pairs, np.arange(len(texts) + 1) * BUCKETS)
    data, bounds = text_bytes(texts)
    return (pairs % BUCKETS).astype(np.int32), split, shape_of(data, bounds, hashes, ranges, np.diff(split))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``TEXT_SLICE`` bytes each, one text at least."""
    _, bounds = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + TEXT_SLICE, "right")) - 1)
        yield low, high
        low = high


@dataclass
class FactorisationMachine:
    """Weights of the features: of word buckets first, then of the dense columns."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Dense columns on one scale; a missing value counts as the mean."""
        scaled = np.clip((columns - self.mean) / self.spread, -5, 5) / np.sqrt(columns.shape[1])
        return np.nan_to_num(scaled).astype(np.float32)

    def terms(self, buckets: np.ndarray, split: np.ndarray, dense: np.ndarray):
        """For each document: the value of each of its words, the linear part, the sum of vectors, and of squares."""
        counts = np.diff(split)
        owner = np.repeat(np.arange(len(counts)), counts)
        value = (1 / np.sqrt(np.maximum(counts, 1))).astype(np.float32)
        parts = np.zeros((len(counts), 1 + 2 * FACTORS), np.float32)
        full = np.flatnonzero(counts)
        if len(full):
            v = self.vectors[buckets]
            rows = np.column_stack([self.weights[buckets], v, v * v])
            parts[full] = np.add.reduceat(rows, split[:-1][full], axis=0)
        w, v = self.weights[BUCKETS:], self.vectors[BUCKETS:]
        linear = parts[:, 0] * value + dense @ w
        total = parts[:, 1:1 + FACTORS] * value[:, None] + dense @ v
        squares = parts[:, 1 + FACTORS:] * (value ** 2)[:, None] + dense ** 2 @ v ** 2
        return owner, value, linear, total, squares

    def margins(self, buckets: np.ndarray, split: np.ndarray, dense: np.ndarray) -> np.ndarray:
        _, _, linear, total, squares = self.terms(buckets, split, dense)
        return self.bias + linear + 0.5 * (total ** 2 - squares).sum(axis=1)

    def scores(self, texts: pa.Array, metadata: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        out = [np.zeros(0)]
        for low, high in slices(texts):
            buckets, split, shape = features(texts[low:high])
            dense = self.dense(np.hstack([shape, metadata[low:high]]))
            out.append(1 / (1 + np.exp(-self.margins(buckets, split, dense).astype(np.float64))))
        return np.concatenate(out)


def fit(buckets: list[np.ndarray], columns: np.ndarray, labels: np.ndarray) -> FactorisationMachine:
    """Learn by stochastic gradient steps whose size falls for weights that moved much (AdaGrad)."""
    random = np.random.Generator(np.random.PCG64(6))
    size = BUCKETS + columns.shape[1]
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    mean = np.nan_to_num(np.nanmean(np.vstack([columns, columns[:1] * 0 if len(columns) else np.zeros((1, columns.shape[1]))]), axis=0))
    spread = np.nan_to_num(np.nanstd(columns, axis=0)) + 1e-3 if len(columns) else np.ones(columns.shape[1])
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(size, np.float32),
        random.normal(0, 0.05, (size, FACTORS)).astype(np.float32), mean, spread)
    dense = model.dense(columns)
    moved_w, moved_v = np.full(size, 1e-4, np.float32), np.full((size, FACTORS), 1e-4, np.float32)
    for _ in range(STEPS if len(labels) else 0):
        rows = random.choice(len(labels), min(BATCH, len(labels)), replace=False)
        some, split = np.concatenate([buckets[i] for i in rows]), np.cumsum([0] + [len(buckets[i]) for i in rows])
        x = dense[rows]
        owner, value, linear, total, squares = model.terms(some, split, x)
        margin = model.bias + linear + 0.5 * (total ** 2 - squares).sum(axis=1)
        error = ((1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)).astype(np.float32)
        used, where = np.unique(some, return_inverse=True)
        scale = (error * value)[owner]
        down_w = np.bincount(where, scale, len(used))
        own = np.bincount(where, (error * value ** 2)[owner], len(used))
        pull = total[owner] * scale[:, None]
        down_v = np.column_stack([np.bincount(where, pull[:, f], len(used)) for f in range(FACTORS)])
        down_v -= own[:, None] * model.vectors[used]
        every = np.concatenate([used, np.arange(BUCKETS, size)])
        step_w = np.concatenate([down_w, error @ x]) + SHRINK * model.weights[every]
        step_v = np.vstack([down_v, x.T @ (error[:, None] * total) - (x ** 2).T @ error[:, None] * model.vectors[BUCKETS:]])
        step_v += SHRINK * model.vectors[every]
        moved_w[every] += step_w ** 2
        moved_v[every] += step_v ** 2
        model.weights[every] -= RATE * step_w / np.sqrt(moved_w[every])
        model.vectors[every] -= RATE * step_v / np.sqrt(moved_v[every])
        model.bias -= RATE * float(error.sum())
    return model


def metadata_of(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    """Numeric columns of a batch side by side; a null is not a number."""
    columns = [batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in names]
    return np.column_stack(columns) if columns else np.zeros((batch.num_rows, 0))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "label", key: str = "doc_id", text: str = "text",
                  metadata: Sequence[str] = (), most_rows: int = MOST_ROWS) -> FactorisationMachine:
    """Fit the classifier to ``labels`` (``key`` and ``label``, 0 or 1) of texts in ``docs``.

    It learns from ``most_rows`` labels at most, those whose hashed key is least. Other labels and rows without
    a key are left out; a null text is an empty one. Without rows the model scores 0.5.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key).alias("its_key"), F.col(label).cast("double").alias("its_label"))
        .orderBy(F.xxhash64("its_key"), "its_key", "its_label").limit(most_rows)
    )
    # Only columns named here, so that none of the documents' own can clash.
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *[F.col(name).cast("double").alias(f"m{i}") for i, name in enumerate(metadata)])
    sample = in_small_batches(own).join(F.broadcast(chosen), F.col("key") == F.col("its_key"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            meta = metadata_of(batch, [f"m{i}" for i in range(len(metadata))])
            for low, high in slices(texts):
                buckets, split, shape = features(texts[low:high])
                dense = np.hstack([shape, meta[low:high]]).astype(np.float32)
                yield pa.record_batch([
                    batch.column("label")[low:high],
                    pa.array([buckets[a:b].tobytes() for a, b in zip(split[:-1], split[1:])], pa.binary()),
                    pa.array([row.tobytes() for row in dense], pa.binary()),
                ], ["label", "buckets", "dense"])

    rows = (
        sample.select("text", F.col("its_label").alias("label"), *[f"m{i}" for i in range(len(metadata))])
        .mapInArrow(extract, "label double, buckets binary, dense binary")
        .orderBy(F.xxhash64("buckets", "dense"), "label").toArrow()
    )
    width = len(SHAPE) + len(metadata)
    dense = np.frombuffer(b"".join(rows["dense"].to_pylist()), np.float32).reshape(-1, width)
    buckets = [np.frombuffer(value, np.int32) for value in rows["buckets"].to_pylist()]
    return fit(buckets, dense, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", metadata: Sequence[str] = (),
                  keep: Sequence[str] = ("doc_id",), into: str = "score") -> DataFrame:
    """The columns ``keep`` of every document and its probability of label 1, as ``into``.

    Whole texts are scored; null and empty ones have a score as well.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    inputs = [f"m{i}" for i in range(len(metadata))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = shared.value.scores(batch.column("scored_text"), metadata_of(batch, inputs))
            kept = [batch.column(i) for i in range(len(keep))]
            yield pa.record_batch([*kept, pa.array(values)], schema=schema_of(batch, kept))

    def schema_of(batch: pa.RecordBatch, kept: list) -> pa.Schema:
        return pa.schema([*[batch.schema.field(i).with_name(name) for i, name in enumerate(keep)], pa.field(into, pa.float64())])

    chosen = docs.select(*[F.col(name).alias(f"kept{i}") for i, name in enumerate(keep)], F.col(text).alias("scored_text"),
                         *[F.col(name).cast("double").alias(alias) for name, alias in zip(metadata, inputs)])
    fields = StructType([*[docs.schema[name] for name in keep], StructField(into, DoubleType())])
    return in_small_batches(chosen).mapInArrow(score, fields)
