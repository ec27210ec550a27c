"""Pack documents into training sequences along a space-filling curve.

Hashed word vectors, projected to a few dimensions, place similar documents close together; the
Hilbert curve visits near places one after another. Documents sorted by their key on the curve
are encoded and joined end to end, and the row of tokens is cut at every full sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.encoding import token_ids, vocabulary_path
from tickwatch.llm.words import hash_words, in_small_batches

BUCKETS, DIMENSIONS, BITS = 256, 4, 12
#: Token that ends each document.
SEPARATOR = 0


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates from 0 to ``2**bits - 1``.

    From the highest bit down, each step swaps or mirrors the lower bits so that the curve enters and leaves
    every cell at its neighbours; the bits are then Gray-decoded and interleaved.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            high = (x[axis] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> bit) & 1
    return keys


def places(texts: pa.Array) -> np.ndarray:
    """Coordinates of each text: hashed word counts, damped, under a fixed random projection."""
    hashes, ranges = hash_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(ranges))
    cells = owner * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64)
    vectors = np.log1p(np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    axes = np.random.Generator(np.random.PCG64(7)).normal(0, 1, (BUCKETS, DIMENSIONS))
    spread = 1 / (1 + np.exp(-1.7 * (vectors @ axes)))
    return (spread * ((1 << BITS) - 1)).astype(np.int64)


def with_curve_key(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``curve``, the Hilbert key of the text."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                keys = hilbert_keys(places(part.column(1)), BITS)
                yield pa.record_batch([*part.columns, pa.array(keys, pa.int64())], ["doc_id", "text", "curve"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(add, f"doc_id {id_type}, text string, curve long")


def pack_documents(docs: DataFrame, length: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens.

    A document (``doc_id``, ``text``) is its token ids and a separator, so a null or empty text is one token. Returns
    one row per piece: ``doc_id``, ``start`` and ``length`` in its document, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids``, little-endian unsigned 32-bit numbers. Only the last sequence of a task is not full.
    Repeated rows are documents of their own. No documents: no rows.
    """
    path = vocabulary or vocabulary_path()
    id_type = docs.schema["doc_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, first = 0, TaskContext.get().partitionId() << 40
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                rows = []
                for doc, text in zip(batch["doc_id"][low:low + 500].to_pylist(), batch["text"][low:low + 500]):
                    ids = np.append(token_ids(text.as_py(), path), np.uint32(SEPARATOR)).astype("<u4")
                    start = 0
                    while start < len(ids):
                        offset = filled % length
                        piece = ids[start:start + length - offset]
                        rows.append((doc, start, len(piece), len(ids), first + filled // length, offset, piece.tobytes()))
                        start += len(piece)
                        filled += len(piece)
                columns = list(zip(*rows))
                kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary()]
                yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return (
        with_curve_key(docs).withColumn("tie", F.xxhash64("doc_id"))
        .repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie", "doc_id", "text")
        .select("doc_id", "text")
        .mapInArrow(pack, f"doc_id {id_type.simpleString()}, start long, length long, doc_tokens long, "
                    "sequence_id long, offset long, ids binary")
    )
