"""Word hashes of whole Arrow batches of texts.

Words are runs of bytes other than space and the ASCII controls 0x09 to 0x0D, with
A-Z folded to a-z. One polynomial over a table of random numbers, evaluated with
array operations on slices of the batch's text buffer, hashes every word of a batch;
a word may be of any length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WHITE = b" \t\n\x0b\x0c\r"
SLICE = 1 << 18
BATCH_BYTES = 4 << 20
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
POWERS = np.cumprod(np.array([1] + [BASE] * (SLICE - 1), dtype=np.uint64))
INVERSES = np.cumprod(np.array([1] + [pow(BASE, -1, 1 << 64)] * (SLICE - 1), dtype=np.uint64))

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[list(WHITE)] = False
VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, MASK, 256, dtype=np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]
VALUES[~IN_WORD] = 0


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, of which its session sends a few MB at a time to Python, however long they are."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the range of them each text has.

    Text ``i`` has the hashes from ``ranges[i]`` up to ``ranges[i + 1]``.
    """
    data, bounds = text_bytes(texts)
    starts, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    last = None
    for low in range(0, len(data), SLICE):
        part = data[low:low + SLICE]
        inside = IN_WORD[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        if low and IN_WORD[data[low - 1]]:
            first[0] = False
        texts_here = bounds[slice(*np.searchsorted(bounds, (low, low + len(part))))] - low
        first[texts_here] = inside[texts_here]
        at = np.flatnonzero(first)
        values = VALUES[part] * POWERS[:len(part)]
        if last is not None:  # the slice may begin within the last word
            rest = int(values[:at[0] if len(at) else None].sum())
            sums[-1][-1] = (int(sums[-1][-1]) + rest * pow(BASE, low - last, 1 << 64)) & MASK
        if len(at):
            sums.append(np.add.reduceat(values, at) * INVERSES[at])
            starts.append(at + low)
            last = int(starts[-1][-1])
    return mix(np.concatenate(sums)), np.searchsorted(np.concatenate(starts), bounds)
