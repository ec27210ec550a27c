"""Row-frame windows over per-ticker series that do not serialise on hot keys.

Every rolling statistic in the marts is a window partitioned by ticker and
ordered by time. A plain ``Window.partitionBy(ticker)`` sends each ticker to a
single task, and a ticker can hold a large share of all rows. Such series are
cut into *chunks* of about equal numbers of rows:

1. One aggregate counts the rows of each ticker. Only tickers with more rows
   than a chunk should have are cut; without any, the window is the plain one.
2. A sample of their rows, sorted in series order, gives the cuts: a small
   table with at most one row per chunk. It does not matter how the rows lie
   in time: an odd date or a burst only moves the cuts.
3. Each row finds its chunk by binary search in its ticker's cuts, as an
   expression inside the scan. Nothing is written, and rows are shuffled once.
4. The last ``lookback`` rows of each chunk are copied to the chunks after it
   as context; the window runs per (ticker, chunk), and the copies are removed.

Rows that are equal in the whole series order are interchangeable. They stay in
one chunk unless they would fill several; then they are dealt over these at random.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK = "_series_chunk"
POS = "_series_pos"
# True on a chunk's last row and on its last row with a non-null time: the only
# candidates for a ticker's "latest row" (latest time, null times oldest).
LATEST_CANDIDATE = "_series_latest_candidate"
_CTX = "_series_context"
_TAIL_RANK = "_series_tail_rank"
_KEY, _CUTS, _PLACE = "_cut_key", "_cuts", "_series_place"

# Rows of context a five-row frame needs: the four rows before the current one.
DEFAULT_LOOKBACK = 4
# One task sorts and scans this many rows in seconds, so smaller chunks gain nothing.
LEAST_CHUNK_ROWS = 1_000_000
# Sampled rows per chunk; cuts then miss the wanted size by about a seventh.
SAMPLES_PER_CHUNK = 50
# Equal rows are dealt over several chunks only where each gets about this many or more.
LEAST_EQUAL_ROWS = 100


def ascending(order: Sequence[str]) -> list[Column]:
    """Series order: every column ascending with nulls last."""
    return [F.col(c).asc_nulls_last() for c in order]


def descending(order: Sequence[str]) -> list[Column]:
    """The exact reverse of :func:`ascending`."""
    return [F.col(c).desc_nulls_first() for c in order]


@dataclass(frozen=True)
class Cuts:
    """Where the series of large keys are cut: one row per key, with its cuts in ascending order."""

    table: DataFrame
    most: int
    deal_equal_rows: bool


def _place(order: Sequence[str]) -> Column:
    """A row's place in its series as one value that compares like :func:`ascending`."""
    return F.struct(*[part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))])


def series_cuts(df: DataFrame, key: str, order: Sequence[str], chunks: int | None = None) -> Cuts | None:
    """Cuts that leave each chunk about ``1 / chunks`` of all rows, or None if no key has more.

    By default there are as many chunks as shuffle partitions, but none smaller than
    ``LEAST_CHUNK_ROWS``. Only keys larger than a chunk and their cuts are
    collected, each fewer than there are chunks.
    """
    conf = df.sparkSession.conf
    parts = chunks or int(
        conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) or conf.get("spark.sql.shuffle.partitions"))
    if parts == 1:
        return None
    sizes = df.groupBy(F.col(key).alias(_KEY)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    wanted = F.greatest(total / parts, F.lit(1.0 if chunks else float(LEAST_CHUNK_ROWS)))
    large = sizes.withColumn("wanted", wanted).filter(F.col("rows") > F.col("wanted")).collect()
    if not large:
        return None
    rows = large[0]["wanted"]
    keys = df.sparkSession.createDataFrame([(r[_KEY],) for r in large], df.select(F.col(key).alias(_KEY)).schema)
    share = min(1.0, SAMPLES_PER_CHUNK / rows)
    sample = df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col(_KEY)), "left_semi").sample(share, seed=7)
    nth = F.row_number().over(Window.partitionBy(key).orderBy(*ascending(order)))
    step = max(1, round(rows * share))
    found = sample.select(F.col(key).alias(_KEY), _place(order).alias(_PLACE), nth.alias("nth")).filter(F.col("nth") % step == 0)
    deal = rows >= LEAST_EQUAL_ROWS
    gather = F.collect_list if deal else F.collect_set
    table = found.groupBy(_KEY).agg(F.array_sort(gather(_PLACE)).alias(_CUTS))
    collected = table.collect()
    if not collected:
        return None
    return Cuts(df.sparkSession.createDataFrame(collected, table.schema), max(len(r[_CUTS]) for r in collected), deal)


def _passed(place: Column, most: int, strictly: bool) -> Column:
    """How many of the sorted ``_cuts`` lie at or before ``place`` (``strictly``: before it), by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(most.bit_length()))])

    def further(at: Column, step: Column) -> Column:
        cut = F.get(F.col(_CUTS), at + step - 1)
        return F.when(cut < place if strictly else cut <= place, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further)


def with_chunks(df: DataFrame, key: str, order: Sequence[str], cuts: Cuts | None, large_only: bool = False) -> DataFrame:
    """``df`` with each row's chunk, which never falls along a series; ``large_only`` leaves out keys without cuts."""
    if cuts is None:
        return df.withColumn(CHUNK, F.lit(0))
    # Bounded: at most one cut per chunk.
    placed = df.join(F.broadcast(cuts.table), F.col(key).eqNullSafe(F.col(_KEY)), "inner" if large_only else "left").withColumn(
        _PLACE, _place(order))
    chunk = _passed(F.col(_PLACE), cuts.most, False)
    if cuts.deal_equal_rows:
        equal = chunk - _passed(F.col(_PLACE), cuts.most, True)
        chunk = F.when(equal > 1, chunk - F.floor(F.rand(11) * equal).cast("int")).otherwise(chunk)
    return placed.withColumn(CHUNK, F.when(F.col(_CUTS).isNull(), 0).otherwise(chunk)).drop(_KEY, _CUTS, _PLACE)


def rolling_apply(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    compute: Callable[[WindowSpec], dict[str, Column]],
    chunks: int | None = None,
    lookback: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Add the columns ``compute(w)`` returns, evaluated over the series window ``w``.

    ``w`` is partitioned by ``key`` (and the chunk) and ordered by ``order``
    ascending with nulls last; ``order[0]`` must be the event time. Frames in
    ``compute`` may look back at most ``lookback`` rows; ``lead`` sees only
    the rest of the row's chunk. The result keeps every input row and column,
    plus ``_series_chunk`` and ``_series_pos`` (together they give the row's
    place in its series) and ``_series_latest_candidate``.
    """
    cuts = series_cuts(df, key, order, chunks)
    rows = with_chunks(df, key, order, cuts).withColumn(_CTX, F.lit(False))
    if cuts is not None:
        tail = Window.partitionBy(key, CHUNK).orderBy(*descending(order))
        context = (
            with_chunks(df, key, order, cuts, large_only=True)
            .withColumn(_TAIL_RANK, F.row_number().over(tail))
            .filter(F.col(_TAIL_RANK) <= lookback)
            .drop(_TAIL_RANK)
            .withColumn("_step", F.explode(F.sequence(F.lit(1), F.lit(lookback))))
            .withColumn(CHUNK, F.col(CHUNK) + F.col("_step"))
            .drop("_step")
        )
        rows = rows.unionByName(context.withColumn(_CTX, F.lit(True)))
    # Without cuts the series is one chunk, and the plain window needs no further key.
    w = Window.partitionBy(key, *([] if cuts is None else [CHUNK])).orderBy(
        *([] if cuts is None else [F.col(_CTX).desc()]), *ascending(order))
    ts = F.col(order[0])
    is_last = F.lead(F.lit(True)).over(w).isNull()
    last_timed = ts.isNotNull() & F.lead(ts).over(w).isNull()
    return rows.select(
        *[F.col(c) for c in df.columns],
        F.col(CHUNK),
        F.col(_CTX),
        F.row_number().over(w).alias(POS),
        (is_last | last_timed).alias(LATEST_CANDIDATE),
        *[expr.alias(name) for name, expr in compute(w).items()],
    ).filter(~F.col(_CTX)).drop(_CTX)


def recent_rows(
    df: DataFrame, key: str, order: Sequence[str], since: Column, lookback: int = DEFAULT_LOOKBACK
) -> DataFrame:
    """Rows from the time ``since`` on, and the last ``lookback`` rows of each key before it.

    Frames of the former are whole, so windows need not run over older rows.
    """
    time = F.col(order[0])
    last = F.row_number().over(Window.partitionBy(key).orderBy(*descending(order)))
    context = df.filter(time < since).withColumn(_TAIL_RANK, last).filter(F.col(_TAIL_RANK) <= lookback)
    return df.filter(time >= since).unionByName(context.drop(_TAIL_RANK))


def plain_window(key: str, order: Sequence[str]) -> WindowSpec:
    """The unchunked series window, for comparisons with the chunked form."""
    return Window.partitionBy(key).orderBy(*ascending(order))
