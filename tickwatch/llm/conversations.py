"""Repair of conversation structure at the least cost, by a dynamic programme over runs.

A well-formed conversation is an optional system turn and then pairs of a user and an assistant turn. Turns are
kept, given another role, deleted or inserted, each at a cost. What a turn allows depends only on
its *symbol*, made of role and fault, so that equal consecutive symbols form a run. The programme's step
over one turn is a small min-plus matrix between the roles that came last; a run's step is
that matrix to the power of its length, put together from cached binary powers. Going
back over the runs gives the least cost, and the cheapest edits are then read off forwards.

Turns pass Python as a stream in conversation order. What a task holds of one conversation is a
letter per turn; sorting and grouping happen in Spark, which can spill.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwatch.llm.words import in_small_batches
from tickwatch.session import stored

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 60
#: The initial of the role that came last ('' before the first turn), and the initials that may follow.
LAST = ("", "s", "u", "a")
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
#: Turns of a run whose costs are held at once while edits are read off.
BLOCK = 1024
WHITE = " \t\n\x0b\x0c\r"

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def times(left: Matrix, right: Matrix) -> Matrix:
    """The min-plus product of two matrices."""
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*right)) for row in left)


def before(step: Matrix, costs: Vector) -> Vector:
    """The costs of finishing, before a step, from those after it."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in step)


def spoken(last: str) -> str:
    """The role that an inserted or renamed turn takes: the only one of user and assistant that may follow."""
    return "a" if last == "u" else "u"


def choices(symbol: str, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits of a turn as letter, cost and the role that then came last, in alphabetical order.

    Symbols are 'x' for a turn that has to go, else the role's initial ('o' for any that no conversation
    has), in upper case if the text breaks off.
    """
    yield "D", DELETE, last
    if symbol != "x":
        broken = TRUNCATED * symbol.isupper()
        if symbol.lower() in FOLLOWS[last]:
            yield "K", broken, symbol.lower()
        yield "R", REROLE + broken, spoken(last)


def between(edges: Iterator[tuple[str, str, int]]) -> Matrix:
    costs = {(a, b): cost for a, b, cost in sorted(edges, key=lambda edge: -edge[2])}
    return tuple(tuple(costs.get((a, b), NEVER) for b in LAST) for a in LAST)


def insertions() -> Matrix:
    """Costs of any number of insertions between two turns."""
    one = between(itertools.chain(((a, a, 0) for a in LAST), ((a, spoken(a), INSERT) for a in LAST)))
    return times(times(one, one), one)


INSERTIONS = insertions()
#: Costs of finishing after the last turn; a conversation may end empty or after an assistant.
END = before(INSERTIONS, (0, NEVER, NEVER, 0))


@functools.cache
def power(symbol: str, bit: int) -> Matrix:
    """The step over ``2 ** bit`` turns of one symbol."""
    if bit:
        return times(power(symbol, bit - 1), power(symbol, bit - 1))
    return times(INSERTIONS, between((a, b, cost) for a in LAST for _, cost, b in choices(symbol, a)))


def over_run(symbol: str, length: int, costs: Vector) -> Vector:
    """The costs of finishing before a run of equal symbols, from those after it."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            costs = before(power(symbol, bit), costs)
    return costs


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The least cost of repairing turns with these symbols, and the edits; of equally cheap ones the first in the alphabet."""
    runs = [(symbol, sum(1 for _ in turns)) for symbol, turns in itertools.groupby(symbols)]
    ends = [END]
    for symbol, length in reversed(runs):
        ends.append(over_run(symbol, length, ends[-1]))
    total, last, edits = ends.pop()[0], "", []
    for symbol, length in runs:
        end = ends.pop()
        for left in range(length, 0, -BLOCK):
            costs = [over_run(symbol, max(0, left - BLOCK), end)]
            for _ in range(min(BLOCK, left)):
                costs.append(before(power(symbol, 0), costs[-1]))
            while len(costs) > 1:
                letter, last = next_edit(symbol, last, costs[-1], costs[-2])
                edits.append(letter)
                if letter != "I":
                    costs.pop()
    while END[LAST.index(last)]:
        edits.append("I")
        last = spoken(last)
    return total, "".join(edits)


def next_edit(symbol: str, last: str, here: Vector, after: Vector) -> tuple[str, str]:
    """The first edit in the alphabet that keeps to the least cost ``here``, and the role that then came last."""
    least = here[LAST.index(last)]
    fitting = [(letter, role) for letter, cost, role in choices(symbol, last) if cost + after[LAST.index(role)] == least]
    if INSERT + here[LAST.index(spoken(last))] == least:
        fitting.append(("I", spoken(last)))
    return min(fitting)


@functools.lru_cache(100_000)
def short_edits(symbols: str) -> tuple[int, str]:
    """:func:`cheapest_edits` of a short conversation; many share their symbols."""
    return cheapest_edits(symbols)


def in_turn_order(key: str) -> list[Column]:
    """Turns of a conversation, those without a number first; of one number by role, then by text.

    Texts compare by their first characters, which keeps long ones out of the sort, then by hash.
    """
    return [F.col(key), F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("text_key")]


def read_turns(turns: DataFrame, key: str) -> DataFrame:
    filled = turns.select(F.col(key).alias("its_key"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                          F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.select("*", F.left("text", F.lit(32)).alias("opening"), F.md5("text").alias("text_key"))


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, their symbol, and whether role initials clash with the turn before; without texts."""
    trimmed = F.rtrim("text", F.lit(WHITE))
    small = turns.select("its_key", "turn", "role", "opening", "text_key", F.left("role", F.lit(1)).alias("initial"),
                         (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("broken"))
    same = Window.partitionBy("its_key", "role", "text_key").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("its_key").orderBy(*in_turn_order("its_key")[1:])
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("broken"), "truncated").otherwise("")
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    pair = F.concat(F.lag("initial").over(order), "initial")
    return (
        small.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
        .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
        .withColumn("symbol", F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    )


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of a sorted stream, grouped by their first column across batches."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return itertools.groupby(rows, key=lambda row: row[0])


def with_key_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType | None, Iterator[pa.RecordBatch]]:
    """The type of the first column, and all batches."""
    batches = iter(batches)
    first = next(batches, None)
    return (None, iter(())) if first is None else (first.schema.field(0).type, itertools.chain([first], batches))


def plan_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """What is wrong with each conversation and the cheapest way to mend it, one row for each value of ``key``.

    ``turns`` has ``turn``, ``role`` and ``text``; other columns are ignored. Returns ``key``, ``gaps`` (numbers missing between the first and last turn),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles do not
    follow each other), ``cost`` and ``audit``, one letter per edit: Delete, Insert, Keep, Rerole. A null role or text reads as one
    space; a null key is a conversation of its own; an empty role fits nowhere. Of repeated turns the first stays.
    """
    name, kind = key, turns.schema[key].dataType

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = []
        its_type, batches = with_key_type(batches)

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(column, None if i else its_type) for i, column in enumerate(zip(*plans))], names)

        for conversation, rows in by_conversation(batches):
            counts, symbols, illegal, numbers, first, last = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0), bytearray(), 0, 0, None, None
            for _, turn, fault, symbol, clash in rows:
                counts[fault] += 1
                symbols += symbol.encode()
                illegal += clash
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
            cost, audit = (short_edits if len(symbols) < 50 else cheapest_edits)(symbols.decode())
            gaps = last - first + 1 - numbers if numbers else 0
            plans.append((conversation, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit))
            if len(plans) == 10_000:
                yield out()
                plans.clear()
        if plans:
            yield out()

    names = [name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    fields = StructType([StructField(name, kind), *[StructField(n, LongType()) for n in names[1:-1]], StructField("audit", StringType())])
    ordered = judged_turns(read_turns(turns, key)).repartition("its_key").sortWithinPartitions(*in_turn_order("its_key"))
    return ordered.select("its_key", "turn", "fault", "symbol", "illegal").mapInArrow(plan, fields)


def repair_turns(turns: DataFrame, plans: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns that :func:`plan_repairs` leaves, as ``key``, ``place`` from 1, ``role`` and ``text``.

    The rows of a conversation follow each other in order within one partition. Inserted turns have an empty text.
    """
    read = read_turns(turns, key).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select(F.col(key).alias("its_key"), "audit")
    # The plan of a conversation comes before its turns, so that they can be edited as they pass.
    both = read.unionByName(edits, allowMissingColumns=True).repartition("its_key").sortWithinPartitions(
        "its_key", F.col("audit").isNull(), *in_turn_order("its_key")[1:])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        _, _, _, audit = next(rows)
        last = ""
        for letter in audit:
            _, role, text, _ = (None, "", "", None) if letter == "I" else next(rows)
            if letter == "D":
                continue
            if letter != "K":
                role = NAMES[spoken(last)]
            last = role[:1]
            yield role, text

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = with_key_type(batches)
        turns_left = ((conversation, place, *turn) for conversation, rows in by_conversation(batches)
                      for place, turn in enumerate(repaired(rows), 1))
        while some := list(itertools.islice(turns_left, 1000)):
            ids, places, roles, texts = zip(*some)
            yield pa.record_batch([pa.array(ids, kind), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                                  [key, "place", "role", "text"])

    fields = StructType([StructField(key, turns.schema[key].dataType), StructField("place", LongType()),
                         StructField("role", StringType()), StructField("text", StringType())])
    return in_small_batches(both.select("its_key", "role", "text", "audit")).mapInArrow(edit, fields)


def repair_report(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """:func:`plan_repairs`, with ``repaired_sha256`` of the repaired conversation, a line ``role:text`` for each turn."""
    plans = stored(plan_repairs(turns, key), "conversation-repairs")

    def hashed(rows: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for _, place, role, text in rows:
            whole.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
        return whole.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = with_key_type(batches)
        hashes = ((conversation, hashed(rows)) for conversation, rows in by_conversation(batches))
        while some := list(itertools.islice(hashes, 1000)):
            ids, digests = zip(*some)
            yield pa.record_batch([pa.array(ids, kind), pa.array(digests)], ["its_key", "repaired_sha256"])

    fields = StructType([StructField("its_key", turns.schema[key].dataType), StructField("repaired_sha256", StringType())])
    digests = repair_turns(turns, plans, key).mapInArrow(digest, fields)
    joined = plans.join(digests, plans[key].eqNullSafe(digests["its_key"]), "left").drop("its_key")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
