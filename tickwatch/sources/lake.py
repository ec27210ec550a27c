"""Tables split by event date, of which any number of parts change together or not at all.

A *part* holds rows of one table and one event date in a folder of its own. A manifest lists the parts that make
up all tables; it is one small file, written after them, and readers follow the newest one. So they
see a batch whole or not at all, read only the dates they ask for, and know row counts without reading. Parts
are never changed or deleted: a date is replaced by leaving its old parts out of the next manifest.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_PLACE = "table string, event_date string"
_PART = f"{_PLACE}, path string, rows long"


class Part(NamedTuple):
    table: str
    event_date: str | None
    path: str
    rows: int


def current(spark: SparkSession, root: str) -> tuple[int, list[Part]]:
    """The newest published batch (-1 before the first) and the parts of all tables after it."""
    try:
        manifests = spark.read.schema(f"{_PART}, batch_id long").parquet(f"{root}/_manifests")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1, []
    last = manifests.agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1, []
    return last, [Part(*row) for row in manifests.filter(F.col("batch_id") == last).drop("batch_id").collect()]


def publish(spark: SparkSession, root: str, batch_id: int, parts: Iterable[Part]) -> None:
    """Make ``parts`` the content of all tables."""
    # One file, so that it appears at once.
    spark.createDataFrame(list(parts), _PART).coalesce(1).write.mode("append").parquet(f"{root}/_manifests/batch_id={batch_id}")


def write_parts(rows: DataFrame, root: str, batch_id: int, *order: str) -> list[Part]:
    """Store ``rows`` by their columns ``table`` and ``event_date``; they count once they are published.

    Rows of a date lie together in few files, cut into ranges by ``order``. Without an order each date of a
    table is written by one task, which suits summaries.
    """
    folder = f"{root}/parts/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    place = ("table", "event_date")
    dealt = rows.repartitionByRange(*place, *order) if order else rows.repartition(*place)
    dealt.write.partitionBy("table", "event_date").parquet(folder)
    counts = rows.sparkSession.read.schema(_PLACE).parquet(folder).groupBy("table", "event_date").count().collect()
    return [Part(r["table"], r["event_date"], f"{folder}/table={r['table']}/event_date={r['event_date'] or NO_DATE}", r["count"]) for r in counts]


def read_parts(spark: SparkSession, parts: Iterable[Part], schema: str | StructType) -> DataFrame:
    """The rows of some parts."""
    paths = [part.path for part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def of_table(parts: Iterable[Part], *tables: str) -> list[Part]:
    return [part for part in parts if part.table in tables]


def newest_parts(parts: Iterable[Part], rows: int) -> list[Part]:
    """Parts of the newest dates that hold at least ``rows`` rows together; those without a date count as oldest."""
    by_date = defaultdict(list)
    for part in parts:
        by_date[part.event_date or ""].append(part)
    chosen: list[Part] = []
    for date in sorted(by_date, reverse=True):
        if sum(part.rows for part in chosen) >= rows:
            break
        chosen += by_date[date]
    return chosen


def crowded(parts: Iterable[Part], most: int) -> list[Part]:
    """Parts of dates that have more than ``most`` of them in one table."""
    groups = defaultdict(list)
    for part in parts:
        groups[part.table, part.event_date].append(part)
    return [part for group in groups.values() if len(group) > most for part in group]
