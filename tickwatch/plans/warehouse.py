"""Read-only ad-hoc SQL over the named relations, returned as a distributed DataFrame."""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession


def register_relations(spark: SparkSession, relations: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views under their relation names."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)


def warehouse_query(
    spark: SparkSession, query: str, parameters: list | tuple | None = None
) -> DataFrame:
    """Run one read-only statement with positional ``?`` parameters.

    Parameters are bound by Spark (never spliced into the text). The statement
    runs as a subquery, where the grammar has no place for one that writes
    or changes session state. The result stays a lazy, distributed DataFrame.
    """
    statement = query.strip().removesuffix(";")
    try:
        return spark.sql(f"select * from (\n{statement}\n)", args=list(parameters or []))
    except ParseException as error:
        raise ValueError(f"only a single read-only query is allowed: {error}") from error
