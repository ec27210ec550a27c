"""CSV seed files: headed, quoted CSV loaded with declared types, never inferred.

Seeds use the landing tables' names and replace them: loading writes a new
table root, which jobs then read instead of the old one. Text fields are quoted
when they hold commas, quotes or line breaks; a null is an empty unquoted
field and empty text is a quoted empty field, so the two round-trip apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch import schemas

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
# Spark reads a quoted empty field as null unless it is given another value
# for it. U+FFFF is a Unicode noncharacter, reserved for internal use and
# absent from interchanged text, so it marks empty text while reading and is
# turned back into '' right after.
_EMPTY_MARK = "\uffff"
_WRITE_OPTIONS = {**_CSV_OPTIONS, "emptyValue": '""', "quoteAll": "false"}
_READ_OPTIONS = {**_CSV_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}


def write_seed(df: DataFrame, path: str) -> None:
    """Write rows as one headed CSV file set (the seed format)."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(path)


def read_seed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a seed CSV for landing table ``name`` with its declared schema."""
    schema = schemas.LANDING[name]
    raw = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schema.fields
    ])


def seed_load(spark: SparkSession, seed_paths: dict[str, str], landing_root: str) -> dict[str, DataFrame]:
    """Load every seed into ``landing_root`` as its landing table; return them as read back.

    ``landing_root`` must be a new table root: the loaded tables replace the
    previous landing tables by becoming the root that jobs read from, and
    nothing existing is overwritten or deleted (writing fails if a table is
    already there).
    """
    from tickwatch.sources.tables import read_table, table_path

    for name, path in seed_paths.items():
        read_seed(spark, path, name).write.mode("errorifexists").parquet(table_path(landing_root, name))
    return {name: read_table(spark, landing_root, name) for name in seed_paths}
