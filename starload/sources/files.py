"""CSV and JSON files: reading with explicit schemas, writing in the common dialects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer options for the common CSV dialect: comma separated, quotes doubled,
# values never trimmed, an empty string written as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}

# Reader options matching the writer; quoted fields may span lines.
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def csv_sink(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write a headed CSV with ``columns`` in that order, replacing earlier output."""
    df.select(*columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files, binding columns by header name and casting to ``schema``.

    Every column is read as text first (Spark binds a given schema by
    position), then selected by name and cast; with ANSI mode a value that
    does not fit its type is an error.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def json_sink(df: DataFrame, path: str) -> None:
    """Land records as JSON Lines, keeping null fields, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON documents with an explicit schema; malformed input is an error.

    ``multi_line`` reads one document per file (such as a saved API response);
    otherwise one document per line.
    """
    return (spark.read.schema(schema).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").json(path))
