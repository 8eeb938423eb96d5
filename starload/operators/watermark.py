"""Batch high-water marks kept in a small state table (one row per pipeline)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import date_key
from starload.operators.merge import insert_if_absent

WATERMARK_SCHEMA = T.StructType([
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("last_date_id", T.IntegerType(), False),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

# Name of the order-fact pipeline in the watermark table.
FACT_PIPELINE = "fact_orders_incremental"


def watermark_init(state: DataFrame, pipeline: str, as_of: dt.datetime) -> DataFrame:
    """Register ``pipeline`` at 0 unless a row for it exists; other rows are untouched."""
    row = state.sparkSession.createDataFrame([(pipeline, 0, as_of)], WATERMARK_SCHEMA)
    return insert_if_absent(state.select(*WATERMARK_SCHEMA.fieldNames()), row, ["pipeline_name"],
                            source_unique=True)


def watermark_value(state: DataFrame, pipeline: str) -> int | None:
    """The stored high-water mark of ``pipeline``, or None when it has no row."""
    row = state.where(F.col("pipeline_name") == pipeline).select("last_date_id").limit(1).collect()
    return None if not row else row[0][0]


def max_staged_key(staging: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One-row frame with the greatest date key of all staged rows (null if none)."""
    return staging.agg(F.max(date_key(date_col)).alias("_staged_max"))


def watermark_advance(state: DataFrame, pipeline: str, staging: DataFrame, as_of: dt.datetime,
                      date_col: str = "order_date") -> DataFrame:
    """Move ``pipeline`` to the greater of its value and the highest staged date key.

    Every staged row counts, including superseded or unloadable ones; an empty
    batch keeps the value but still stamps ``updated_at``.  The value never
    falls.  The staged maximum is a one-row aggregate joined on the pipeline
    name, so the whole update is one lazy plan.
    """
    staged = max_staged_key(staging, date_col).withColumn("pipeline_name", F.lit(pipeline))
    joined = state.join(staged, "pipeline_name", "left")
    hit = F.col("pipeline_name") == pipeline
    return joined.select(
        "pipeline_name",
        F.when(hit, F.greatest("last_date_id", "_staged_max")).otherwise(F.col("last_date_id"))
        .cast("int").alias("last_date_id"),
        F.when(hit, F.lit(as_of).cast("timestamp_ntz")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def key_to_date(key: int) -> dt.date | None:
    """Python date of a ``yyyyMMdd`` key, or None when the key names no real day (such as 0)."""
    try:
        return dt.date(key // 10000, key // 100 % 100, key % 100)
    except ValueError:
        return None


def date_key_filter(df: DataFrame, mark: int, date_col: str = "order_date",
                    inclusive: bool = True) -> DataFrame:
    """Rows with a non-null date whose key is ``>= mark`` (``> mark`` when not inclusive).

    A mark that is a real day becomes a plain date comparison, which Parquet
    can prune on; other marks (0 admits everything) fall back to comparing keys.
    """
    day = key_to_date(mark)
    d = F.col(date_col)
    if day is not None:
        cond = d >= F.lit(day) if inclusive else d > F.lit(day)
    else:
        k = date_key(d)
        cond = k >= F.lit(mark) if inclusive else k > F.lit(mark)
    return df.where(d.isNotNull() & cond)


def watermark_filter(df: DataFrame, state: DataFrame, pipeline: str, date_col: str = "order_date",
                     inclusive: bool = True) -> DataFrame:
    """Rows dated on or after (or strictly after) the pipeline's watermark; none if it has no row."""
    mark = watermark_value(state, pipeline)
    if mark is None:
        return df.where(F.lit(False))
    return date_key_filter(df, mark, date_col, inclusive)


def empty_watermarks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], WATERMARK_SCHEMA)
