"""Calendar dimension: date series, trailing windows and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import date_key, date_parts
from starload.operators.merge import insert_if_absent

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("day", T.ShortType(), False),
    T.StructField("month", T.ShortType(), False),
    T.StructField("year", T.ShortType(), False),
    T.StructField("week_of_year", T.ShortType(), False),
])
DIM_DATE_COLUMNS = [f.name for f in DIM_DATE_SCHEMA.fields]


def _as_date_col(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def series_column(start: Column, end: Column) -> Column:
    """Array of every day from start to end, both included; empty when start > end or null."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))) \
        .otherwise(F.array().cast("array<date>"))


def date_series(spark: SparkSession, start, end, name: str = "d") -> DataFrame:
    """One row per day between two dates, both ends included; no rows when start > end."""
    return spark.range(1).select(F.explode(series_column(_as_date_col(start), _as_date_col(end))).alias(name))


def date_series_between(bounds: DataFrame, start_col: str, end_col: str, name: str = "d") -> DataFrame:
    """Like :func:`date_series`, with the bounds read from the columns of ``bounds``."""
    return bounds.select(F.explode(series_column(F.col(start_col), F.col(end_col))).alias(name))


def calendar_rows(dates: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows for the dates in ``date_col`` (one per input row)."""
    parts = date_parts(date_col)
    return dates.select(
        date_key(date_col).alias("date_id"),
        F.col(date_col).alias("full_date"),
        *[parts[k].alias(k) for k in ("day", "month", "year", "week_of_year")],
    )


def empty_calendar(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], DIM_DATE_SCHEMA)


def calendar_window(dim: DataFrame, today, days_back: int = 90) -> DataFrame:
    """Add today and the ``days_back`` days before it (91 rows by default) if absent."""
    end = _as_date_col(today)
    window = dim.sparkSession.range(1).select(
        F.explode(series_column(F.date_sub(end, days_back), end)).alias("full_date"))
    return insert_if_absent(dim, calendar_rows(window, "full_date"), ["date_id"], source_unique=True)


def calendar_backfill(dim: DataFrame, staging: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add every distinct non-null staged date that the calendar lacks; stored rows never change."""
    dates = staging.select(F.col(date_col).alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return insert_if_absent(dim, calendar_rows(dates, "full_date"), ["date_id"], source_unique=True)
