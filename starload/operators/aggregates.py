"""Aggregates: totals with empty-input zeros, per-value counts, filtered counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import date_key


def summarize(df: DataFrame, value: Column | str, by: Sequence[str] = (), total_type: str | None = None,
              names: tuple[str, str, str] = ("total", "row_count", "mean")) -> DataFrame:
    """Total, count and mean of non-null values; zeros (not nulls) when nothing is summed.

    The mean divides the exact total, cast to double, by the count.
    """
    v = F.col(value) if isinstance(value, str) else value
    total = F.sum(v)
    if total_type:
        total = total.cast(total_type)
    t_name, n_name, m_name = names
    agg = (df.groupBy(*by) if by else df).agg(total.alias("_t"), F.count(v).alias(n_name))
    zero = F.lit(0).cast(total_type) if total_type else F.lit(0)
    return agg.select(
        *by,
        F.coalesce(F.col("_t"), zero).alias(t_name),
        F.col(n_name),
        F.coalesce(F.try_divide(F.col("_t").cast("double"), F.col(n_name)), F.lit(0.0)).alias(m_name),
    )


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct value of ``keys``; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row of filtered counts in a single pass; a null predicate does not count."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])


def max_date_key(df: DataFrame, date_col: str, fallback: int = 0, by: Sequence[str] = (),
                 name: str = "max_date_id") -> DataFrame:
    """Highest ``yyyyMMdd`` key of the non-null dates, or ``fallback`` when there are none."""
    agg = F.coalesce(F.max(date_key(date_col)), F.lit(fallback)).cast("int").alias(name)
    return df.groupBy(*by).agg(agg) if by else df.agg(agg)
