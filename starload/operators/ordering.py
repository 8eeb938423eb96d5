"""Ordered listings: numbered heads, key histories and full ordered dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.numbering import number_rows


def head_numbered(df: DataFrame, n: int, order: Sequence[Column], out_col: str = "n") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` becomes a top-k (each task keeps its best n), so only
    n rows per task ever move; the numbering window then runs on n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def key_history(dim: DataFrame, key_col: str, key_value, order: Sequence[str], out_col: str = "seq") -> DataFrame:
    """All versions of one natural key, oldest first, numbered from 1."""
    versions = dim.where(F.col(key_col) == F.lit(key_value))
    w = Window.partitionBy(key_col).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = versions.withColumn(out_col, F.row_number().over(w).cast("int"))
    return numbered.select(out_col, *dim.columns)


def ordered_listing(df: DataFrame, order: Sequence[str], out_col: str = "pos") -> DataFrame:
    """The whole table numbered from 1 in ascending ``order`` (the order columns must be unique).

    Uses distributed numbering, so the dump never funnels through one task.
    """
    numbered = number_rows(df, order, out_col)
    return numbered.select(out_col, *df.columns)
