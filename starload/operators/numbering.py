"""Distributed, layout-independent row numbering for surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_by: Sequence[str], out_col: str, start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start + position (from 1) of each row in ``order_by`` order.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on the order columns and sorted within each
    partition; each row's index inside its partition comes from
    ``monotonically_increasing_id`` and each partition's offset from a running
    sum over per-partition counts (one row per partition, so broadcasting it is
    bounded by the partition count).  The ranged rows are checkpointed first so
    the partition contents cannot change between the count and the numbering,
    also when an executor is lost and a stage reruns.  The numbers equal a plain
    ``row_number() over (order by ...)`` when the order columns are unique.
    """
    checkpoint_root(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_by = list(order_by)
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
              .withColumn("_rowid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rowid"), _ROW_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local_index = F.col("_rowid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (ranged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.lit(start) + F.col("_offset") + local_index + 1).cast("bigint"))
            .drop("_rowid", "_part", "_offset"))


def sum_before(df: DataFrame, order_by: Sequence[str], amount: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the sum of ``amount`` over all rows before each one in ``order_by`` order (0 for the first).

    The order columns must be unique.  Rows are dealt into ranges, written down, and summed within each range; the sum of
    the ranges before it comes from one row per range.
    """
    checkpoint_root(df.sparkSession)
    before = lambda window: F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranged = df.repartitionByRange(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    offsets = ranged.groupBy("_part").agg(F.sum(amount).alias(amount)).select(
        "_part", before(Window.orderBy("_part")).alias("_offset"))
    within = before(Window.partitionBy("_part").orderBy(*order_by))
    return (ranged.withColumn(out_col, within).join(F.broadcast(offsets), "_part")
            .withColumn(out_col, F.col(out_col) + F.col("_offset")).drop("_part", "_offset"))
