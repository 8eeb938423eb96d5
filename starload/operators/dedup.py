"""Latest-record deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, all descending, nulls lowest.

    Written as ``max(struct(order_by..., rest...))`` per key rather than a
    window: the aggregate combines map-side before the shuffle, so repeated
    versions of a line are collapsed where they land and a hot key costs one
    partial row per task instead of one sorted run.  Struct ordering compares
    field by field with nulls first, which is exactly "greatest, nulls lowest".
    Remaining columns follow the order columns in the struct, so exact ties are
    still resolved deterministically and the result does not depend on row order
    or partitioning.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_latest")
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_latest.{c}").alias(c) for c in df.columns])


# Order-line deduplication: newest load wins; equal load times are broken by the
# business columns, all descending.
ORDER_LINE_KEYS = ["order_id", "order_line_nbr"]
ORDER_LINE_RECENCY = ["loaded_at", "order_date", "customer_nk", "product_sku", "quantity", "unit_price"]


def dedup_order_lines(staging: DataFrame, per_batch: bool = False) -> DataFrame:
    """Latest version of each staged order line (per batch when ``per_batch``).

    Per batch, the rows of a line are put in order, batch by batch, and the last one of each batch stays.  Rows dealt by order
    are not moved for this, and later steps find them in that order.
    """
    if not per_batch:
        return dedup_latest(staging, ORDER_LINE_KEYS, ORDER_LINE_RECENCY)
    order = ["batch_date", *ORDER_LINE_RECENCY]
    order += [c for c in staging.columns if c not in ORDER_LINE_KEYS and c not in order]
    following = F.lead(F.struct("batch_date")).over(Window.partitionBy(*ORDER_LINE_KEYS).orderBy(*order))
    return staging.withColumn("_next", following).where(
        F.col("_next").isNull() | ~F.col("_next.batch_date").eqNullSafe(F.col("batch_date"))).drop("_next")
