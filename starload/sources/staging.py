"""Staging tables: conforming landed rows, truncate-and-load, staging a day's batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.text import format_label
from starload.operators.numbering import number_rows

STG_ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_line_nbr", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_nk", T.StringType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("row_hash", T.StringType()),
])

# Order-id template of a staged batch: run date and the order's number in the batch.
ORDER_ID_TEMPLATE = "ORD-%s-%03d"


def conform_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Rows in the schema's column order and types.

    Present columns are cast and copied (explicit nulls stay null); a default
    fills only a column the input does not have, else it is null.  Extra input
    columns are dropped.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def staging_reload(store, name: str, rows: DataFrame) -> int:
    """Replace the staging table ``name`` with ``rows`` (truncate and load); returns the stored count.

    Loading the same rows again leaves the same contents, never doubled.
    """
    return store.replace(name, rows).count()


def stage_order_batch(lines: DataFrame, run_date: dt.date, as_of: dt.datetime) -> DataFrame:
    """Turn a batch of landed order lines into the day's staging rows.

    The batch's distinct order ids are ranked in ascending order; the k-th
    becomes ``ORD-<yyyyMMdd>-<k>`` (k zero-padded to at least three digits,
    never cut).  Order date is the run date, load time ``as_of``, row hash
    null.  Every input row gives one staging row.
    """
    ids = number_rows(lines.select("order_id").distinct(), ["order_id"], "_k")
    stamp = run_date.strftime("%Y%m%d")
    staged = lines.join(ids, "order_id")
    return conform_schema(staged.withColumn("order_id", format_label(ORDER_ID_TEMPLATE, F.lit(stamp), F.col("_k"))),
                          STG_ORDERS_SCHEMA,
                          defaults={}).select(
        "order_id", "order_line_nbr", F.lit(run_date).alias("order_date"), "customer_nk", "product_sku",
        "quantity", "unit_price", F.lit(as_of).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(None).cast("string").alias("row_hash"))
