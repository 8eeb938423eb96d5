"""Building blocks of the retail warehouse shared by its jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import date_key
from starload.operators.dedup import dedup_order_lines
from starload.operators.joins import KeyLookup, beside_rows, resolve_keys
from starload.operators.numbering import number_rows
from starload.operators.scd2 import CUSTOMER_TRACKED, history_versions, stage_batches
from starload.plans.fact_load import line_amount

DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_sk", T.LongType(), False),
    T.StructField("product_sku", T.StringType(), False),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("category", T.StringType(), True),
    T.StructField("unit_price", T.DecimalType(10, 2), True),
])
PRODUCT_ATTRS = ["product_name", "category", "unit_price"]


def first_listings(feed: DataFrame) -> DataFrame:
    """Each SKU's earliest listing; equal times keep the greatest name, category, price (nulls lowest).

    A window per SKU: one SKU's listings are few, so the group stays small.
    """
    w = Window.partitionBy("product_sku").orderBy(
        F.col("listed_at").asc(), *[F.col(c).desc_nulls_last() for c in PRODUCT_ATTRS])
    return (feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("product_sku", *PRODUCT_ATTRS))


def product_dimension(feed: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert-once product dimension: each SKU (exact text) once, never updated.

    New SKUs take their first listing and are numbered after the stored
    maximum in ascending binary SKU order; stored rows and keys never change.
    """
    firsts = first_listings(feed)
    start = 0
    if existing is not None:
        firsts = firsts.join(existing.select("product_sku"), "product_sku", "left_anti")
        start = existing.agg(F.max("product_sk")).collect()[0][0] or 0
    new = number_rows(firsts, ["product_sku"], "product_sk", start=start).select(*DIM_PRODUCT_SCHEMA.fieldNames())
    return new if existing is None else existing.select(*DIM_PRODUCT_SCHEMA.fieldNames()).unionByName(new)


def customer_history(updates: DataFrame, keep_batches: bool = False) -> DataFrame:
    """Type-2 customer dimension from every customer batch, applied in batch order."""
    return history_versions(updates, "customer_nk", CUSTOMER_TRACKED, "customer_sk", "batch_date", "staged_at",
                            keep_batches=keep_batches)


def current_customer_values(updates: DataFrame) -> DataFrame:
    """Natural key and attributes of every customer's current version after all batches.

    A key's current version always carries its last accepted staged row
    (batches where the key's rows conflict are skipped), so this is one
    aggregate -- no surrogate keys, windows or checkpoints are needed when only
    the attributes matter.
    """
    staged = stage_batches(updates, "customer_nk", CUSTOMER_TRACKED).where(~F.col("_conflict"))
    last = staged.groupBy("customer_nk").agg(F.max(F.struct("batch_date", *CUSTOMER_TRACKED)).alias("_l"))
    return last.select("customer_nk", *[F.col(f"_l.{c}").alias(c) for c in CUSTOMER_TRACKED])


def current_versions(dim: DataFrame) -> DataFrame:
    """The current snapshot of a type-2 dimension."""
    return dim.where(F.col("is_current"))


def latest_lines(stg: DataFrame) -> DataFrame:
    """Latest version of every staged order line over all batches."""
    return dedup_order_lines(stg, per_batch=False)


def resolve_latest(lines: DataFrame, customers: DataFrame, products: DataFrame,
                   keep: list[str] | None = None) -> DataFrame:
    """Fact-shaped rows for lines with a date, quantity and price whose customer has a
    current version and whose product exists (exact text); others are dropped."""
    usable = lines.where(F.col("order_date").isNotNull() & F.col("quantity").isNotNull()
                         & F.col("unit_price").isNotNull())
    resolved = resolve_keys(usable, [
        KeyLookup(current_versions(customers), "customer_nk", "customer_nk", "customer_sk"),
        KeyLookup(beside_rows(products.select("product_sku", "product_sk")), "product_sku", "product_sku", "product_sk"),
    ])
    return resolved.select(
        "order_id", "order_line_nbr", date_key("order_date").alias("date_id"), "customer_sk", "product_sk",
        "quantity", "unit_price", line_amount().alias("line_amount"), *(keep or []))
