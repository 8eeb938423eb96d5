"""Reading the landed raw tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import table_path

# Raw tables of the retail load and the columns each job may read.
ORDER_COLUMNS = ["order_id", "order_line_nbr", "order_date", "customer_nk", "product_sku", "quantity",
                 "unit_price", "loaded_at", "batch_date"]
CUSTOMER_UPDATE_COLUMNS = ["customer_nk", "first_name", "last_name", "email", "country", "staged_at",
                           "batch_date"]
PRODUCT_FEED_COLUMNS = ["product_sku", "product_name", "category", "unit_price", "listed_at"]


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "stg_orders").select(*ORDER_COLUMNS)


def customer_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "customer_updates").select(*CUSTOMER_UPDATE_COLUMNS)


def product_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "product_feed").select(*PRODUCT_FEED_COLUMNS)


def etl_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "etl_watermarks").select("pipeline_name", "last_date_id", "updated_at")
