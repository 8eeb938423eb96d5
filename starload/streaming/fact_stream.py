"""Streaming form of the fact load.

Order batches land as Parquet files, one folder per ``batch_date``.  A
Structured Streaming query picks up newly landed files and appends them to a
staged-batch sink (a Parquet file sink, whose commit log makes each landed
file count exactly once, also across restarts of the query from its
checkpoint).  After each run of the stream, every staged batch date the
warehouse has not loaded yet is loaded in ascending order with
:func:`starload.plans.warehouse.run_missing_dates`; the warehouse's run log
records which batch dates are done, so a stopped load resumes at the next
unloaded batch and never loads one twice.

The stream uses ``trigger(availableNow=True)``: each run processes what has
landed and stops, which suits a scheduled job; ``max_files_per_trigger``
splits the work into several micro-batches.  The result does not depend on
how the files were split into triggers, because batches are loaded in
``batch_date`` order after they are staged whole.

``foreachBatch`` is not used: in Python it needs a callback server in the
driver process, and the file sink gives the same exactly-once staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.plans.store import WarehouseStore
from starload.plans.warehouse import prepare_warehouse, read_facts, run_missing_dates
from starload.session import scratch_path
from starload.sources.landed import (ORDER_COLUMNS, customer_updates, etl_watermarks, product_feed,
                                     read_landed)

# Batch dates of a backlog that are loaded and committed together.
BACKLOG_DATES = 250


def land_order_batches(orders: DataFrame, landing_dir: str) -> None:
    """Land order rows as Parquet files partitioned by ``batch_date`` (one folder per batch)."""
    orders.select(*ORDER_COLUMNS).write.mode("append").partitionBy("batch_date").parquet(landing_dir)


def stage_landed_batches(spark: SparkSession, landing_dir: str, staged_dir: str, checkpoint_dir: str,
                         schema, max_files_per_trigger: int | None = None) -> None:
    """Run the staging stream over everything landed so far and wait for it to finish."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.parquet(landing_dir).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir).partitionBy("batch_date")
             .trigger(availableNow=True).start(staged_dir))
    query.awaitTermination()


def run_stream_load(spark: SparkSession, landing_dir: str, work_dir: str, source_dir: str,
                    max_files_per_trigger: int | None = None, dates_per_commit: int = BACKLOG_DATES) -> DataFrame:
    """Stage newly landed batches through the stream, then run the daily load for each unloaded one.

    ``work_dir`` holds the staged sink, the stream checkpoint and the
    warehouse; calling this again with the same folder resumes where the
    previous call stopped, at the first batch date whose commit is missing.
    A steady stream brings one date a call, which is loaded by itself; of a
    backlog up to ``dates_per_commit`` dates take effect together.
    """
    schema = read_landed(spark, source_dir, "stg_orders").select(*ORDER_COLUMNS).schema
    staged_dir, checkpoint_dir = f"{work_dir}/staged_orders", f"{work_dir}/checkpoint"
    stage_landed_batches(spark, landing_dir, staged_dir, checkpoint_dir, schema, max_files_per_trigger)
    store = WarehouseStore(spark, f"{work_dir}/warehouse")
    prepare_warehouse(store, product_feed(spark, source_dir), etl_watermarks(spark, source_dir))
    staged = spark.read.schema(schema).parquet(staged_dir)
    run_missing_dates(store, staged, customer_updates(spark, source_dir), dates_per_commit)
    return read_facts(store)


def stream_fact_load(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Lands the staged order lines as one folder per batch date and loads them as a stream; returns the facts."""
    work = scratch_path(spark, "stream")
    landing = f"{work}/landing"
    land_order_batches(read_landed(spark, source_dir, "stg_orders"), landing)
    return run_stream_load(spark, landing, work, source_dir, max_files_per_trigger)
