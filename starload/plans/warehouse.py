"""Building, catching up and running the retail warehouse.

Tables (Parquet folders of one :class:`WarehouseStore`):

``dim_date``, ``dim_product``, ``dim_customer``, ``fact_orders`` (partitioned
by month, ``date_month = date_id / 100``), ``etl_watermarks``, ``stg_orders``
and ``stg_customer_updates`` (the last staged batches), plus bookkeeping:
``fact_keys`` (the month of each fact, found by its key), ``customer_versions``
(the customer dimension with the batches that opened and closed each version),
``applied_customer_batches``, ``load_lines`` (what each run did with each
deduplicated line) and ``load_log`` (one audit row per run).  Stored facts also
have ``first_run`` and ``last_run``, the batches that inserted and last loaded
them (null where a fact was stored without a run).

:func:`catch_up` loads any number of order batches in one distributed job
(see :mod:`starload.plans.fact_load`); :func:`run_daily_load` is one scheduled
run and :func:`run_missing_dates` makes one for each batch not loaded yet.  All
leave the same facts.  Every load takes effect with one commit, so that a
stopped one can simply be run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.operators.calendar import calendar_backfill, calendar_window, empty_calendar
from starload.operators.dedup import ORDER_LINE_KEYS
from starload.operators.quality import QualityCheckError, gate_error
from starload.operators.scd2 import DIM_CUSTOMER_COLUMNS, extend_history
from starload.operators.watermark import FACT_PIPELINE, watermark_advance, watermark_init, watermark_value
from starload.plans.fact_load import (FACT_COLUMNS, FACT_SCHEMA, batch_watermarks, classify_batches,
                                      facts_from_loads, facts_of_marked, mark_loads, run_log)
from starload.plans.retail import customer_history, product_dimension
from starload.plans.store import WarehouseStore
from starload.session import scratch_path
from starload.sources.landed import customer_updates, etl_watermarks, product_feed, stg_orders
from starload.sources.staging import STG_ORDERS_SCHEMA, conform_schema

# Time the warehouse is created: the calendar window ends on its date and the
# initial customer snapshot is its batch.
INIT_AS_OF = dt.datetime(2024, 12, 31, 23, 0, 0)

STAGING_ORDER_COLUMNS = ["order_id", "order_line_nbr", "order_date", "customer_nk", "product_sku", "quantity",
                         "unit_price", "loaded_at", "row_hash"]


RUN_COLUMNS = ["first_run", "last_run"]


def fact_partition(df: DataFrame) -> DataFrame:
    """Add the month partition column of the fact table."""
    return df.withColumn("date_month", (F.col("date_id") / 100).cast("int"))


def key_group() -> Column:
    """Where a fact's key is looked up: by the year and month that its order id carries, else ``other``.

    A day's lines belong to orders of few months, so a daily load reads few groups.  Any grouping would be right.
    """
    month = F.regexp_extract("order_id", "-([0-9]{6})[0-9]{2}-", 1)
    return F.when(month == "", F.lit("other")).otherwise(month)


def empty_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FACT_SCHEMA)


def with_runs(facts: DataFrame) -> DataFrame:
    """Facts with their run columns, null where they have none."""
    return facts.select(*FACT_COLUMNS, *(F.col(c) if c in facts.columns else F.lit(None).cast("date").alias(c)
                                         for c in RUN_COLUMNS))


def read_facts(store: WarehouseStore) -> DataFrame:
    return store.read("fact_orders").select(*FACT_COLUMNS)


def stored_in_months(store: WarehouseStore, months: list[int]) -> DataFrame:
    """Stored facts, with their runs, of the given month partitions only (the other partitions are not read)."""
    found = store.read("fact_orders", [f"date_month={month}" for month in months])
    return with_runs(found.where(F.col("date_month").isin(months)))


def facts_in_months(store: WarehouseStore, months: list[int]) -> DataFrame:
    """Stored facts of the given month partitions only."""
    return stored_in_months(store, months).select(*FACT_COLUMNS)


def stored_keys(store: WarehouseStore, groups: list[str]) -> DataFrame:
    """Key and month of the stored facts in some key groups; the keys of other groups are not read."""
    if not store.exists("fact_keys"):
        add_fact_keys(store, store.read("fact_orders"))
    return store.read("fact_keys", [f"key_group={group}" for group in groups])


def add_fact_keys(store: WarehouseStore, facts: DataFrame) -> None:
    """Make newly stored facts known to the key lookup."""
    keys = fact_partition(facts).select(*ORDER_LINE_KEYS, "date_month", key_group().alias("key_group"))
    store.append("fact_keys", keys.repartitionByRange("key_group", "order_id"), ["key_group"])


def write_order(df: DataFrame) -> DataFrame:
    """Facts as they are written: month partitions, rows sorted by date key inside each file.

    Range partitioning on (date_id, order_id) gives each task a contiguous
    date range, so a task writes files into one or two months instead of one
    file per month per task, and a busy day can still be split across tasks.
    Sorted files let Parquet row-group statistics skip data on date filters.
    """
    return (fact_partition(with_runs(df)).repartitionByRange("date_id", "order_id")
            .sortWithinPartitions("date_month", "date_id"))


def _months_and_groups(rows: DataFrame) -> tuple[set[int], list[str]]:
    """The months and key groups of some rows with a date key; there are as many as the calendar has months."""
    found = fact_partition(rows).agg(F.collect_set("date_month"), F.collect_set(key_group())).first()
    return set(found[0]), sorted(found[1])


def publish_fact_rows(store: WarehouseStore, rows: DataFrame) -> DataFrame:
    """Write fact rows (new keys, or new values for stored keys) into their month partitions.

    Each touched month is rewritten with its other stored rows kept; months
    without a touched row are not read or written.  ``rows`` must hold each
    key once and is written out first, since several steps use it.
    """
    rows = store.replace("published_rows", with_runs(rows))
    months, groups = _months_and_groups(rows)
    new = rows.join(stored_keys(store, groups), ORDER_LINE_KEYS, "left_anti")
    keep = stored_in_months(store, sorted(months)).join(rows.select(*ORDER_LINE_KEYS), ORDER_LINE_KEYS, "left_anti")
    store.publish_partitions("fact_orders", write_order(keep.unionByName(rows)), ["date_month"])
    add_fact_keys(store, new)
    return rows.select(*FACT_COLUMNS)


def append_fact_rows(store: WarehouseStore, rows: DataFrame) -> DataFrame:
    """Write facts whose keys are new beside the stored ones, which are neither read nor written."""
    rows = store.replace("published_rows", with_runs(rows))
    store.append("fact_orders", write_order(rows), ["date_month"])
    if store.exists("fact_keys"):
        add_fact_keys(store, rows)
    return rows.select(*FACT_COLUMNS)


def merge_into_facts(store: WarehouseStore, lines: DataFrame) -> tuple[list[int], DataFrame]:
    """Upsert the loaded ``lines`` into ``fact_orders``; returns the rewritten months and their rows from before.

    The months of stored facts are looked up in the groups of the loaded keys.
    Rows are read, and rewritten, only for the months that hold a touched fact
    (a fact never changes month, since its date key is never updated).
    """
    loaded = lines.where(F.col("status") == "loaded")
    keys = loaded.select(*ORDER_LINE_KEYS).distinct()
    months, groups = _months_and_groups(loaded)
    if not months:
        return [], stored_in_months(store, [])
    known = stored_keys(store, groups)
    met = known.join(keys, ORDER_LINE_KEYS, "left_semi").agg(F.collect_set("date_month")).first()[0]
    touched = sorted(months.union(met))
    before = stored_in_months(store, touched)
    store.publish_partitions("fact_orders", write_order(facts_from_loads(lines, stored=before)), ["date_month"])
    now = store.read("fact_orders", [f"date_month={month}" for month in touched])
    # ``known`` holds every stored key of these groups, so what it lacks there is new.
    add_fact_keys(store, now.where(key_group().isin(groups)).join(known, ORDER_LINE_KEYS, "left_anti"))
    return touched, before


def conform_order_staging(rows: DataFrame) -> DataFrame:
    """Order rows in the staging table's column order and types; ``row_hash`` is left null."""
    return conform_schema(rows, STG_ORDERS_SCHEMA)


def init_warehouse(store: WarehouseStore, feed: DataFrame, updates: DataFrame, watermarks: DataFrame,
                   as_of: dt.datetime = INIT_AS_OF, pipeline: str = FACT_PIPELINE) -> dict[str, DataFrame]:
    """Create the five warehouse tables; rerunning inserts only what is absent.

    Calendar: the 91 days ending on ``as_of``'s date.  Products: listings up to
    ``as_of``.  Customers: the history of the batches up to ``as_of``'s date.
    Facts: empty.  Watermarks: the given rows plus ``pipeline`` at 0.
    """
    spark = store.spark
    cal = store.read_or("dim_date", empty_calendar(spark))
    dim_date = store.replace("dim_date", calendar_window(cal, as_of.date()))
    existing_products = store.read("dim_product") if store.exists("dim_product") else None
    dim_product = store.replace("dim_product", product_dimension(
        feed.where(F.col("listed_at") <= F.lit(as_of)), existing_products))
    if store.exists("dim_customer"):
        dim_customer = store.read("dim_customer")
    else:
        versions = customer_history(updates.where(F.col("batch_date") <= F.lit(as_of.date())), keep_batches=True)
        versions = store.replace("customer_versions", versions)
        dim_customer = store.replace("dim_customer", versions.select(*DIM_CUSTOMER_COLUMNS))
        store.replace("applied_customer_batches", updates.where(F.col("batch_date") <= F.lit(as_of.date()))
                      .select("batch_date").distinct())
    if not store.exists("fact_orders"):
        store.replace("fact_orders", fact_partition(empty_facts(spark)), partition_by=["date_month"])
    state = store.read_or("etl_watermarks", watermarks)
    wm = store.replace("etl_watermarks", watermark_init(state, pipeline, as_of))
    return {"dim_date": dim_date, "dim_product": dim_product, "dim_customer": dim_customer,
            "fact_orders": read_facts(store), "etl_watermarks": wm}


@dataclass
class CatchUp:
    """Tables after loading a range of batches, plus the per-line and per-run audit."""
    store: WarehouseStore
    facts: DataFrame
    lines: DataFrame
    log: DataFrame
    watermarks: DataFrame
    products: DataFrame
    versions: DataFrame


def load_batches(store: WarehouseStore, stg: DataFrame, updates: DataFrame, pipeline: str = FACT_PIPELINE,
                 as_of: dt.datetime | None = None) -> CatchUp:
    """Load the order batches of ``stg`` in batch order onto the stored warehouse, in one job.

    The warehouse must hold a product dimension and the watermark table.
    Customers become the history of the customer batches up to the last order
    batch, and each line meets the version current when its batch ran.  Only
    the fact months holding touched lines are rewritten; stored keys are
    matched against the key lookup.  All tables change with one commit, the run
    log, which tells the gate's outcome per batch, with a second one.  A load
    stopped before that is run again and gives the same tables.
    """
    spark = store.spark
    last = stg.agg(F.max("batch_date"), F.max("loaded_at")).collect()[0]
    last_batch, last_loaded = last[0], last[1]
    as_of = as_of or last_loaded
    upd = updates.where(F.col("batch_date") <= F.lit(last_batch)) if last_batch else updates
    products = store.read("dim_product")
    versions = update_customers(store, upd, last_batch)
    store.replace("dim_date", calendar_backfill(store.read("dim_date"), stg))

    state = store.read("etl_watermarks")
    start_mark = watermark_value(state, pipeline)
    lines = classify_batches(stg, versions, products, start_mark if start_mark is not None else 0)
    if start_mark is None:
        lines = lines.withColumn("status", F.lit("no_watermark"))
    lines = store.replace("load_lines", mark_loads(lines))

    if store.read("fact_orders").isEmpty():
        # First load: every fact is new, so there is nothing to match or keep, and the stored lines already tell which of them
        # make a fact.  The key lookup is made by the first load that needs it.
        before = None
        new_facts = fact_partition(with_runs(facts_of_marked(lines))).sortWithinPartitions("date_month", "date_id", "order_id")
        store.replace("fact_orders", new_facts, partition_by=["date_month"])
        if store.exists("fact_keys"):
            add_fact_keys(store, store.read("fact_orders"))
    else:
        loaded_keys = lines.where(F.col("status") == "loaded").select(*ORDER_LINE_KEYS).distinct()
        before = merge_into_facts(store, lines)[1].join(loaded_keys, ORDER_LINE_KEYS, "left_semi")

    wm = store.replace("etl_watermarks", watermark_advance(state, pipeline, stg, as_of))
    if last_batch is not None:
        store.replace("stg_orders", conform_order_staging(stg.where(F.col("batch_date") == F.lit(last_batch))))
        last_cust = upd.agg(F.max("batch_date")).collect()[0][0]
        store.replace("stg_customer_updates", upd.where(F.col("batch_date") == F.lit(last_cust))
                      .select("customer_nk", "first_name", "last_name", "email", "country"))
    store.commit()

    # Gate inputs: facts on the watermark dates of this run.
    marks = [r[0] for r in batch_watermarks(stg, start_mark or 0).select("watermark_after").distinct().collect()]
    on_marks = stored_in_months(store, sorted({m // 100 for m in marks})).where(F.col("date_id").isin(marks))
    inserted = store.read("fact_orders").groupBy(F.col("first_run").alias("batch_date")).count() if before is None else None
    log = run_log(stg, lines, on_marks, stored=before, inserted=inserted)
    prior = store.read_or("load_log", spark.createDataFrame([], LOG_SCHEMA))
    new_dates = stg.select("batch_date").distinct()
    log = store.replace("load_log", prior.join(new_dates, "batch_date", "left_anti").unionByName(log))
    store.commit()
    return CatchUp(store, read_facts(store), lines, log.join(new_dates, "batch_date", "left_semi"), wm, products, versions)


def update_customers(store: WarehouseStore, updates: DataFrame, through) -> DataFrame:
    """Bring the customer dimension up to the customer batches through ``through``; returns the versions.

    ``updates`` may hold all batches or only new ones: those applied before are skipped, and stored
    customers that no new batch names stay as they are.
    """
    dates = updates.select("batch_date").distinct()
    if store.exists("customer_versions") and store.exists("applied_customer_batches"):
        applied, versions = store.read("applied_customer_batches"), store.read("customer_versions")
        dates = dates.join(applied, "batch_date", "left_anti")
        if through is not None:
            dates = dates.where(F.col("batch_date") <= F.lit(through))
        if dates.isEmpty():
            return versions
        versions = extend_history(versions, updates.join(F.broadcast(dates), "batch_date", "left_semi"))
        dates = applied.unionByName(dates)
    else:
        versions = customer_history(updates, keep_batches=True)
    versions = store.replace("customer_versions", versions)
    store.replace("dim_customer", versions.select(*DIM_CUSTOMER_COLUMNS))
    store.replace("applied_customer_batches", dates)
    return versions


def prepare_warehouse(store: WarehouseStore, feed: DataFrame, watermarks: DataFrame,
                      pipeline: str = FACT_PIPELINE) -> None:
    """Tables a load needs before its first batch: the whole product dimension, the calendar
    window, an empty fact table and the watermark row (each only if absent)."""
    spark = store.spark
    if not store.exists("dim_product"):
        store.replace("dim_product", product_dimension(feed))
    cal = store.read_or("dim_date", empty_calendar(spark))
    store.replace("dim_date", calendar_window(cal, INIT_AS_OF.date()))
    if not store.exists("fact_orders"):
        store.replace("fact_orders", fact_partition(empty_facts(spark)), partition_by=["date_month"])
    state = store.read_or("etl_watermarks", watermarks)
    store.replace("etl_watermarks", watermark_init(state, pipeline, INIT_AS_OF))


def catch_up(store: WarehouseStore, stg: DataFrame, updates: DataFrame, feed: DataFrame,
             watermarks: DataFrame, pipeline: str = FACT_PIPELINE, as_of: dt.datetime | None = None) -> CatchUp:
    """Prepare the warehouse if needed and load every order batch of ``stg`` in one job."""
    prepare_warehouse(store, feed, watermarks, pipeline)
    return load_batches(store, stg, updates, pipeline, as_of)


def sequence_from_source(spark: SparkSession, source_dir: str, dates_per_commit: int) -> WarehouseStore:
    """Fresh warehouse on which the daily load has run for every landed batch date in turn."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"), fresh=True)
    prepare_warehouse(store, product_feed(spark, source_dir), etl_watermarks(spark, source_dir))
    run_missing_dates(store, stg_orders(spark, source_dir), customer_updates(spark, source_dir), dates_per_commit)
    return store


def replay_from_source(spark: SparkSession, source_dir: str, before: dt.date | None = None,
                       pipeline: str = FACT_PIPELINE) -> CatchUp:
    """Fresh warehouse caught up with the landed order batches (those before ``before``, if given)."""
    stg = stg_orders(spark, source_dir)
    if before is not None:
        stg = stg.where(F.col("batch_date") < F.lit(before))
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"), fresh=True)
    return catch_up(store, stg, customer_updates(spark, source_dir), product_feed(spark, source_dir),
                    etl_watermarks(spark, source_dir), pipeline)


@dataclass
class DailyRun:
    """Outcome of one scheduled run."""
    run_date: dt.date
    touched: DataFrame
    log: DataFrame


def run_daily_load(store: WarehouseStore, staging: DataFrame, updates: DataFrame, run_date: dt.date,
                   as_of: dt.datetime, pipeline: str = FACT_PIPELINE) -> DailyRun:
    """One scheduled run for the order batch ``staging`` (rows of one batch date).

    Customer batches through the run date, the staging table, missing staged
    dates in the calendar, the upsert of the deduplicated, resolved lines dated
    on or after the watermark (only the touched month partitions are
    rewritten) and the watermark take effect with one commit.  The gate then
    looks at the committed tables, and its outcome goes to the run log.  A failed
    gate raises :class:`QualityCheckError`, so that the caller's scheduler sees
    it, and undoes nothing.  Lines meet the customer versions current on
    the run date, also when an older date is run again.  Rerunning the same
    batch, also one that was stopped, changes nothing but ``updated_at``.
    """
    versions = update_customers(store, updates.where(F.col("batch_date") <= F.lit(run_date)), run_date)
    error, log = _load_batch(store, staging.withColumn("batch_date", F.lit(run_date)), versions, run_date, as_of, pipeline)
    if error:
        raise QualityCheckError(error)
    loaded = store.read("load_lines").where(F.col("status") == "loaded").select(*ORDER_LINE_KEYS)
    return DailyRun(run_date, read_facts(store).join(loaded, ORDER_LINE_KEYS, "left_semi"), log)


def run_missing_dates(store: WarehouseStore, orders: DataFrame, updates: DataFrame, dates_per_commit: int = 1,
                      pipeline: str = FACT_PIPELINE) -> DataFrame:
    """One run for each batch date of ``orders`` that the run log lacks, in order; returns the run log.

    Each run works on the tables that the one before it left.  A failed gate is
    logged and the next date still runs.  After a stop, calling this again goes
    on with the first date whose run didn't end.  A long backlog is quicker
    with several ``dates_per_commit``: their runs are then worked out in one job
    and take effect together, with the same facts and log.
    """
    stamps = orders.groupBy("batch_date").agg(F.max("loaded_at").alias("as_of"))  # one row per run
    if store.exists("load_log"):
        stamps = stamps.join(store.read("load_log"), "batch_date", "left_anti")
    dates = stamps.orderBy("batch_date").collect()
    for first in range(0, len(dates), dates_per_commit):
        group = [run_date for run_date, _ in dates[first:first + dates_per_commit]]
        batches = orders.where(F.col("batch_date").between(group[0], group[-1]) & F.col("batch_date").isin(group))
        if len(group) > 1:
            load_batches(store, batches, updates, pipeline)
        else:
            versions = update_customers(store, updates.where(F.col("batch_date") <= F.lit(group[0])), group[0])
            _load_batch(store, batches, versions, *dates[first], pipeline)
    return store.read_or("load_log", store.spark.createDataFrame([], LOG_SCHEMA))


def _load_batch(store: WarehouseStore, batch: DataFrame, versions: DataFrame, run_date: dt.date, as_of: dt.datetime,
                pipeline: str) -> tuple[str | None, DataFrame]:
    """Load one batch, commit, and log what the gate says; returns its error, if any, and the run's log row."""
    store.replace("stg_orders", conform_order_staging(batch))
    store.replace("dim_date", calendar_backfill(store.read("dim_date"), batch))
    state = store.read("etl_watermarks")
    mark = watermark_value(state, pipeline)
    lines = classify_batches(batch, versions, store.read("dim_product"), mark or 0)
    if mark is None:
        lines = lines.withColumn("status", F.lit("no_watermark"))
    lines = store.replace("load_lines", lines)
    touched, _ = merge_into_facts(store, lines)
    new_mark = watermark_value(store.replace("etl_watermarks", watermark_advance(state, pipeline, batch, as_of)), pipeline)
    store.commit()

    is_bad = F.col("customer_sk").isNull() | F.col("product_sk").isNull()
    on_mark = F.col("date_id") == F.lit(new_mark)
    months = touched if new_mark is None else sorted({*touched, new_mark // 100})
    runs = stored_in_months(store, months).agg(
        F.count_if((F.col("first_run") == F.lit(run_date)) & (F.col("last_run") == F.lit(run_date))).alias("inserted"),
        F.count_if(F.col("last_run") == F.lit(run_date)).alias("loaded"),
        F.count_if(on_mark).alias("on_mark"), F.count_if(on_mark & is_bad).alias("null_keys")).first()
    status = {r["status"]: r["count"] for r in lines.groupBy("status").count().collect()}
    error = gate_error(new_mark, runs["on_mark"], runs["null_keys"])
    row = (run_date, batch.count(), sum(status.values()), *(status.get(s, 0) for s in ("late", "unknown_key", "null_measure")),
           runs["inserted"], runs["loaded"] - runs["inserted"], mark, new_mark, error is None, runs["on_mark"], error)
    log_row = store.spark.createDataFrame([row], LOG_SCHEMA)
    if store.exists("load_log"):
        log_row = store.read("load_log").where(F.col("batch_date") != F.lit(run_date)).unionByName(log_row)
    log = store.replace("load_log", log_row).where(F.col("batch_date") == F.lit(run_date))
    store.commit()
    return error, log


LOG_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("staged_rows", "dedup_lines", "late_lines", "unknown_key_lines",
                                               "null_measure_lines", "inserted", "updated")],
    T.StructField("watermark_before", T.IntegerType()),
    T.StructField("watermark_after", T.IntegerType()),
    T.StructField("gate_passed", T.BooleanType()),
    T.StructField("facts_on_watermark", T.LongType()),
    T.StructField("error", T.StringType()),
])

