"""Jobs over the loaded fact table: the replayed load, its audits and reports, and
the one-batch load variants."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.text import row_hash
from starload.operators.dedup import ORDER_LINE_KEYS, ORDER_LINE_RECENCY, dedup_order_lines
from starload.operators.joins import beside_rows, star_join
from starload.operators.merge import DuplicateKeyError, first_duplicate_key, upsert
from starload.operators.ordering import ordered_listing
from starload.operators.quality import check_foreign_key, enforce, load_gate, table_audit as audit_tables
from starload.operators.watermark import FACT_PIPELINE, date_key_filter, watermark_advance, watermark_value
from starload.plans.dimension_jobs import CUSTOMER_HISTORY_BUILD_SQL, customer_history_sql, latest_batch
from starload.plans.fact_load import FACT_COLUMNS, classify_batches, line_amount, lines_beside_facts
from starload.plans.reports import PRODUCTS_SQL
from starload.plans.fact_load import lost_corrections as lost_corrections_of
from starload.plans.retail import customer_history, product_dimension, resolve_latest
from starload.plans.store import WarehouseStore
from starload.plans.warehouse import (RUN_COLUMNS, add_fact_keys, append_fact_rows, conform_order_staging, fact_partition,
                                      facts_in_months, init_warehouse, key_group, publish_fact_rows, read_facts,
                                      replay_from_source, run_daily_load, sequence_from_source, stored_keys, update_customers,
                                      with_runs, write_order)
from starload.session import scratch_path
from starload.sources.landed import customer_updates, etl_watermarks, product_feed, stg_orders

# Cut-off of the first batch in the two-batch upsert check.
UPSERT_FIRST_BATCH_END = dt.date(2025, 6, 30)


def rollup_orders(per_order, keys: list[str], with_dates: bool = False) -> DataFrame:
    """Revenue, line and distinct-order counts per ``keys`` from a grouping by keys and order_id.

    Counting distinct orders in two explicit steps -- first one row per
    (keys, order), then a count per keys -- spreads a group holding a large
    share of the orders over many tasks; a single-step distinct count would
    send all of that group's orders to one.
    """
    dates = [F.min("date_id").alias("_first"), F.max("date_id").alias("_last")] if with_dates else []
    orders = per_order.agg(F.sum("line_amount").alias("_revenue"), F.count(F.lit(1)).alias("_lines"), *dates)
    out_dates = [F.min("_first").alias("first_date_id"), F.max("_last").alias("last_date_id")] if with_dates else []
    return orders.groupBy(*keys).agg(
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"), *out_dates)


def fact_load_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily load over every staged batch in order; the final fact table."""
    return replay_from_source(spark, source_dir).facts


def load_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-batch audit of the replayed load."""
    return replay_from_source(spark, source_dir).log.drop("facts_on_watermark", "error")


def lost_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored facts whose newer version was dropped for being dated before the watermark."""
    run = replay_from_source(spark, source_dir)
    return lost_corrections_of(run.lines, run.facts)


def load_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The post-load gate on the replayed warehouse; raises when a check fails."""
    run = replay_from_source(spark, source_dir)
    return enforce(load_gate(run.facts, run.watermarks, FACT_PIPELINE), what="load quality gate")


def star_join_facts_of(store: WarehouseStore) -> DataFrame:
    """Facts joined to the customer version they were loaded with, the product and the calendar."""
    facts = read_facts(store)
    cust = store.read("dim_customer").select("customer_sk", "customer_nk", "country")
    prod = beside_rows(store.read("dim_product").select("product_sk", "product_sku", "category"))
    cal = store.read("dim_date").select("date_id", "full_date", "year", "week_of_year")
    joined = star_join(facts, [(cust, "customer_sk"), (prod, "product_sk"), (cal, "date_id")])
    return joined.select("order_id", "order_line_nbr", "full_date", "year", "week_of_year", "customer_nk",
                         "country", "product_sku", "category", "quantity", "unit_price", "line_amount")


def star_join_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every replayed fact with its customer version, product and calendar row."""
    return star_join_facts_of(replay_from_source(spark, source_dir).store)


def fact_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table ordered by date key, order id and line, numbered from 1."""
    facts = replay_from_source(spark, source_dir).facts
    return ordered_listing(facts, ["date_id", "order_id", "order_line_nbr"])


def revenue_by_month_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue by the customer country stored on each fact."""
    rows = star_join_facts(spark, source_dir)
    keys = [F.year("full_date").alias("year"), F.month("full_date").alias("month"), "country"]
    return rollup_orders(rows.groupBy(*keys, "order_id"), ["year", "month", "country"]).select(
        "year", "month", "country", "revenue", "line_count", "order_count")


def weekly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar year and ISO week of the loaded facts."""
    rows = star_join_facts(spark, source_dir)
    return rows.groupBy("year", "week_of_year").agg(
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("line_count"))


def top_products_by_revenue(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest loaded revenue (ties by SKU)."""
    run = replay_from_source(spark, source_dir)
    per_product = run.facts.groupBy("product_sk").agg(
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    named = per_product.join(run.products.select("product_sk", "product_sku", "category"), "product_sk")
    order = [F.col("revenue").desc(), F.col("product_sku").asc()]
    top = named.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_sk", "product_sku", "category", "revenue", "line_count")


def customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime revenue per customer across all of its versions."""
    run = replay_from_source(spark, source_dir)
    nk = run.store.read("dim_customer").select("customer_sk", "customer_nk")
    per_order = run.facts.join(nk, "customer_sk").groupBy("customer_nk", "order_id")
    return rollup_orders(per_order, ["customer_nk"], with_dates=True).select(
        "customer_nk", "revenue", "order_count", "line_count", "first_date_id", "last_date_id")


def warehouse_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the warehouse (twice, to show the rerun adds nothing) and report row counts."""
    store = WarehouseStore(spark, scratch_path(spark, "warehouse"), fresh=True)
    args = (product_feed(spark, source_dir), customer_updates(spark, source_dir), etl_watermarks(spark, source_dir))
    init_warehouse(store, *args)
    tables = init_warehouse(store, *args)
    return audit_tables(tables)


def table_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every warehouse table after initialising and replaying the load."""
    run = replay_from_source(spark, source_dir)
    s = run.store
    names = ["dim_date", "dim_product", "dim_customer", "fact_orders", "etl_watermarks", "stg_orders",
             "stg_customer_updates"]
    return audit_tables({n: s.read(n) for n in names})


# ---------------------------------------------------------------- one-batch runs

def daily_fact_load(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """One scheduled run for ``run_date`` (default: the latest batch) on the warehouse
    replayed through the batches before it; the facts of the lines it loaded."""
    stg = stg_orders(spark, source_dir)
    d = run_date or latest_batch(stg)
    run = replay_from_source(spark, source_dir, before=d)
    batch = stg.where(F.col("batch_date") == F.lit(d))
    as_of = batch.agg(F.max("loaded_at")).collect()[0][0]
    daily = run_daily_load(run.store, batch.drop("batch_date"), customer_updates(spark, source_dir), d,
                           as_of or dt.datetime.combine(d, dt.time()))
    return daily.touched


# Dates that the jobs over all batches commit together: a run by itself takes about fifteen small Spark jobs.
DATES_PER_COMMIT = 250


def daily_fact_load_sequence(spark: SparkSession, source_dir: str, dates_per_commit: int = DATES_PER_COMMIT) -> DataFrame:
    """Facts after the daily load has run for every batch date in turn, with the runs that inserted and last loaded each."""
    return with_runs(sequence_from_source(spark, source_dir, dates_per_commit).read("fact_orders"))


def scheduled_load_outcomes(spark: SparkSession, source_dir: str, dates_per_commit: int = DATES_PER_COMMIT) -> DataFrame:
    """How each scheduled run ended: the committed watermark, the facts on its date, and what a failed gate said."""
    log = sequence_from_source(spark, source_dir, dates_per_commit).read("load_log")
    return log.select(F.col("batch_date").alias("run_date"), F.col("watermark_after").alias("watermark"), "facts_on_watermark",
                      F.when(F.col("error").isNull(), "success").otherwise("failed").alias("state"), "error")


def late_line_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads all staged lines as one batch, whatever their dates, to bring in what the daily loads dropped.

    ``recovery`` tells what that did to each fact: ``inserted``, ``corrected`` or ``none``.
    """
    run = replay_from_source(spark, source_dir)
    return recover_lines(run.store, stg_orders(spark, source_dir))


def recover_lines(store: WarehouseStore, staged: DataFrame) -> DataFrame:
    """Upserts the latest version of every staged line into the facts; watermark and run log stay.

    Lines need a date, quantity and price and a current customer and product; no older version replaces one without.
    Only new and corrected facts are written, so a second recovery writes none.
    """
    customers, products = store.read("dim_customer"), store.read("dim_product")
    facts = write_changed_facts(store, staged, ORDER_LINE_RECENCY, lambda lines: resolve_latest(lines, customers, products, ["fact"]))
    store.commit()
    return facts


def write_changed_facts(store: WarehouseStore, lines: DataFrame, columns: list[str],
                        resolve: Callable[[DataFrame], DataFrame] = lambda lines: lines) -> DataFrame:
    """Upserts lines, writing only the months with facts that this inserts or corrects; stored facts keep their keys and runs.

    Of several lines with one key the greatest by ``columns`` counts.  ``resolve`` gives lines the columns of facts, or drops
    them; it gets only those that have no fact or another quantity or price, each with its ``fact``.  Returns all facts, with
    ``recovery`` telling what was done to each.  The changed ones are kept in the table ``recovered_lines``.
    """
    same = F.struct("line.quantity", "line.unit_price") == F.struct("fact.quantity", "fact.unit_price")
    met = lines_beside_facts(lines, with_runs(store.read("fact_orders")), columns)
    met = store.replace("lines_beside_facts", met.withColumn("line", F.when(F.col("fact").isNull() | ~same, F.col("line"))))
    found = resolve(met.where(F.col("line").isNotNull()).select(*ORDER_LINE_KEYS, "line.*", "fact"))
    keep = [F.coalesce(f"fact.{c}", c).alias(c) for c in ("date_id", "customer_sk", "product_sk")]
    changed = store.replace("recovered_lines", found.select(
        *ORDER_LINE_KEYS, *keep, "quantity", "unit_price", "line_amount", *(f"fact.{c}" for c in RUN_COLUMNS),
        F.when(F.col("fact").isNull(), "inserted").otherwise("corrected").alias("recovery")))

    stored = met.where(F.col("fact").isNotNull())
    settled = stored.where(F.col("line").isNull()).select(*ORDER_LINE_KEYS, "fact.*")
    dropped = stored.where(F.col("line").isNotNull()).select(*ORDER_LINE_KEYS, "fact.*").join(
        changed.select(*ORDER_LINE_KEYS), ORDER_LINE_KEYS, "left_anti")
    publish_changes(store, settled, dropped, changed)
    return settled.unionByName(dropped).withColumn("recovery", F.lit("none")).unionByName(changed).select(*FACT_COLUMNS, "recovery")


def publish_changes(store: WarehouseStore, settled: DataFrame, others: DataFrame, changed: DataFrame) -> None:
    """Rewrites the months of the ``changed`` facts; the three tables together hold every fact once.

    ``settled`` facts are the many, stored in ranges of their keys.  As order ids carry a date, they are written as they lie.
    """
    months = [r[0] for r in fact_partition(changed).select("date_month").distinct().collect()]
    if months:
        facts = fact_partition(with_runs(settled)).unionByName(write_order(others.unionByName(with_runs(changed))))
        store.publish_partitions("fact_orders", facts.where(F.col("date_month").isin(months)), ["date_month"])
    if store.exists("fact_keys"):
        add_fact_keys(store, changed.where(F.col("recovery") == "inserted"))


NATURAL_KEYS = ["customer_nk", "product_sku"]


def _current_at(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Customer versions with the batches that opened and closed them, and all products."""
    return (customer_history(customer_updates(spark, source_dir), keep_batches=True),
            product_dimension(product_feed(spark, source_dir)))


def _latest_accepted_batch(spark: SparkSession, source_dir: str) -> dt.date:
    """The latest batch with no line repeated among those that a correction load would keep.

    Those have a date on or after the watermark, a quantity, a price, and a customer and product current at the batch.
    If every batch repeats one, the latest batch is returned and its load fails, as it would in production.
    """
    stg, state = stg_orders(spark, source_dir), etl_watermarks(spark, source_dir)
    kept = classify_batches(stg, *_current_at(spark, source_dir), watermark_value(state, FACT_PIPELINE) or 0, dedup=False)
    repeated = kept.where(F.col("status") == "loaded").groupBy("batch_date", *ORDER_LINE_KEYS).count().where("count > 1")
    found = stg.select("batch_date").distinct().join(repeated.select("batch_date").distinct(), "batch_date", "left_anti")
    return found.agg(F.max("batch_date")).first()[0] or latest_batch(stg)


def _resolved_batch(spark: SparkSession, source_dir: str, d: dt.date) -> DataFrame:
    """Rows of batch ``d`` (no deduplication) resolved against the customers current at the batch and the
    product dimension; rows missing a key, date, quantity or price are dropped."""
    stg = stg_orders(spark, source_dir).where(F.col("batch_date") == F.lit(d))
    customers = customer_history(customer_updates(spark, source_dir).where(F.col("batch_date") <= F.lit(d)))
    return resolve_latest(stg, customers, product_dimension(product_feed(spark, source_dir)), NATURAL_KEYS)


def _stored_before(spark: SparkSession, source_dir: str, d: dt.date):
    run = replay_from_source(spark, source_dir, before=d)
    return run, watermark_value(run.watermarks, FACT_PIPELINE)


def _greatest_per_key(rows: DataFrame) -> DataFrame:
    """One row per line key: the greatest by date, customer and product natural key, quantity and price."""
    others = ["date_id", *NATURAL_KEYS, "quantity", "unit_price", "line_amount", "customer_sk", "product_sk"]
    return rows.groupBy(*ORDER_LINE_KEYS).agg(F.max(F.struct(*others)).alias("_g")).select(
        *[c if c in ORDER_LINE_KEYS else F.col(f"_g.{c}").alias(c) for c in FACT_COLUMNS])


def _with_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("order_date", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))


def incremental_append(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Insert-only load of one batch: lines dated after the watermark whose keys are new."""
    d = run_date or latest_batch(stg_orders(spark, source_dir))
    run, mark = _stored_before(spark, source_dir, d)
    rows = date_key_filter(_with_date(_resolved_batch(spark, source_dir, d)), mark, inclusive=False)
    new = _greatest_per_key(rows.drop("order_date")).join(run.facts.select(*ORDER_LINE_KEYS), ORDER_LINE_KEYS,
                                                          "left_anti")
    return append_fact_rows(run.store, new)


def _correct(store: WarehouseStore, rows: DataFrame) -> DataFrame:
    """Upsert ``rows`` (unique keys) into the stored facts: new keys are inserted, stored keys
    take only quantity and price; only the months of touched facts are rewritten."""
    keys = rows.select(*ORDER_LINE_KEYS)
    groups = [r[0] for r in rows.select(key_group()).distinct().collect()]
    months = [r[0] for r in stored_keys(store, groups).join(keys, ORDER_LINE_KEYS, "left_semi").select("date_month").distinct().collect()]
    touched = facts_in_months(store, months).join(keys, ORDER_LINE_KEYS, "left_semi")
    merged = upsert(touched, rows.select(*FACT_COLUMNS), ORDER_LINE_KEYS, ["quantity", "unit_price"],
                    check_unique=False).withColumn("line_amount", line_amount())
    publish_fact_rows(store, merged)
    return read_facts(store).join(keys, ORDER_LINE_KEYS, "left_semi")


def incremental_correct(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Correction load of one batch: upsert lines dated on or after the watermark, no deduplication.

    A key occurring twice among them fails the job before anything is written.  Without a run date, the latest
    batch that repeats none is loaded.
    """
    d = run_date or _latest_accepted_batch(spark, source_dir)
    run, mark = _stored_before(spark, source_dir, d)
    rows = date_key_filter(_with_date(_resolved_batch(spark, source_dir, d)), mark, inclusive=True).drop("order_date")
    dup = first_duplicate_key(rows, ORDER_LINE_KEYS)
    if dup is not None:
        raise DuplicateKeyError(f"batch {d} repeats key {dup}; nothing written")
    return _correct(run.store, rows)


def standalone_incremental_load(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Older load variant for one batch: insert lines after the watermark, then upsert lines on
    or after it, without deduplication; fills the staging row hash and advances the watermark.

    A key repeated among the upsert rows fails the run before anything is written.  Without a run date, the latest
    batch that repeats none is loaded.
    """
    stg = stg_orders(spark, source_dir)
    d = run_date or _latest_accepted_batch(spark, source_dir)
    updates = customer_updates(spark, source_dir)
    run, mark = _stored_before(spark, source_dir, d)
    store = run.store
    batch = stg.where(F.col("batch_date") == F.lit(d))
    customers = customer_history(updates.where(F.col("batch_date") <= F.lit(d)))
    resolved = _with_date(resolve_latest(batch, customers, store.read("dim_product"), NATURAL_KEYS))
    pass2 = date_key_filter(resolved, mark, inclusive=True).drop("order_date")
    dup = first_duplicate_key(pass2, ORDER_LINE_KEYS)
    if dup is not None:
        raise DuplicateKeyError(f"batch {d} repeats key {dup} among corrections; nothing written")
    hashed = batch.withColumn("row_hash", row_hash("order_id", "order_line_nbr", "order_date", "customer_nk",
                                                   "product_sku", "quantity", "unit_price"))
    store.replace("stg_orders", conform_order_staging(hashed))
    update_customers(store, updates.where(F.col("batch_date") <= F.lit(d)), d)
    pass1 = _greatest_per_key(date_key_filter(resolved, mark, inclusive=False).drop("order_date")) \
        .join(run.facts.select(*ORDER_LINE_KEYS), ORDER_LINE_KEYS, "left_anti")
    append_fact_rows(store, pass1)
    _correct(store, pass2)
    store.replace("etl_watermarks", watermark_advance(store.read("etl_watermarks"), FACT_PIPELINE, batch,
                                                      batch.agg(F.max("loaded_at")).collect()[0][0]))
    keys = batch.select(*ORDER_LINE_KEYS).distinct()
    return read_facts(store).join(keys, ORDER_LINE_KEYS, "left_semi")


def fact_upsert(spark: SparkSession, source_dir: str, cut: dt.date = UPSERT_FIRST_BATCH_END) -> DataFrame:
    """Upsert a second deduplicated batch into facts loaded from a first; only measures change."""
    stg = stg_orders(spark, source_dir)
    customers = customer_history(customer_updates(spark, source_dir))
    products = product_dimension(product_feed(spark, source_dir))

    def lines(rows):
        return resolve_latest(dedup_order_lines(rows), customers, products)

    target = lines(stg.where(F.col("batch_date") <= F.lit(cut)))
    source = lines(stg.where(F.col("batch_date") > F.lit(cut)))
    # Both sides are deduplicated per line key, so the source cannot repeat a key.
    merged = upsert(target, source, ORDER_LINE_KEYS, ["quantity", "unit_price"], check_unique=False)
    return merged.withColumn("line_amount", line_amount()).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

def _replay_ctes(batch_filter: str = "TRUE") -> str:
    """CTEs of the replayed load over the order batches passing ``batch_filter``: customer
    versions with their batches (``cv``), products (``prod``), the watermark in force per
    batch (``marks``), each batch's loaded lines (``ld``) and the final facts (``facts``)."""
    key = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"
    return f"""
so AS (SELECT * FROM stg_orders WHERE {batch_filter}),
cv AS ({customer_history_sql("batch_date <= (SELECT max(batch_date) FROM so)", with_batches=True)}),
{PRODUCTS_SQL},
bm AS (SELECT batch_date, max({key.format(d='order_date')}) AS m FROM so GROUP BY 1),
w0 AS (SELECT coalesce((SELECT last_date_id FROM etl_watermarks WHERE pipeline_name = '{FACT_PIPELINE}'), 0) AS w),
marks AS (SELECT batch_date, m, greatest(w0.w, coalesce(max(m) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED
            PRECEDING AND 1 PRECEDING), w0.w)) AS wb FROM bm, w0),
dd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_date, order_id, order_line_nbr ORDER BY
         loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST,
         product_sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn FROM so)
       WHERE rn = 1),
ld AS (SELECT d.batch_date, d.order_id, d.order_line_nbr, {key.format(d='d.order_date')} AS date_id,
              c.customer_sk, CAST(p.product_sk AS BIGINT) AS product_sk, d.quantity, d.unit_price
       FROM dd d JOIN marks mk USING (batch_date)
       JOIN cv c ON c.customer_nk = d.customer_nk AND c.open_batch <= d.batch_date
                AND (c.close_batch IS NULL OR c.close_batch > d.batch_date)
       JOIN prod p ON p.product_sku = d.product_sku
       WHERE d.order_date IS NOT NULL AND d.quantity IS NOT NULL AND d.unit_price IS NOT NULL
         AND {key.format(d='d.order_date')} >= mk.wb),
facts AS (SELECT order_id, order_line_nbr, arg_min(date_id, batch_date) AS date_id,
                 arg_min(customer_sk, batch_date) AS customer_sk, arg_min(product_sk, batch_date) AS product_sk,
                 arg_max(quantity, batch_date) AS quantity, arg_max(unit_price, batch_date) AS unit_price,
                 CAST(arg_max(quantity, batch_date) * arg_max(unit_price, batch_date) AS DECIMAL(12,2))
                   AS line_amount
          FROM ld GROUP BY 1, 2)"""


FACT_LOAD_REPLAY_SQL = f"WITH {_replay_ctes()} SELECT * FROM facts"

DAILY_FACT_LOAD_SEQUENCE_SQL = f"""WITH {_replay_ctes()},
runs AS (SELECT order_id, order_line_nbr, min(batch_date) AS first_run, max(batch_date) AS last_run FROM ld GROUP BY 1, 2)
SELECT f.*, first_run, last_run FROM facts f JOIN runs USING (order_id, order_line_nbr)"""

SCHEDULED_LOAD_OUTCOMES_SQL = f"""WITH {_replay_ctes()},
runs AS (SELECT order_id, order_line_nbr, min(batch_date) AS first_run FROM ld GROUP BY 1, 2),
o AS (SELECT batch_date AS run_date, CAST(greatest(wb, coalesce(m, wb)) AS INTEGER) AS watermark FROM marks),
c AS (SELECT run_date, watermark, (SELECT count(*) FROM facts f JOIN runs r USING (order_id, order_line_nbr)
                                   WHERE f.date_id = o.watermark AND r.first_run <= o.run_date) AS n FROM o)
SELECT run_date, watermark, n AS facts_on_watermark, CASE WHEN n > 0 THEN 'success' ELSE 'failed' END AS state,
       CASE WHEN n = 0 THEN 'DQ FAIL: 0 fact_orders rows for date_id=' || watermark END AS error
FROM c"""

LATE_LINE_RECOVERY_SQL = f"""WITH {_replay_ctes()},
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY
          loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST,
          product_sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn FROM stg_orders)
        WHERE rn = 1),
ok AS (SELECT s.order_id, s.order_line_nbr, CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)
              AS date_id, c.customer_sk, CAST(p.product_sk AS BIGINT) AS product_sk, s.quantity, s.unit_price
       FROM src s JOIN cv c ON c.customer_nk = s.customer_nk AND c.close_batch IS NULL JOIN prod p ON p.product_sku = s.product_sku
       WHERE order_date IS NOT NULL AND s.quantity IS NOT NULL AND s.unit_price IS NOT NULL)
SELECT order_id, order_line_nbr, coalesce(f.date_id, o.date_id) AS date_id, coalesce(f.customer_sk, o.customer_sk) AS customer_sk,
       coalesce(f.product_sk, o.product_sk) AS product_sk, coalesce(o.quantity, f.quantity) AS quantity,
       coalesce(o.unit_price, f.unit_price) AS unit_price,
       CAST(coalesce(o.quantity, f.quantity) * coalesce(o.unit_price, f.unit_price) AS DECIMAL(12,2)) AS line_amount,
       CASE WHEN f.date_id IS NULL THEN 'inserted' WHEN o.quantity <> f.quantity OR o.unit_price <> f.unit_price THEN 'corrected'
            ELSE 'none' END AS recovery
FROM facts f FULL JOIN ok o USING (order_id, order_line_nbr)"""

_CALENDAR = """
cal AS (SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS full_date,
               CAST(year(d) AS SMALLINT) AS year, CAST(weekofyear(d) AS SMALLINT) AS week_of_year
        FROM (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-10-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY))
                          AS DATE) AS d UNION SELECT DISTINCT order_date FROM stg_orders WHERE order_date IS NOT NULL))"""

_STAR = """
star AS (SELECT f.order_id, f.order_line_nbr, k.full_date, k.year, k.week_of_year, c.customer_nk, c.country,
                p.product_sku, p.category, f.quantity, f.unit_price, f.line_amount
         FROM facts f JOIN cv c ON c.customer_sk = f.customer_sk JOIN prod p ON p.product_sk = f.product_sk
         JOIN cal k ON k.date_id = f.date_id)"""

STAR_JOIN_FACTS_SQL = f"WITH {_replay_ctes()}, {_CALENDAR}, {_STAR} SELECT * FROM star"

FACT_LISTING_SQL = f"""WITH {_replay_ctes()}
SELECT row_number() OVER (ORDER BY date_id, order_id, order_line_nbr) AS pos, * FROM facts"""

REVENUE_BY_MONTH_COUNTRY_SQL = f"""WITH {_replay_ctes()}, {_CALENDAR}, {_STAR}
SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month, country,
       CAST(sum(line_amount) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM star GROUP BY 1, 2, 3"""

WEEKLY_REVENUE_SQL = f"""WITH {_replay_ctes()}, {_CALENDAR}, {_STAR}
SELECT year, week_of_year, CAST(sum(line_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS line_count
FROM star GROUP BY 1, 2"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {_replay_ctes()},
r AS (SELECT f.product_sk, p.product_sku, p.category, CAST(sum(f.line_amount) AS DECIMAL(22,2)) AS revenue,
             CAST(count(*) AS BIGINT) AS line_count
      FROM facts f JOIN prod p ON p.product_sk = f.product_sk GROUP BY 1, 2, 3)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_sku) AS INTEGER) AS rank, * FROM r)
WHERE rank <= 10"""

CUSTOMER_REVENUE_SQL = f"""WITH {_replay_ctes()}
SELECT c.customer_nk, CAST(sum(f.line_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count,
       min(f.date_id) AS first_date_id, max(f.date_id) AS last_date_id
FROM facts f JOIN cv c ON c.customer_sk = f.customer_sk GROUP BY 1"""

_LAST_BATCH = "(SELECT max(batch_date) FROM stg_orders)"

DAILY_FACT_LOAD_SQL = f"""WITH {_replay_ctes()}
SELECT f.* FROM facts f WHERE EXISTS (SELECT 1 FROM ld WHERE ld.batch_date = {_LAST_BATCH}
                                      AND ld.order_id = f.order_id AND ld.order_line_nbr = f.order_line_nbr)"""

FACT_UPSERT_SQL = """
WITH {history_ctes},
cs AS (SELECT customer_nk, customer_sk FROM hist WHERE is_current),
lines AS (SELECT * FROM (SELECT *, batch_date <= DATE '2025-06-30' AS first_part,
            row_number() OVER (PARTITION BY batch_date <= DATE '2025-06-30', order_id, order_line_nbr ORDER BY
              loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST,
              product_sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
            FROM stg_orders) WHERE rn = 1),
res AS (SELECT l.first_part, l.order_id, l.order_line_nbr,
               CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER) AS date_id,
               cs.customer_sk, CAST(p.product_sk AS BIGINT) AS product_sk, l.quantity, l.unit_price
        FROM lines l JOIN cs ON cs.customer_nk = l.customer_nk JOIN prod p ON p.product_sku = l.product_sku
        WHERE l.order_date IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL),
t AS (SELECT * FROM res WHERE first_part), s AS (SELECT * FROM res WHERE NOT first_part)
SELECT coalesce(t.order_id, s.order_id) AS order_id, coalesce(t.order_line_nbr, s.order_line_nbr) AS order_line_nbr,
       coalesce(t.date_id, s.date_id) AS date_id, coalesce(t.customer_sk, s.customer_sk) AS customer_sk,
       coalesce(t.product_sk, s.product_sk) AS product_sk,
       CASE WHEN s.order_id IS NOT NULL THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN s.order_id IS NOT NULL THEN s.unit_price ELSE t.unit_price END AS unit_price,
       CAST((CASE WHEN s.order_id IS NOT NULL THEN s.quantity ELSE t.quantity END)
            * (CASE WHEN s.order_id IS NOT NULL THEN s.unit_price ELSE t.unit_price END) AS DECIMAL(12,2))
         AS line_amount
FROM t FULL OUTER JOIN s ON t.order_id = s.order_id AND t.order_line_nbr = s.order_line_nbr"""


def _fact_upsert_sql() -> str:
    return FACT_UPSERT_SQL.replace("{history_ctes}", f"hist AS ({CUSTOMER_HISTORY_BUILD_SQL}), {PRODUCTS_SQL}")


FACT_UPSERT_SQL = _fact_upsert_sql()


# ---------------------------------------------------------------- integrity checks of the loaded warehouse

def fact_foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replayed facts whose customer, product or date key points at no dimension row.

    ``missing`` names the first dimension lacking the key (customer, product, date).
    An empty result means the star schema's foreign keys hold.
    """
    run = replay_from_source(spark, source_dir)
    s = run.store
    facts_ = read_facts(s)
    checks = [("customer", s.read("dim_customer"), "customer_sk"), ("product", s.read("dim_product"), "product_sk"),
              ("date", s.read("dim_date"), "date_id")]
    out = None
    for name, dim, key in checks:
        bad = check_foreign_key(facts_, dim, [key]).select(*FACT_COLUMNS).withColumn("missing", F.lit(name))
        out = bad if out is None else out.unionByName(bad)
    return out.groupBy(*FACT_COLUMNS).agg(F.min(F.struct(
        F.when(F.col("missing") == "customer", 1).when(F.col("missing") == "product", 2).otherwise(3).alias("o"),
        "missing")).alias("_m")).select(*FACT_COLUMNS, F.col("_m.missing").alias("missing"))


FACT_FOREIGN_KEY_CHECK_SQL = f"""WITH {_replay_ctes()}, {_CALENDAR}
SELECT f.*, CASE WHEN c.customer_sk IS NULL THEN 'customer' WHEN p.product_sk IS NULL THEN 'product'
                 ELSE 'date' END AS missing
FROM facts f LEFT JOIN (SELECT DISTINCT customer_sk FROM cv) c ON c.customer_sk = f.customer_sk
LEFT JOIN prod p ON p.product_sk = f.product_sk LEFT JOIN cal k ON k.date_id = f.date_id
WHERE c.customer_sk IS NULL OR p.product_sk IS NULL OR k.date_id IS NULL"""
