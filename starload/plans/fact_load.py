"""The order-fact load: deduplicate, resolve keys, upsert behind a watermark.

One daily run does, for its staging batch:

1. deduplicate order lines (newest ``loaded_at`` wins, ties broken by the
   business columns, all descending);
2. keep lines with a date, quantity and price, dated on or after the
   watermark, whose customer has a current version and whose product exists;
3. upsert them: unseen lines are inserted with their date, customer and
   product keys; stored lines change only quantity and price;
4. move the watermark to the greatest date key of *all* staged rows.

Nothing in step 4 depends on what step 3 loaded, so the watermark in force
for every batch is a running maximum over per-batch maxima, and a line's
final fact is "keys from the first batch that loaded it, measures from the
last".  :func:`classify_batches` and :func:`facts_from_loads` use this to
load any number of batches in one distributed job that gives exactly the
tables of running them one after another; a single daily run is the
one-batch case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.dates import date_key
from starload.operators.dedup import ORDER_LINE_KEYS, ORDER_LINE_RECENCY, dedup_order_lines
from starload.operators.joins import beside_rows
from starload.operators.quality import GATE_ERRORS
from starload.operators.scd2 import current_at_batch

FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("order_line_nbr", T.IntegerType(), False),
    T.StructField("date_id", T.IntegerType(), False),
    T.StructField("customer_sk", T.LongType(), True),
    T.StructField("product_sk", T.LongType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_price", T.DecimalType(10, 2), True),
    T.StructField("line_amount", T.DecimalType(12, 2), True),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()
MEASURES = ["quantity", "unit_price"]

# Batch date standing for "already stored before the first batch".
STORED_BATCH = "0001-01-01"


def _stored_batch() -> Column:
    return F.lit(STORED_BATCH).cast("date")


def line_amount(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """quantity x unit_price as decimal(12,2); with ANSI mode an amount that does not fit raises."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q * p).cast("decimal(12,2)")


def batch_watermarks(staging: DataFrame, start_mark: int) -> DataFrame:
    """Watermark before and after each batch (one row per batch date).

    ``watermark_after = greatest(watermark_before, greatest staged date key)``
    over every staged row, which makes the sequence a running maximum.  The
    window runs over one row per batch date -- bounded by the calendar, not by
    the data.
    """
    per_batch = staging.groupBy("batch_date").agg(F.max(date_key("order_date")).alias("batch_max_date_id"))
    w = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    running = F.greatest(F.lit(start_mark), F.coalesce(F.max("batch_max_date_id").over(w), F.lit(start_mark)))
    after = running.cast("int")
    return per_batch.select(
        "batch_date", "batch_max_date_id",
        F.coalesce(F.lag(after).over(Window.orderBy("batch_date")), F.lit(start_mark)).cast("int")
        .alias("watermark_before"),
        after.alias("watermark_after"))


def order_customers(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """The ``customer_sk`` that each order's customer had when its batch ran: one row per order, batch and known customer.

    An order's lines share one row, so looking customers up moves far less than all lines.
    """
    orders = staging.where(F.col("customer_nk").isNotNull()).select("order_id", "batch_date", "customer_nk").distinct()
    cust = customers.select(F.col("customer_nk").alias("_c_nk"), "customer_sk", "_open_batch", "_close_batch")
    met = (orders["customer_nk"] == cust["_c_nk"]) & current_at_batch(cust, orders["batch_date"])
    return orders.join(cust, met).select(*orders.columns, "customer_sk")


def classify_batches(staging: DataFrame, customers: DataFrame, products: DataFrame,
                     start_mark: int, dedup: bool = True) -> DataFrame:
    """Each batch's (deduplicated) lines with what the load does with them.

    ``customers`` holds customer versions with ``_open_batch``/``_close_batch``
    (:func:`starload.operators.scd2.history_versions` with ``keep_batches``),
    so each line meets the version current when its batch ran.  ``status`` is
    ``late`` (dated before the watermark in force), ``unknown_key`` (customer
    or product has no exact match), ``null_measure`` (date, quantity or price
    missing) or ``loaded``.  Lines keep ``date_id``, ``customer_sk``,
    ``product_sk``, the measures and the batch's watermarks; a natural key
    stays only where it has no match.
    """
    marks = batch_watermarks(staging, start_mark)
    # Lines are moved once, dealt by order, so that all later steps of a load find the versions and loads of a line side by side.
    # Their customers come to them as rows of their own.
    met = staging.withColumn("customer_sk", F.lit(None).cast("bigint")).unionByName(
        order_customers(staging, customers), allowMissingColumns=True).repartition("order_id")
    found = F.max("customer_sk").over(Window.partitionBy("order_id", "batch_date", "customer_nk"))
    lines = met.withColumn("_found", found).where(F.col("customer_sk").isNull()).withColumn("customer_sk", F.col("_found")).drop("_found")
    if dedup:
        lines = dedup_order_lines(lines, per_batch=True)
    prod = beside_rows(products.select(F.col("product_sku").alias("_p_sku"), "product_sk"))
    # Natural keys are as long as all else in a line and go no further than they are needed.
    resolved = lines.join(prod, lines["product_sku"] == prod["_p_sku"], "left").drop("_p_sku", "loaded_at").withColumns({
        "product_sku": F.when(F.col("product_sk").isNull(), F.col("product_sku")),
        "customer_nk": F.when(F.col("customer_sk").isNull(), F.col("customer_nk"))})
    # One row per batch date: bounded by the calendar.
    resolved = resolved.join(F.broadcast(marks), "batch_date")
    did = date_key("order_date")
    status = (F.when(F.col("order_date").isNotNull() & (did < F.col("watermark_before")), F.lit("late"))
              .when(F.col("customer_sk").isNull() | F.col("product_sk").isNull(), F.lit("unknown_key"))
              .when(F.col("order_date").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull(),
                    F.lit("null_measure"))
              .otherwise(F.lit("loaded")))
    return resolved.withColumn("date_id", did).withColumn("status", status)


def _as_loads(stored: DataFrame | None, classified: DataFrame) -> DataFrame:
    """The loaded lines, and stored facts as loads of a batch before all others."""
    columns = ["batch_date", *ORDER_LINE_KEYS, "date_id", "customer_sk", "product_sk", *MEASURES]
    loads = classified.where(F.col("status") == "loaded").select(
        *columns, F.col("batch_date").alias("first_run"), F.col("batch_date").alias("last_run"))
    if stored is not None:
        runs = [F.col(c) if c in stored.columns else F.lit(None).cast("date").alias(c) for c in ("first_run", "last_run")]
        loads = stored.withColumn("batch_date", _stored_batch()).select(*columns, *runs).unionByName(loads)
    return loads


def facts_from_loads(classified: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Final fact table after upserting every loaded line in batch order onto ``stored``.

    Keys come from the first load of a line and measures from the last; both
    are ``min``/``max`` of a struct led by the batch date, so the upsert is one
    partially-aggregated shuffle on the line key.  ``first_run`` and
    ``last_run`` are the batches that inserted and last loaded a fact.
    """
    loads = _as_loads(stored, classified)
    agg = loads.groupBy(*ORDER_LINE_KEYS).agg(
        F.min(F.struct("batch_date", "date_id", "customer_sk", "product_sk", "first_run")).alias("_first"),
        F.max(F.struct("batch_date", *MEASURES)).alias("_last"), F.max("last_run").alias("last_run"))
    return agg.select(
        *ORDER_LINE_KEYS,
        F.col("_first.date_id").alias("date_id"),
        F.col("_first.customer_sk").alias("customer_sk"),
        F.col("_first.product_sk").alias("product_sk"),
        F.col("_last.quantity").alias("quantity"),
        F.col("_last.unit_price").alias("unit_price"),
        line_amount("_last.quantity", "_last.unit_price").alias("line_amount"),
        F.col("_first.first_run").alias("first_run"), "last_run",
    )


def mark_loads(classified: DataFrame) -> DataFrame:
    """Adds to each line whether it is the last load of its fact, and its fact's ``first_load`` where that is another line.

    :func:`facts_of_marked` then makes the facts from the stored lines alone, without moving them again.  A line key has one row
    per batch at most.
    """
    loaded = F.col("status") == "loaded"
    in_order = Window.partitionBy(*ORDER_LINE_KEYS).orderBy("batch_date")
    first = F.first(F.when(loaded, F.struct("batch_date", "date_id", "customer_sk", "product_sk")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.max(F.when(loaded, F.col("batch_date"))).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = classified.withColumns({"first_load": first, "is_last_load": loaded & (F.col("batch_date") == last)})
    return marked.withColumn("first_load", F.when(
        F.col("is_last_load") & (F.col("first_load.batch_date") < F.col("batch_date")), F.col("first_load")))


def facts_of_marked(lines: DataFrame) -> DataFrame:
    """The facts of :func:`facts_from_loads` for lines of :func:`mark_loads`, where none was stored before."""
    keys = [F.coalesce(f"first_load.{c}", c).alias(c) for c in ("date_id", "customer_sk", "product_sk")]
    return lines.where("is_last_load").select(
        *ORDER_LINE_KEYS, *keys, *MEASURES, line_amount().alias("line_amount"),
        F.coalesce("first_load.batch_date", "batch_date").alias("first_run"), F.col("batch_date").alias("last_run"))


def load_events(classified: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Loaded lines marked ``inserted`` (by the run that inserted the fact, also if it is run again) or ``updated``."""
    loads = _as_loads(stored, classified)
    first = F.min(F.coalesce("first_run", _stored_batch())).over(Window.partitionBy(*ORDER_LINE_KEYS))
    return loads.withColumn("_first_batch", first).where(F.col("batch_date") != _stored_batch()) \
        .withColumn("event", F.when(F.col("batch_date") == F.col("_first_batch"), F.lit("inserted"))
                    .otherwise(F.lit("updated")))


def fact_changes(classified: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """What each run inserted or changed: one row per fact and run, with quantity and price before and after.

    A line loaded again with equal measures gives none.  The window over a fact holds one row per batch that loaded it.
    """
    in_order = Window.partitionBy(*ORDER_LINE_KEYS).orderBy("batch_date")
    keys = ["date_id", "customer_sk", "product_sk"]
    # In ranges of their keys the lines of an order travel together, which compresses better than dealing them by hash.
    loads = _as_loads(stored, classified).repartitionByRange(*ORDER_LINE_KEYS).select(
        *ORDER_LINE_KEYS, "batch_date", *MEASURES, F.first(F.struct(*keys)).over(in_order).alias("_keys"),
        F.lag(F.struct(*MEASURES)).over(in_order).alias("_old"))
    is_new, same = F.col("_old").isNull(), F.struct(*MEASURES).eqNullSafe(F.col("_old"))
    amount_before = F.coalesce(line_amount("_old.quantity", "_old.unit_price"), F.lit(0))
    return loads.where((is_new | ~same) & (F.col("batch_date") != _stored_batch())).select(
        *ORDER_LINE_KEYS, F.col("batch_date").alias("run_date"), F.when(is_new, "insert").otherwise("update").alias("change"),
        *(F.col(f"_keys.{c}").alias(c) for c in keys), *(F.col(f"_old.{c}").alias(f"old_{c}") for c in MEASURES), *MEASURES,
        (line_amount() - amount_before).cast("decimal(13,2)").alias("amount_delta"))


def run_log(staging: DataFrame, classified: DataFrame, facts: DataFrame,
            stored: DataFrame | None = None, inserted: DataFrame | None = None) -> DataFrame:
    """Per-batch audit: counts of staged, deduplicated, late, unknown-key, null-measure,
    inserted and updated lines, the watermark around the run and the gate result.

    ``facts`` are stored facts with their runs; only those dated on a watermark count.  ``inserted`` has the ``count`` of
    facts that each ``batch_date`` inserted, where that is known; else it is found from the lines."""
    staged = staging.groupBy("batch_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    status = classified.groupBy("batch_date", "watermark_before", "watermark_after").agg(
        F.count(F.lit(1)).alias("dedup_lines"),
        F.count_if(F.col("status") == "late").alias("late_lines"),
        F.count_if(F.col("status") == "unknown_key").alias("unknown_key_lines"),
        F.count_if(F.col("status") == "null_measure").alias("null_measure_lines"))
    if inserted is None:
        events = load_events(classified, stored).groupBy("batch_date").agg(
            F.count_if(F.col("event") == "inserted").alias("inserted"),
            F.count_if(F.col("event") == "updated").alias("updated"))
    else:
        loaded = classified.where(F.col("status") == "loaded").groupBy("batch_date").agg(F.count(F.lit(1)).alias("_loaded"))
        new = F.coalesce("count", F.lit(0))
        events = loaded.join(inserted, "batch_date", "left").select(
            "batch_date", new.alias("inserted"), (F.col("_loaded") - new).alias("updated"))
    # Gate after each run: facts dated on the new watermark that exist by then.
    # Fact keys never change after insert, so "exists by batch D" is
    # "first loaded at or before D"; counting per (date, first batch) first
    # keeps the join small.
    by_date = facts.groupBy("date_id", F.coalesce("first_run", _stored_batch()).alias("_first_batch")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("customer_sk").isNull() | F.col("product_sk").isNull()).alias("_bad"))
    marks = status.select("batch_date", "watermark_after")
    gate = (marks.join(by_date, (marks["watermark_after"] == by_date["date_id"])
                       & (by_date["_first_batch"] <= marks["batch_date"]), "left")
            .groupBy("batch_date")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_on_date"),
                 F.coalesce(F.sum("_bad"), F.lit(0)).alias("_bad_on_date")))
    out = (staged.join(status, "batch_date", "left").join(events, "batch_date", "left")
           .join(gate, "batch_date", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "batch_date", "staged_rows", "dedup_lines", "late_lines", "unknown_key_lines", "null_measure_lines",
        F.coalesce("inserted", zero).alias("inserted"), F.coalesce("updated", zero).alias("updated"),
        "watermark_before", "watermark_after",
        (F.col("watermark_after").isNotNull() & (F.col("_on_date") > 0) & (F.col("_bad_on_date") == 0))
        .alias("gate_passed"),
        F.col("_on_date").alias("facts_on_watermark"),
        F.when(F.col("watermark_after").isNull(), GATE_ERRORS[0])
        .when(F.col("_on_date") == 0, F.format_string(GATE_ERRORS[1], "_on_date", "watermark_after"))
        .when(F.col("_bad_on_date") > 0, F.format_string(GATE_ERRORS[2], "_bad_on_date", "watermark_after")).alias("error"))


def lines_beside_facts(lines: DataFrame, facts: DataFrame, columns: list[str] = ORDER_LINE_RECENCY) -> DataFrame:
    """Per line key the line (struct ``line`` of ``columns``) beside the stored fact (struct ``fact``); one may be null.

    Of several lines with one key the greatest by ``columns`` counts: for staged lines, the latest version.  ``facts`` hold each
    key once.  Both sides are dealt together and once, in ranges of their keys.
    """
    lines = lines.select(*ORDER_LINE_KEYS, F.struct(*columns).alias("line"))
    stored = facts.select(*ORDER_LINE_KEYS, F.struct(*(c for c in facts.columns if c not in ORDER_LINE_KEYS)).alias("fact"))
    return lines.unionByName(stored, allowMissingColumns=True).repartitionByRange(*ORDER_LINE_KEYS).groupBy(
        *ORDER_LINE_KEYS).agg(F.max("line").alias("line"), F.max("fact").alias("fact"))


def lost_corrections(classified: DataFrame, facts: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Stored facts whose newer staged version was dropped only for being dated before the watermark.

    For each late line, the fact as stored when its batch ran is the last load
    of the key in an earlier batch (a window over the key's loads and drops,
    one row per batch at most).  Lines whose measures differ from it count;
    the last such drop per key is reported next to the final stored measures.
    """
    loads = _as_loads(stored, classified).select(
        "batch_date", *ORDER_LINE_KEYS, *MEASURES, F.lit(True).alias("_loaded"))
    otherwise_loaded = F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull() \
        & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    late = classified.where((F.col("status") == "late") & otherwise_loaded).select(
        "batch_date", *ORDER_LINE_KEYS, *MEASURES, F.lit(False).alias("_loaded"))
    w = Window.partitionBy(*ORDER_LINE_KEYS).orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    stored_then = F.last(F.when(F.col("_loaded"), F.struct(*MEASURES)), ignorenulls=True).over(w)
    events = loads.unionByName(late).repartitionByRange(*ORDER_LINE_KEYS).withColumn("_stored", stored_then)
    lost = events.where(~F.col("_loaded") & F.col("_stored").isNotNull() & ~(
        F.col("quantity").eqNullSafe(F.col("_stored.quantity"))
        & F.col("unit_price").eqNullSafe(F.col("_stored.unit_price"))))
    last_drop = lost.groupBy(*ORDER_LINE_KEYS).agg(F.max(F.struct("batch_date", *MEASURES)).alias("_d"))
    return last_drop.join(facts, ORDER_LINE_KEYS).select(
        *ORDER_LINE_KEYS,
        F.col("quantity").alias("stored_quantity"), F.col("unit_price").alias("stored_unit_price"),
        F.col("_d.quantity").alias("dropped_quantity"), F.col("_d.unit_price").alias("dropped_unit_price"),
        F.col("_d.batch_date").alias("batch_date"))
