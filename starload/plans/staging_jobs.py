"""Jobs over the staged order lines: staging, checks, date keys, hashes, watermarks, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import date_key, date_parts, month_start, parse_date_key
from starload.functions.text import row_hash
from starload.operators.aggregates import max_date_key, summarize
from starload.operators.calendar import (calendar_backfill as backfill_calendar, calendar_window as window_calendar,
                                         date_series_between, empty_calendar)
from starload.operators.dedup import ORDER_LINE_KEYS
from starload.operators.quality import check_not_null
from starload.operators.watermark import FACT_PIPELINE, watermark_advance as advance, watermark_filter
from starload.operators.watermark import watermark_init as init_mark
from starload.plans.dimension_jobs import latest_batch
from starload.plans.fact_load import line_amount
from starload.plans.retail import latest_lines
from starload.plans.store import WarehouseStore
from starload.plans.warehouse import INIT_AS_OF, conform_order_staging as conform_orders
from starload.session import scratch_path
from starload.sources.landed import customer_updates, etl_watermarks, product_feed, stg_orders
from starload.sources.staging import stage_order_batch as stage_batch
from starload.sources.staging import staging_reload as reload_staging

# Run of the staging example: date and load time of the day's batch.
STAGE_RUN_DATE = dt.date(2025, 11, 28)
STAGE_AS_OF = dt.datetime(2025, 11, 28, 1, 0, 0)
# Batch reloaded by the truncate-and-load example.
RELOAD_BATCH = dt.date(2025, 12, 22)
# Pipeline and inclusiveness of the watermark-filter example.
FILTER_PIPELINE = "fact_orders_backfill_2024"
# Registration time of the order-fact pipeline.
WATERMARK_INIT_AS_OF = dt.datetime(2025, 1, 1, 0, 0, 0)
# Batch and time of the watermark-advance example.
ADVANCE_BATCH = dt.date(2025, 6, 30)
ADVANCE_AS_OF = dt.datetime(2025, 6, 30, 12, 0, 0)
# Columns every staged order row must fill.
REQUIRED_ORDER_COLUMNS = ["order_id", "order_line_nbr", "order_date", "customer_nk", "product_sku", "quantity",
                          "unit_price", "loaded_at"]
BUSINESS_COLUMNS = ["order_id", "order_line_nbr", "order_date", "customer_nk", "product_sku", "quantity",
                    "unit_price"]


def _store(spark):
    return WarehouseStore(spark, scratch_path(spark, "warehouse"))


def stage_order_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage one day's landed lines with run-dated order ids, replacing the staging table."""
    lines = stg_orders(spark, source_dir).where(F.col("batch_date") == F.lit(STAGE_RUN_DATE))
    return _store(spark).replace("stg_orders", stage_batch(lines, STAGE_RUN_DATE, STAGE_AS_OF))


def staging_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncate-and-load one batch into the staging table twice; the stored count."""
    store = _store(spark)
    rows = conform_orders(stg_orders(spark, source_dir).where(F.col("batch_date") == F.lit(RELOAD_BATCH)))
    reload_staging(store, "stg_orders", rows)
    n = reload_staging(store, "stg_orders", rows)
    return spark.createDataFrame([(n,)], "row_count bigint")


def conform_order_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order rows in the staging table's column order and types."""
    return conform_orders(stg_orders(spark, source_dir))


def staging_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per required staging column."""
    return check_not_null(stg_orders(spark, source_dir), REQUIRED_ORDER_COLUMNS)


def duplicate_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line keys staged more than once, with row and distinct-version counts.

    Exact repeats are first collapsed per full row (combined map-side), then
    counted per key.
    """
    stg = stg_orders(spark, source_dir)
    per_row = stg.groupBy(*stg.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*ORDER_LINE_KEYS)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1))


def staging_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-table and filtered row counts of the staged orders in one aggregate."""
    stg = stg_orders(spark, source_dir)
    return stg.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.countDistinct("order_id", "order_line_nbr").alias("distinct_lines"),
        F.count_if(F.col("order_date") < F.col("batch_date")).alias("late_rows"),
        F.count_if(F.col("order_date") > F.col("batch_date")).alias("future_rows"),
        F.count_if(F.col("customer_nk").isNull() | F.col("product_sku").isNull()).alias("null_key_rows"),
        F.count_if(F.col("quantity") <= 0).alias("nonpositive_quantity_rows"))


def batch_amount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, count and mean line amount per staged batch; zeros when nothing is summed."""
    stg = stg_orders(spark, source_dir)
    amount = F.col("quantity") * F.col("unit_price")
    return summarize(stg.withColumn("_amount", amount), "_amount", by=["batch_date"], total_type="decimal(22,2)")


def calendar_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """91-day calendar ending on the latest staged batch date."""
    today = latest_batch(stg_orders(spark, source_dir))
    return window_calendar(empty_calendar(spark), today)


def calendar_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The window ending 2024-12-31 plus every staged order date, written to the warehouse."""
    store = _store(spark)
    base = window_calendar(empty_calendar(spark), INIT_AS_OF.date())
    return store.replace("dim_date", backfill_calendar(base, stg_orders(spark, source_dir)))


def date_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day between the earliest and latest staged order date."""
    bounds = stg_orders(spark, source_dir).agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return date_series_between(bounds, "lo", "hi")


def _order_dates(spark, source_dir):
    return stg_orders(spark, source_dir).select("order_date").where(F.col("order_date").isNotNull()).distinct()


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """yyyyMMdd key of each distinct staged order date."""
    return _order_dates(spark, source_dir).select("order_date", date_key("order_date").alias("date_id"))


def order_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, calendar year and ISO week of each distinct staged order date."""
    parts = date_parts("order_date")
    return _order_dates(spark, source_dir).select("order_date", *[parts[k].alias(k) for k in parts])


def parse_order_id_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date named by the eight digits of each order id; an impossible date fails the job."""
    ids = stg_orders(spark, source_dir).select("order_id").distinct()
    digits = F.regexp_extract("order_id", r"^ORD-(\d{8})-\d+$", 1)
    return ids.select("order_id", parse_date_key(digits).alias("id_date"))


def staging_row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged row with the MD5 of its seven business columns."""
    return stg_orders(spark, source_dir).select(
        "order_id", "order_line_nbr", "loaded_at", row_hash(*BUSINESS_COLUMNS).alias("row_hash"))


def batch_max_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest order date key of each batch, 0 when it has none."""
    return max_date_key(stg_orders(spark, source_dir), "order_date", 0, by=["batch_date"])


def lines_after_watermark(spark: SparkSession, source_dir: str, pipeline: str = FILTER_PIPELINE,
                          inclusive: bool = True) -> DataFrame:
    """Staged rows dated on or after (or after) a pipeline's stored watermark."""
    return watermark_filter(stg_orders(spark, source_dir), etl_watermarks(spark, source_dir), pipeline,
                            inclusive=inclusive)


def watermark_init(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the order-fact pipeline at 0 unless present (applied twice: the rerun changes nothing)."""
    state = etl_watermarks(spark, source_dir)
    return init_mark(init_mark(state, FACT_PIPELINE, WATERMARK_INIT_AS_OF), FACT_PIPELINE, WATERMARK_INIT_AS_OF)


def watermark_advance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advance the order-fact watermark with one staged batch."""
    staging = stg_orders(spark, source_dir).where(F.col("batch_date") == F.lit(ADVANCE_BATCH))
    return advance(etl_watermarks(spark, source_dir), FACT_PIPELINE, staging, ADVANCE_AS_OF)


def dedup_latest_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each staged order line."""
    return latest_lines(stg_orders(spark, source_dir))


def line_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line amount of each latest staged line; null when quantity or price is missing."""
    return latest_lines(stg_orders(spark, source_dir)).select(
        "order_id", "order_line_nbr", "quantity", "unit_price", line_amount().alias("line_amount"))


def correction_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines staged in two or more distinct versions, with first and latest measures."""
    stg = stg_orders(spark, source_dir)
    business = ["order_date", "customer_nk", "product_sku", "quantity", "unit_price"]
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at").alias("age")  # greatest for the earliest load
    summary = stg.groupBy(*ORDER_LINE_KEYS).agg(
        F.size(F.collect_set(F.struct(*business))).cast("bigint").alias("versions"),
        F.max(F.struct(age, *business)).alias("_first"),
        F.max(F.struct("loaded_at", *business)).alias("_latest"),
        F.min("batch_date").alias("first_batch"), F.max("batch_date").alias("last_batch"))
    return summary.where(F.col("versions") >= 2).select(
        *ORDER_LINE_KEYS, "versions", F.col("_first.quantity").alias("first_quantity"),
        F.col("_latest.quantity").alias("latest_quantity"), F.col("_first.unit_price").alias("first_unit_price"),
        F.col("_latest.unit_price").alias("latest_unit_price"), "first_batch", "last_batch")


def batch_landing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed batch: rows, exact repeats, distinct lines, late and early rows, keys unknown
    to the customer and product sources, and distinct landings."""
    stg = stg_orders(spark, source_dir)
    known_c = customer_updates(spark, source_dir).select(F.col("customer_nk").alias("_c")).distinct() \
        .withColumn("_c_known", F.lit(True))
    known_p = product_feed(spark, source_dir).select(F.col("product_sku").alias("_p")).distinct() \
        .withColumn("_p_known", F.lit(True))
    flagged = (stg.join(known_c, stg["customer_nk"] == known_c["_c"], "left")
               .join(known_p, stg["product_sku"] == known_p["_p"], "left"))
    base = flagged.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_date") < F.col("batch_date")).alias("late_rows"),
        F.count_if(F.col("order_date") > F.col("batch_date")).alias("future_rows"),
        F.count_if(F.col("customer_nk").isNotNull() & F.col("_c_known").isNull()).alias("unknown_customer_rows"),
        F.count_if(F.col("product_sku").isNotNull() & F.col("_p_known").isNull()).alias("unknown_product_rows"))
    distinct_rows = stg.distinct().groupBy("batch_date").agg(F.count(F.lit(1)).alias("_distinct_rows"))
    lines = stg.select("batch_date", *ORDER_LINE_KEYS).distinct().groupBy("batch_date") \
        .agg(F.count(F.lit(1)).alias("distinct_lines"))
    landings = stg.select("batch_date", "loaded_at").distinct().groupBy("batch_date") \
        .agg(F.count(F.lit(1)).alias("landings"))
    out = base.join(distinct_rows, "batch_date").join(lines, "batch_date").join(landings, "batch_date")
    return out.select("batch_date", "rows", (F.col("rows") - F.col("_distinct_rows")).alias("repeat_rows"),
                      "distinct_lines", "late_rows", "future_rows", "unknown_customer_rows",
                      "unknown_product_rows", "landings")


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog++), with exact row counts.

    A relative standard deviation of 1% keeps estimates well inside 5% of the
    exact count while each task keeps only a fixed-size sketch per month.
    """
    stg = stg_orders(spark, source_dir).where(F.col("order_date").isNotNull() & F.col("customer_nk").isNotNull())
    return stg.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("customer_nk", rsd).alias("customers"), F.count(F.lit(1)).alias("rows"))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order rows land: one row per lateness in days (batch date minus order date, for
    rows dated before their batch) with the staged rows, the distinct lines and the rows whose
    line had an earlier version loaded (corrections).  Read with the watermark rule in mind:
    any row arriving after a later-dated batch has moved the watermark is dropped."""
    stg = stg_orders(spark, source_dir).where(F.col("order_date") < F.col("batch_date"))
    first = stg_orders(spark, source_dir).groupBy(*ORDER_LINE_KEYS).agg(F.min("loaded_at").alias("_first"))
    late = stg.join(first, ORDER_LINE_KEYS).select(
        F.datediff("batch_date", "order_date").alias("days_late"), *ORDER_LINE_KEYS,
        (F.col("loaded_at") > F.col("_first")).alias("_correction"))
    per_line = late.groupBy("days_late", *ORDER_LINE_KEYS).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_correction").alias("_corr"))
    return per_line.groupBy("days_late").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("lines"),
        F.sum("_corr").cast("bigint").alias("correction_rows"))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_DATE_KEY = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"
_PARTS = ("CAST(day({d}) AS SMALLINT) AS day, CAST(month({d}) AS SMALLINT) AS month, "
          "CAST(year({d}) AS SMALLINT) AS year, CAST(weekofyear({d}) AS SMALLINT) AS week_of_year")

STAGE_ORDER_BATCH_SQL = """
WITH b AS (SELECT * FROM stg_orders WHERE batch_date = DATE '2025-11-28'),
ids AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS k FROM (SELECT DISTINCT order_id FROM b))
SELECT printf('ORD-20251128-%03d', ids.k) AS order_id, b.order_line_nbr, DATE '2025-11-28' AS order_date,
       b.customer_nk, b.product_sku, b.quantity, b.unit_price, TIMESTAMP '2025-11-28 01:00:00' AS loaded_at,
       CAST(NULL AS VARCHAR) AS row_hash
FROM b JOIN ids USING (order_id)"""

STAGING_RELOAD_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count FROM stg_orders WHERE batch_date = DATE '2025-12-22'"""

CONFORM_ORDER_STAGING_SQL = """
SELECT order_id, order_line_nbr, order_date, customer_nk, product_sku, quantity, unit_price, loaded_at,
       CAST(NULL AS VARCHAR) AS row_hash FROM stg_orders"""

STAGING_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM stg_orders" for c in REQUIRED_ORDER_COLUMNS)

DUPLICATE_LINE_KEYS_SQL = """
SELECT order_id, order_line_nbr, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT order_id, order_line_nbr, order_date, customer_nk, product_sku, quantity, unit_price, loaded_at,
             batch_date, count(*) AS n FROM stg_orders GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) > 1"""

STAGING_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_line_nbr FROM stg_orders)) AS BIGINT)
         AS distinct_lines,
       CAST(count(*) FILTER (WHERE order_date < batch_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE order_date > batch_date) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE customer_nk IS NULL OR product_sku IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS nonpositive_quantity_rows
FROM stg_orders"""

BATCH_AMOUNT_SUMMARY_SQL = """
SELECT batch_date,
       CAST(coalesce(sum(CAST(quantity * unit_price AS DECIMAL(22,2)))
            FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL), 0) AS DECIMAL(22,2)) AS total,
       CAST(count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS BIGINT) AS row_count,
       coalesce(CAST(sum(CAST(quantity * unit_price AS DECIMAL(22,2)))
            FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL) AS DOUBLE)
            / nullif(count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL), 0), 0.0) AS mean
FROM stg_orders GROUP BY batch_date"""

CALENDAR_WINDOW_SQL = f"""
SELECT {_DATE_KEY.format(d='d')} AS date_id, d AS full_date, {_PARTS.format(d='d')}
FROM (SELECT CAST(unnest(generate_series(m - INTERVAL 90 DAY, m, INTERVAL 1 DAY)) AS DATE) AS d
      FROM (SELECT CAST(max(batch_date) AS TIMESTAMP) AS m FROM stg_orders))"""

CALENDAR_BACKFILL_SQL = f"""
WITH w AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-10-02', TIMESTAMP '2024-12-31', INTERVAL 1 DAY))
                       AS DATE) AS d),
a AS (SELECT d FROM w UNION SELECT DISTINCT order_date FROM stg_orders WHERE order_date IS NOT NULL)
SELECT {_DATE_KEY.format(d='d')} AS date_id, d AS full_date, {_PARTS.format(d='d')} FROM a"""

DATE_SERIES_SQL = """
SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM stg_orders) WHERE lo <= hi"""

ORDER_DATE_KEYS_SQL = f"""
SELECT DISTINCT order_date, {_DATE_KEY.format(d='order_date')} AS date_id FROM stg_orders
WHERE order_date IS NOT NULL"""

ORDER_DATE_PARTS_SQL = f"""
SELECT DISTINCT order_date, {_PARTS.format(d='order_date')} FROM stg_orders WHERE order_date IS NOT NULL"""

PARSE_ORDER_ID_DATES_SQL = """
SELECT DISTINCT order_id, strptime(substr(order_id, 5, 8), '%Y%m%d')::DATE AS id_date FROM stg_orders"""

STAGING_ROW_HASH_SQL = """
SELECT order_id, order_line_nbr, loaded_at,
       md5(order_id || '|' || CAST(order_line_nbr AS VARCHAR) || '|' || strftime(order_date, '%Y-%m-%d') || '|'
           || customer_nk || '|' || product_sku || '|' || CAST(quantity AS VARCHAR) || '|'
           || CAST(unit_price AS VARCHAR)) AS row_hash
FROM stg_orders"""

BATCH_MAX_DATE_KEY_SQL = f"""
SELECT batch_date, CAST(coalesce(max({_DATE_KEY.format(d='order_date')}), 0) AS INTEGER) AS max_date_id
FROM stg_orders GROUP BY batch_date"""

LINES_AFTER_WATERMARK_SQL = f"""
SELECT s.* FROM stg_orders s
WHERE s.order_date IS NOT NULL AND {_DATE_KEY.format(d='s.order_date')} >=
      (SELECT last_date_id FROM etl_watermarks WHERE pipeline_name = '{FILTER_PIPELINE}')"""

WATERMARK_INIT_SQL = f"""
SELECT pipeline_name, last_date_id, updated_at FROM etl_watermarks
UNION ALL
SELECT '{FACT_PIPELINE}', 0, TIMESTAMP '2025-01-01 00:00:00'
WHERE NOT EXISTS (SELECT 1 FROM etl_watermarks WHERE pipeline_name = '{FACT_PIPELINE}')"""

WATERMARK_ADVANCE_SQL = f"""
SELECT pipeline_name,
       CASE WHEN pipeline_name = '{FACT_PIPELINE}' THEN CAST(greatest(last_date_id, coalesce(
         (SELECT max({_DATE_KEY.format(d='order_date')}) FROM stg_orders WHERE batch_date = DATE '2025-06-30'),
         last_date_id)) AS INTEGER) ELSE last_date_id END AS last_date_id,
       CASE WHEN pipeline_name = '{FACT_PIPELINE}' THEN TIMESTAMP '2025-06-30 12:00:00' ELSE updated_at END
         AS updated_at
FROM etl_watermarks"""

_LATEST = """
(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY
   loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST, product_sku DESC NULLS LAST,
   quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn FROM stg_orders) WHERE rn = 1)"""

DEDUP_LATEST_LINES_SQL = f"SELECT * FROM {_LATEST}"

LINE_AMOUNTS_SQL = f"""
SELECT order_id, order_line_nbr, quantity, unit_price, CAST(quantity * unit_price AS DECIMAL(12,2)) AS line_amount
FROM {_LATEST}"""

CORRECTION_REPORT_SQL = """
WITH v AS (SELECT order_id, order_line_nbr, count(*) AS versions
           FROM (SELECT DISTINCT order_id, order_line_nbr, order_date, customer_nk, product_sku, quantity, unit_price
                 FROM stg_orders) GROUP BY 1, 2 HAVING count(*) >= 2),
r AS (SELECT s.*, row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY loaded_at ASC,
        order_date DESC NULLS LAST, customer_nk DESC NULLS LAST, product_sku DESC NULLS LAST,
        quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS f,
      row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY loaded_at DESC,
        order_date DESC NULLS LAST, customer_nk DESC NULLS LAST, product_sku DESC NULLS LAST,
        quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS l,
      min(batch_date) OVER (PARTITION BY order_id, order_line_nbr) AS first_batch,
      max(batch_date) OVER (PARTITION BY order_id, order_line_nbr) AS last_batch
      FROM stg_orders s)
SELECT v.order_id, v.order_line_nbr, CAST(v.versions AS BIGINT) AS versions, a.quantity AS first_quantity,
       b.quantity AS latest_quantity, a.unit_price AS first_unit_price, b.unit_price AS latest_unit_price,
       a.first_batch, a.last_batch
FROM v JOIN r a ON a.order_id = v.order_id AND a.order_line_nbr = v.order_line_nbr AND a.f = 1
       JOIN r b ON b.order_id = v.order_id AND b.order_line_nbr = v.order_line_nbr AND b.l = 1"""

BATCH_LANDING_PROFILE_SQL = """
WITH c AS (SELECT DISTINCT customer_nk FROM customer_updates), p AS (SELECT DISTINCT product_sku FROM product_feed),
d AS (SELECT batch_date, count(*) AS n FROM (SELECT DISTINCT * FROM stg_orders) GROUP BY 1),
l AS (SELECT batch_date, count(*) AS n FROM (SELECT DISTINCT batch_date, order_id, order_line_nbr FROM stg_orders)
      GROUP BY 1)
SELECT s.batch_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - any_value(d.n) AS BIGINT) AS repeat_rows,
       CAST(any_value(l.n) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE s.order_date < s.batch_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE s.order_date > s.batch_date) AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE s.customer_nk IS NOT NULL AND s.customer_nk NOT IN (SELECT customer_nk FROM c
            WHERE customer_nk IS NOT NULL)) AS BIGINT) AS unknown_customer_rows,
       CAST(count(*) FILTER (WHERE s.product_sku IS NOT NULL AND s.product_sku NOT IN (SELECT product_sku FROM p
            WHERE product_sku IS NOT NULL)) AS BIGINT) AS unknown_product_rows,
       CAST(count(DISTINCT s.loaded_at) AS BIGINT) AS landings
FROM stg_orders s JOIN d USING (batch_date) JOIN l USING (batch_date) GROUP BY s.batch_date"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH f AS (SELECT order_id, order_line_nbr, min(loaded_at) AS first_loaded FROM stg_orders GROUP BY 1, 2)
SELECT CAST(s.batch_date - s.order_date AS INTEGER) AS days_late, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (s.order_id, s.order_line_nbr)) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE s.loaded_at > f.first_loaded) AS BIGINT) AS correction_rows
FROM stg_orders s JOIN f USING (order_id, order_line_nbr)
WHERE s.order_date < s.batch_date GROUP BY 1"""
