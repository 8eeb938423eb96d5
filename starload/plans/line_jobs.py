"""Jobs over the latest order lines joined to the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.joins import asof_lookup
from starload.plans.dimension_jobs import CUSTOMER_HISTORY_BUILD_SQL
from starload.plans.reports import CURRENT_CUSTOMERS_SQL, LATEST_LINES_SQL, PRODUCTS_SQL
from starload.plans.retail import customer_history, latest_lines, product_dimension, resolve_latest
from starload.sources.landed import customer_updates, product_feed, stg_orders

# Quantiles of the line-amount report and the accuracy of their sketch: rank
# error at most n / accuracy, well inside the 1% the report allows.
QUANTILES = [0.5, 0.95]
QUANTILE_ACCURACY = 10000


def _dims(spark, source_dir):
    return customer_history(customer_updates(spark, source_dir)), product_dimension(product_feed(spark, source_dir))


def resolve_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest order lines with surrogate keys of the current customer and the product."""
    customers, products = _dims(spark, source_dir)
    return resolve_latest(latest_lines(stg_orders(spark, source_dir)), customers, products)


def orphan_staged_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest lines whose non-null customer or product key matches no dimension row."""
    customers, products = _dims(spark, source_dir)
    known_c = customers.select(F.col("customer_nk").alias("_c")).distinct().withColumn("_c_ok", F.lit(True))
    known_p = products.select(F.col("product_sku").alias("_p"), F.lit(True).alias("_p_ok"))
    lines = latest_lines(stg_orders(spark, source_dir))
    flagged = (lines.join(known_c, lines["customer_nk"] == known_c["_c"], "left")
               .join(known_p, lines["product_sku"] == known_p["_p"], "left"))
    bad_c = F.col("customer_nk").isNotNull() & F.col("_c_ok").isNull()
    bad_p = F.col("product_sku").isNotNull() & F.col("_p_ok").isNull()
    missing = (F.when(bad_c & bad_p, F.lit("both")).when(bad_c, F.lit("customer"))
               .when(bad_p, F.lit("product")))
    return flagged.where(bad_c | bad_p).select("order_id", "order_line_nbr", "customer_nk", "product_sku",
                                               missing.alias("missing"))


def customer_as_of_order_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each latest line, the customer version valid at 00:00 of its order date."""
    customers = customer_history(customer_updates(spark, source_dir))
    lines = latest_lines(stg_orders(spark, source_dir)).select("order_id", "order_line_nbr", "customer_nk",
                                                               "order_date")
    t = F.col("order_date").cast("timestamp_ntz")
    return asof_lookup(lines, customers, "customer_nk", "customer_nk", t).select(
        "order_id", "order_line_nbr", "customer_nk", "order_date", "customer_sk")


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line amount per product category.

    ``percentile_approx`` keeps a bounded sketch per category in each task, so
    a category holding most of the lines costs no more memory than a small one.
    """
    customers, products = _dims(spark, source_dir)
    facts = resolve_latest(latest_lines(stg_orders(spark, source_dir)), customers, products)
    q = F.percentile_approx("line_amount", QUANTILES, QUANTILE_ACCURACY)
    return (facts.join(products.select("product_sk", "category"), "product_sk")
            .groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p95")))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

_DATE_KEY = "CAST(year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date) AS INTEGER)"

RESOLVE_ORDER_KEYS_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}, {PRODUCTS_SQL}, {LATEST_LINES_SQL},
cs AS (SELECT customer_nk, CAST(customer_sk AS BIGINT) AS customer_sk FROM ({{history}}) WHERE is_current)
SELECT l.order_id, l.order_line_nbr, {_DATE_KEY} AS date_id, cs.customer_sk, CAST(p.product_sk AS BIGINT) AS product_sk,
       l.quantity, l.unit_price, CAST(l.quantity * l.unit_price AS DECIMAL(12,2)) AS line_amount
FROM latest l JOIN cs ON cs.customer_nk = l.customer_nk JOIN prod p ON p.product_sku = l.product_sku
WHERE l.order_date IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL"""

ORPHAN_STAGED_KEYS_SQL = f"""
WITH {PRODUCTS_SQL}, {LATEST_LINES_SQL},
kc AS (SELECT DISTINCT customer_nk FROM ({{history}})),
f AS (SELECT l.order_id, l.order_line_nbr, l.customer_nk, l.product_sku,
             l.customer_nk IS NOT NULL AND l.customer_nk NOT IN (SELECT customer_nk FROM kc) AS bc,
             l.product_sku IS NOT NULL AND l.product_sku NOT IN (SELECT product_sku FROM prod) AS bp
      FROM latest l)
SELECT order_id, order_line_nbr, customer_nk, product_sku,
       CASE WHEN bc AND bp THEN 'both' WHEN bc THEN 'customer' ELSE 'product' END AS missing
FROM f WHERE bc OR bp"""

CUSTOMER_AS_OF_ORDER_DATE_SQL = f"""
WITH {LATEST_LINES_SQL}, h AS ({{history}})
SELECT l.order_id, l.order_line_nbr, l.customer_nk, l.order_date, h.customer_sk
FROM latest l LEFT JOIN h ON h.customer_nk = l.customer_nk
  AND h.effective_start <= CAST(l.order_date AS TIMESTAMP) AND CAST(l.order_date AS TIMESTAMP) < h.effective_end"""


def _with_history(sql: str) -> str:
    return sql.replace("{history}", CUSTOMER_HISTORY_BUILD_SQL)


RESOLVE_ORDER_KEYS_SQL = _with_history(RESOLVE_ORDER_KEYS_SQL)
ORPHAN_STAGED_KEYS_SQL = _with_history(ORPHAN_STAGED_KEYS_SQL)
CUSTOMER_AS_OF_ORDER_DATE_SQL = _with_history(CUSTOMER_AS_OF_ORDER_DATE_SQL)
