"""Revenue reports over the latest order lines and the loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import ORDER_LINE_KEYS, ORDER_LINE_RECENCY
from starload.plans.retail import current_customer_values, first_listings, latest_lines
from starload.sources.landed import customer_updates, product_feed, stg_orders


def revenue_by_year_country_category_from(stg: DataFrame, updates: DataFrame, feed: DataFrame) -> DataFrame:
    """Revenue and line count by order year, customer country and product category.

    Only the latest version of each order line counts; lines need a date,
    quantity and price, a current customer and a known product (exact text).
    Country and category come from the matched current customer and the
    product; null forms a group of its own.

    Plan: deduplicate (one shuffle on the line key), then pre-aggregate by
    (year, customer, product) so a customer holding a large share of the lines
    becomes a handful of rows before the dimension joins, then join on the
    natural keys (no surrogate keys are needed) and roll up.
    """
    # Only the key and recency columns go into deduplication, so the scan reads nothing else.
    lines = latest_lines(stg.select(*ORDER_LINE_KEYS, *ORDER_LINE_RECENCY)).where(
        F.col("order_date").isNotNull() & F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    pre = lines.groupBy(F.year("order_date").alias("order_year"), "customer_nk", "product_sku").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
    customers = current_customer_values(updates).select("customer_nk", "country")
    products = first_listings(feed).select("product_sku", "category")
    return (pre.join(customers, "customer_nk").join(products, "product_sku")
            .groupBy("order_year", "country", "category")
            .agg(F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
                 F.sum("_lines").cast("bigint").alias("line_count"))
            .select(F.col("order_year").cast("int"), "country", "category", "revenue", "line_count"))


def revenue_by_year_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report over the landed tables in ``source_dir``."""
    return revenue_by_year_country_category_from(
        stg_orders(spark, source_dir), customer_updates(spark, source_dir), product_feed(spark, source_dir))


# Shared SQL pieces for checking the reports in DuckDB: the current customer
# after all batches, the product dimension and the latest order lines.
CURRENT_CUSTOMERS_SQL = """
accepted AS (
  SELECT batch_date, customer_nk, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
         any_value(email) AS email, any_value(country) AS country
  FROM (SELECT DISTINCT batch_date, customer_nk, first_name, last_name, email, country FROM customer_updates)
  GROUP BY batch_date, customer_nk HAVING count(*) = 1
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_nk ORDER BY batch_date DESC) AS rn
                 FROM accepted) WHERE rn = 1
)"""

PRODUCTS_SQL = """
prod AS (
  SELECT product_sku, product_name, category, unit_price,
         row_number() OVER (ORDER BY product_sku) AS product_sk
  FROM (SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY listed_at ASC,
                   product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
        FROM product_feed) WHERE rn = 1
)"""

LATEST_LINES_SQL = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY
                   loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST,
                   product_sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
                 FROM stg_orders) WHERE rn = 1
)"""

# Expected flagship result, written directly in SQL.
REVENUE_BY_YEAR_COUNTRY_CATEGORY_SQL = f"""
WITH {CURRENT_CUSTOMERS_SQL}, {PRODUCTS_SQL}, {LATEST_LINES_SQL}
SELECT CAST(year(l.order_date) AS INTEGER) AS order_year, c.country, p.category,
       CAST(sum(CAST(l.quantity * l.unit_price AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS line_count
FROM latest l JOIN cur c ON c.customer_nk = l.customer_nk JOIN prod p ON p.product_sku = l.product_sku
WHERE l.order_date IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
GROUP BY 1, 2, 3
"""
