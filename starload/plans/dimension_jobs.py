"""Jobs that build and inspect the product and customer dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.joins import changed_rows, new_keys, pair_lookup
from starload.operators.ordering import key_history
from starload.operators.quality import check_intervals, check_unique, require_empty
from starload.operators.scd2 import (CUSTOMER_TRACKED, DIM_CUSTOMER_COLUMNS, DIM_CUSTOMER_SCHEMA, classify_staged,
                                     scd2_apply, scd2_seed, stage_batches)
from starload.plans.retail import current_versions, customer_history, product_dimension
from starload.plans.store import WarehouseStore
from starload.session import scratch_path
from starload.sources.landed import customer_updates, product_feed

# Batch date of the initial customer snapshot.
INITIAL_SNAPSHOT = dt.date(2024, 12, 31)
# Listings up to this time make the first load of the product dimension.
FIRST_PRODUCT_LOAD = dt.datetime(2024, 12, 31, 23, 0, 0)
# Customer shown by the key-history check and used by the seed-fact lookup.
SAMPLE_CUSTOMER = "CUST-000000000007"
# Product used by the seed-fact lookup.
SAMPLE_PRODUCT = "SKU-0000000001"


def _store(spark: SparkSession) -> WarehouseStore:
    return WarehouseStore(spark, scratch_path(spark, "warehouse"), fresh=True)


def latest_batch(df: DataFrame, col: str = "batch_date") -> dt.date:
    """Greatest batch date of a staged table (the default run date of one-batch jobs)."""
    return df.agg(F.max(col)).collect()[0][0]


# ---------------------------------------------------------------- products

def product_dim_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the insert-once product dimension from the whole feed, write it, check SKUs are unique."""
    store = _store(spark)
    dim = store.replace("dim_product", product_dimension(product_feed(spark, source_dir)))
    require_empty(check_unique(dim, ["product_sku"]), "dim_product repeats a product_sku")
    return dim


def product_dim_incremental(spark: SparkSession, source_dir: str, first_load: dt.datetime = FIRST_PRODUCT_LOAD) -> DataFrame:
    """The product dimension after a first load and one of all later listings.

    Stored products keep their row and key; new ones are numbered after the greatest stored key.
    """
    store, feed = _store(spark), product_feed(spark, source_dir)
    stored = store.replace("dim_product", product_dimension(feed.where(F.col("listed_at") <= F.lit(first_load))))
    dim = store.replace("dim_product", product_dimension(feed.where(F.col("listed_at") > F.lit(first_load)), stored))
    require_empty(check_unique(dim, ["product_sku"]), "dim_product repeats a product_sku")
    return dim


def product_feed_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings that differ from the stored product of their SKU (which therefore ignored them)."""
    feed = product_feed(spark, source_dir)
    dim = product_dimension(feed).select(
        "product_sku", *[F.col(c).alias(f"_dim_{c}") for c in ("product_name", "category", "unit_price")])
    listings = feed.distinct().join(dim, "product_sku")
    flags = [F.when(~F.col(c).eqNullSafe(F.col(f"_dim_{c}")), F.lit(c))
             for c in ("product_name", "category", "unit_price")]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (listings.withColumn("changed", changed).where(F.size("changed") > 0)
            .select("product_sku", "listed_at", "product_name", "category", "unit_price", "changed"))


# ---------------------------------------------------------------- customers

def customer_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 customer dimension from every batch in order; writes it and the quarantine list,
    and checks one current version per key with non-overlapping intervals."""
    updates = customer_updates(spark, source_dir)
    store = _store(spark)
    conflicts = stage_batches(updates, "customer_nk", CUSTOMER_TRACKED).where(F.col("_conflict")) \
        .select("batch_date", "customer_nk")
    store.replace("customer_update_conflicts", conflicts)
    dim = store.replace("dim_customer", customer_history(updates))
    require_empty(check_intervals(dim, "customer_nk"), "dim_customer breaks type-2 rules")
    return dim


def customer_dim_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the customer dimension from the initial snapshot batch."""
    snapshot = customer_updates(spark, source_dir).where(F.col("batch_date") == F.lit(INITIAL_SNAPSHOT))
    as_of = snapshot.agg(F.max("staged_at")).collect()[0][0]
    empty = spark.createDataFrame([], DIM_CUSTOMER_SCHEMA)
    return scd2_seed(empty, snapshot, as_of)


def _before_and_batch(spark: SparkSession, source_dir: str, batch_date: dt.date | None):
    updates = customer_updates(spark, source_dir)
    d = batch_date or latest_batch(updates)
    before = customer_history(updates.where(F.col("batch_date") < F.lit(d)))
    batch = updates.where(F.col("batch_date") == F.lit(d))
    return before, batch


def scd2_apply_batch(spark: SparkSession, source_dir: str, batch_date: dt.date | None = None) -> DataFrame:
    """Apply one customer batch (default: the latest) to the history of the batches before it,
    rewrite the dimension, and return only the versions it closed and opened."""
    before, batch = _before_and_batch(spark, source_dir, batch_date)
    store = _store(spark)
    before = store.replace("dim_customer", before)
    as_of = batch.agg(F.max("staged_at")).collect()[0][0]
    change = scd2_apply(before, batch.drop("staged_at", "batch_date"), as_of)
    # Keep the change set before the dimension it was computed from is rewritten.
    changes = store.replace("dim_customer_changes",
                            change.closed.unionByName(change.opened).select(*DIM_CUSTOMER_COLUMNS))
    store.replace("dim_customer", change.dimension)
    return changes


def _distinct_staged(batch: DataFrame) -> DataFrame:
    return batch.select("customer_nk", *CUSTOMER_TRACKED).distinct()


def changed_customers(spark: SparkSession, source_dir: str, batch_date: dt.date | None = None) -> DataFrame:
    """Distinct staged rows of a batch (default: the latest) whose current version differs."""
    before, batch = _before_and_batch(spark, source_dir, batch_date)
    return changed_rows(current_versions(before), _distinct_staged(batch), ["customer_nk"], CUSTOMER_TRACKED)


def new_customer_keys(spark: SparkSession, source_dir: str, batch_date: dt.date | None = None) -> DataFrame:
    """Distinct staged rows of a batch (default: the latest) whose key has no current version."""
    before, batch = _before_and_batch(spark, source_dir, batch_date)
    return new_keys(_distinct_staged(batch), current_versions(before), ["customer_nk"])


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current snapshot of the customer dimension after every batch."""
    return current_versions(customer_history(customer_updates(spark, source_dir)))


def customer_key_history(spark: SparkSession, source_dir: str, key: str = SAMPLE_CUSTOMER) -> DataFrame:
    """All versions of one customer, oldest first, numbered from 1."""
    dim = customer_history(customer_updates(spark, source_dir))
    return key_history(dim, "customer_nk", key, ["effective_start", "customer_sk"])


def country_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves between countries: consecutive versions of a customer whose country differs."""
    dim = customer_history(customer_updates(spark, source_dir))
    w = Window.partitionBy("customer_nk").orderBy("effective_start", "customer_sk")
    pairs = dim.select("customer_nk", F.lag("country").over(w).alias("from_country"),
                       F.col("country").alias("to_country"), F.row_number().over(w).alias("_k"))
    moves = pairs.where((F.col("_k") > 1) & ~F.col("from_country").eqNullSafe(F.col("to_country")))
    return moves.groupBy("from_country", "to_country").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("customer_nk").alias("customers"))


def customer_changes_by_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer batch: rows staged and what the history apply did with its keys."""
    updates = customer_updates(spark, source_dir)
    acts = classify_staged(updates, "customer_nk", CUSTOMER_TRACKED).groupBy("batch_date").agg(
        F.count_if(F.col("_action") == "skipped").alias("skipped_keys"),
        F.count_if(F.col("_action") == "unchanged").alias("unchanged_keys"),
        F.count_if(F.col("_action") == "changed").alias("closed"),
        F.count_if(F.col("_action") == "changed").alias("opened_changed"),
        F.count_if(F.col("_action") == "new").alias("opened_new"))
    rows = updates.groupBy("batch_date").agg(F.count(F.lit(1)).alias("staged_rows"))
    return rows.join(acts, "batch_date", "left").select(
        "batch_date", "staged_rows",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("skipped_keys", "unchanged_keys", "closed", "opened_changed", "opened_new")])


def seed_fact_lookup(spark: SparkSession, source_dir: str, customer_nk: str = SAMPLE_CUSTOMER,
                     product_sku: str = SAMPLE_PRODUCT) -> DataFrame:
    """Surrogate keys of a seed fact: the current version of one customer paired with one product."""
    customers = current_versions(customer_history(customer_updates(spark, source_dir)))
    products = product_dimension(product_feed(spark, source_dir))
    pairs = pair_lookup(customers.select("customer_nk", "customer_sk"), F.col("customer_nk") == customer_nk,
                        products.select("product_sku", "product_sk"), F.col("product_sku") == product_sku)
    return pairs.select("customer_sk", "product_sk")


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

def customer_history_sql(batch_filter: str = "TRUE", with_batches: bool = False) -> str:
    """SQL for the customer history over the batches passing ``batch_filter``
    (with the opening and closing batch of each version when ``with_batches``)."""
    extra = (",\n       batch_date AS open_batch, lead(batch_date) OVER v AS close_batch" if with_batches else "")
    return f"""
WITH cu AS (SELECT * FROM customer_updates WHERE {batch_filter}),
acc AS (
  SELECT batch_date, customer_nk, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
         any_value(email) AS email, any_value(country) AS country
  FROM (SELECT DISTINCT batch_date, customer_nk, first_name, last_name, email, country FROM cu)
  GROUP BY batch_date, customer_nk HAVING count(*) = 1),
bt AS (SELECT batch_date, max(staged_at) AS as_of FROM cu GROUP BY batch_date),
marked AS (
  SELECT a.*, row_number() OVER w AS k, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl,
         lag(email) OVER w AS pe, lag(country) OVER w AS pc
  FROM acc a WINDOW w AS (PARTITION BY customer_nk ORDER BY batch_date)),
opened AS (
  SELECT m.*, s.as_of FROM marked m JOIN bt s USING (batch_date)
  WHERE k = 1 OR first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl
        OR email IS DISTINCT FROM pe OR country IS DISTINCT FROM pc)
SELECT CAST(row_number() OVER (ORDER BY batch_date, customer_nk) AS BIGINT) AS customer_sk, customer_nk,
       first_name, last_name, email, country, as_of AS effective_start,
       coalesce(lead(as_of) OVER v, TIMESTAMP '9999-12-31 00:00:00') AS effective_end,
       lead(as_of) OVER v IS NULL AS is_current{extra}
FROM opened WINDOW v AS (PARTITION BY customer_nk ORDER BY batch_date)"""


CUSTOMER_HISTORY_BUILD_SQL = customer_history_sql()

CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_HISTORY_BUILD_SQL}) WHERE is_current"

CUSTOMER_KEY_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY effective_start, customer_sk) AS INTEGER) AS seq, *
FROM ({CUSTOMER_HISTORY_BUILD_SQL}) WHERE customer_nk = '{SAMPLE_CUSTOMER}'"""

PRODUCT_DIM_LOAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_sku) AS BIGINT) AS product_sk, product_sku, product_name,
       category, unit_price
FROM (SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY listed_at ASC,
                 product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
      FROM product_feed) WHERE rn = 1"""

PRODUCT_FEED_DRIFT_SQL = f"""
WITH dim AS ({PRODUCT_DIM_LOAD_SQL}),
f AS (SELECT DISTINCT * FROM product_feed),
d AS (
  SELECT f.product_sku, f.listed_at, f.product_name, f.category, f.unit_price,
         list_filter([CASE WHEN f.product_name IS DISTINCT FROM dim.product_name THEN 'product_name' END,
                      CASE WHEN f.category IS DISTINCT FROM dim.category THEN 'category' END,
                      CASE WHEN f.unit_price IS DISTINCT FROM dim.unit_price THEN 'unit_price' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM f JOIN dim USING (product_sku))
SELECT * FROM d WHERE len(changed) > 0"""

CUSTOMER_DIM_SEED_SQL = """
WITH snap AS (SELECT * FROM customer_updates WHERE batch_date = DATE '2024-12-31'),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_nk ORDER BY staged_at DESC NULLS LAST,
          first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
          country DESC NULLS LAST) AS rn FROM snap) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY customer_nk) AS BIGINT) AS customer_sk, customer_nk, first_name,
       last_name, email, country, (SELECT max(staged_at) FROM snap) AS effective_start,
       TIMESTAMP '9999-12-31 00:00:00' AS effective_end, TRUE AS is_current
FROM one"""

COUNTRY_MOVES_SQL = f"""
WITH v AS ({CUSTOMER_HISTORY_BUILD_SQL}),
p AS (SELECT customer_nk, lag(country) OVER w AS from_country, country AS to_country,
             row_number() OVER w AS k
      FROM v WINDOW w AS (PARTITION BY customer_nk ORDER BY effective_start, customer_sk))
SELECT from_country, to_country, CAST(count(*) AS BIGINT) AS moves,
       CAST(count(DISTINCT customer_nk) AS BIGINT) AS customers
FROM p WHERE k > 1 AND from_country IS DISTINCT FROM to_country GROUP BY 1, 2"""

SEED_FACT_LOOKUP_SQL = f"""
WITH c AS ({CURRENT_CUSTOMERS_SQL}), p AS ({PRODUCT_DIM_LOAD_SQL})
SELECT c.customer_sk, p.product_sk FROM c, p
WHERE c.customer_nk = '{SAMPLE_CUSTOMER}' AND p.product_sku = '{SAMPLE_PRODUCT}'"""

_LAST_CUSTOMER_BATCH = "(SELECT max(batch_date) FROM customer_updates)"

CHANGED_CUSTOMERS_SQL = f"""
WITH cur AS (SELECT * FROM ({customer_history_sql(f"batch_date < {_LAST_CUSTOMER_BATCH}")}) WHERE is_current),
s AS (SELECT DISTINCT customer_nk, first_name, last_name, email, country FROM customer_updates
      WHERE batch_date = {_LAST_CUSTOMER_BATCH})
SELECT s.* FROM s WHERE EXISTS (SELECT 1 FROM cur c WHERE c.customer_nk = s.customer_nk AND (
  c.first_name IS DISTINCT FROM s.first_name OR c.last_name IS DISTINCT FROM s.last_name
  OR c.email IS DISTINCT FROM s.email OR c.country IS DISTINCT FROM s.country))"""

NEW_CUSTOMER_KEYS_SQL = f"""
WITH cur AS (SELECT * FROM ({customer_history_sql(f"batch_date < {_LAST_CUSTOMER_BATCH}")}) WHERE is_current),
s AS (SELECT DISTINCT customer_nk, first_name, last_name, email, country FROM customer_updates
      WHERE batch_date = {_LAST_CUSTOMER_BATCH})
SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.customer_nk = s.customer_nk)"""

# Applying the latest batch to the history before it yields the same versions as the
# history over all batches, so the changed rows are those that differ between the two.
SCD2_APPLY_BATCH_SQL = f"""
WITH before AS ({customer_history_sql(f"batch_date < {_LAST_CUSTOMER_BATCH}")}),
after AS ({CUSTOMER_HISTORY_BUILD_SQL})
SELECT * FROM after EXCEPT SELECT * FROM before"""

CUSTOMER_CHANGES_BY_BATCH_SQL = """
WITH s AS (SELECT DISTINCT batch_date, customer_nk, first_name, last_name, email, country FROM customer_updates),
g AS (SELECT batch_date, customer_nk, count(*) AS variants, any_value(first_name) AS first_name,
             any_value(last_name) AS last_name, any_value(email) AS email, any_value(country) AS country
      FROM s GROUP BY 1, 2),
acc AS (SELECT * FROM g WHERE variants = 1),
m AS (SELECT a.*, row_number() OVER w AS k, lag(first_name) OVER w AS pf, lag(last_name) OVER w AS pl,
             lag(email) OVER w AS pe, lag(country) OVER w AS pc
      FROM acc a WINDOW w AS (PARTITION BY customer_nk ORDER BY batch_date)),
act AS (SELECT batch_date, CASE WHEN k = 1 THEN 'new'
          WHEN first_name IS DISTINCT FROM pf OR last_name IS DISTINCT FROM pl OR email IS DISTINCT FROM pe
               OR country IS DISTINCT FROM pc THEN 'changed' ELSE 'unchanged' END AS a FROM m
        UNION ALL SELECT batch_date, 'skipped' FROM g WHERE variants > 1),
r AS (SELECT batch_date, count(*) AS staged_rows FROM customer_updates GROUP BY 1)
SELECT r.batch_date, CAST(r.staged_rows AS BIGINT) AS staged_rows,
  CAST(count(*) FILTER (WHERE a = 'skipped') AS BIGINT) AS skipped_keys,
  CAST(count(*) FILTER (WHERE a = 'unchanged') AS BIGINT) AS unchanged_keys,
  CAST(count(*) FILTER (WHERE a = 'changed') AS BIGINT) AS closed,
  CAST(count(*) FILTER (WHERE a = 'changed') AS BIGINT) AS opened_changed,
  CAST(count(*) FILTER (WHERE a = 'new') AS BIGINT) AS opened_new
FROM r LEFT JOIN act USING (batch_date) GROUP BY r.batch_date, r.staged_rows"""


def customer_dimension_rule_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of the built customer history that break type-2 rules: an interval ending
    before it starts, an overlap with the key's previous version, or a key without exactly
    one current version.  An empty result means the dimension is sound."""
    return check_intervals(customer_history(customer_updates(spark, source_dir)), "customer_nk")


CUSTOMER_DIMENSION_RULE_CHECK_SQL = f"""
WITH d AS ({CUSTOMER_HISTORY_BUILD_SQL}),
f AS (SELECT *, lag(effective_end) OVER (PARTITION BY customer_nk ORDER BY effective_start, effective_end) AS pe,
             count(*) FILTER (WHERE is_current) OVER (PARTITION BY customer_nk) AS nc FROM d)
SELECT customer_sk, customer_nk, first_name, last_name, email, country, effective_start, effective_end, is_current
FROM f WHERE effective_end < effective_start OR pe > effective_start OR nc <> 1"""


PRODUCT_DIM_INCREMENTAL_SQL = """
WITH l AS (SELECT *, listed_at > TIMESTAMP '2024-12-31 23:00:00' AS later FROM product_feed),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_sku ORDER BY listed_at ASC, product_name DESC NULLS LAST,
          category DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn FROM l) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY later, product_sku) AS BIGINT) AS product_sk, product_sku, product_name, category, unit_price
FROM one"""
