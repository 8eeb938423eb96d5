"""Jobs that follow or repair the loaded facts: a feed of their changes, and lines whose keys were written differently."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.dedup import ORDER_LINE_KEYS, dedup_order_lines
from starload.plans.fact_jobs import _replay_ctes, write_changed_facts
from starload.plans.fact_load import FACT_COLUMNS, fact_changes
from starload.plans.retail import resolve_latest
from starload.plans.store import WarehouseStore
from starload.plans.warehouse import replay_from_source, update_customers
from starload.sources.landed import customer_updates, stg_orders


# ---------------------------------------------------------------- change feed

def record_changes(store: WarehouseStore, lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Adds the changes that the runs of ``lines`` made to the feed, which is kept by run date; returns the feed.

    ``lines`` are the classified lines of one or more runs, ``stored`` the facts from before them.  A run that is recorded
    again replaces its own changes.
    """
    changes = fact_changes(lines, stored).repartitionByRange("run_date", "order_id")
    return store.publish_partitions("fact_changes", changes, ["run_date"])


def changes_after(store: WarehouseStore, run_date: dt.date) -> DataFrame:
    """The changes made by runs after ``run_date``; those of earlier runs are not read."""
    later = [part for part in store.partitions("fact_changes") if part > f"run_date={run_date}"]
    return store.read("fact_changes", later)


def fact_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each daily load inserted or corrected, with values before and after, so that copies of the facts can follow."""
    run = replay_from_source(spark, source_dir)
    feed = record_changes(run.store, run.lines)
    run.store.commit()
    return feed


# ---------------------------------------------------------------- keys written differently

def _plain(key: Column) -> Column:
    """A key without case (A-Z) and outer white space."""
    return F.btrim(F.translate(key, ascii_uppercase, ascii_lowercase), F.lit(" \t\r\n"))


def match_unknown_keys(staged: DataFrame, known: DataFrame) -> DataFrame:
    """For each staged key that isn't known as it stands: how many known keys it could be, and which one if there is just one.

    Both tables have one column.  Columns: ``staged_key``, ``matches``, ``known_key``.
    """
    known = known.toDF("known_key").distinct()
    unknown = staged.toDF("staged_key").where(F.col("staged_key").isNotNull()).distinct().join(
        known, F.col("staged_key") == F.col("known_key"), "left_anti")
    plain = known.groupBy(_plain(F.col("known_key")).alias("_plain")).agg(F.count("*").alias("n"), F.min("known_key").alias("known_key"))
    return unknown.join(plain, _plain(F.col("staged_key")) == F.col("_plain"), "left").select(
        "staged_key", F.coalesce("n", F.lit(0)).alias("matches"), F.when(F.col("n") == 1, F.col("known_key")).alias("known_key"))


def repair_order_keys(store: WarehouseStore, staged: DataFrame) -> DataFrame:
    """Loads the lines whose customer or product key differs from a known one only in case or outer white space.

    The latest version of each line counts, whatever its date; the watermark stays.  Keys that could be several known ones,
    or none, are left alone and listed in the table ``unmatched_keys``.  Returns the repaired lines with their facts and
    both forms of their keys.  A second repair changes no fact.
    """
    customers, products = store.read("dim_customer"), store.read("dim_product")
    lines, matched, unmatched = dedup_order_lines(staged), F.lit(False), []
    for column, known in (("customer_nk", customers), ("product_sku", products)):
        found = store.replace(f"{column}_matches", match_unknown_keys(staged.select(column), known.select(column)))
        unmatched.append(found.where(F.col("matches") != 1).select(F.lit(column).alias("key_column"), "staged_key", "matches"))
        right = found.where(F.col("matches") == 1).select(F.col("staged_key").alias(f"_{column}"), F.col("known_key").alias(f"known_{column}"))
        lines = lines.join(right, F.col(column) == F.col(f"_{column}"), "left").withColumn(f"staged_{column}", F.col(column)).withColumn(
            column, F.coalesce(f"known_{column}", column))
        matched = matched | F.col(f"known_{column}").isNotNull()
    store.replace("unmatched_keys", unmatched[0].unionByName(unmatched[1]))
    names = ["staged_customer_nk", "customer_nk", "staged_product_sku", "product_sku"]
    repaired = store.replace("repaired_lines", resolve_latest(lines.where(matched), customers, products, names))
    facts = write_changed_facts(store, repaired, [c for c in FACT_COLUMNS if c not in ORDER_LINE_KEYS])
    store.commit()
    return facts.join(repaired.select(*ORDER_LINE_KEYS, *names), ORDER_LINE_KEYS).select(*FACT_COLUMNS, *names)


def order_key_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brings in order lines that the daily loads dropped because of the spelling of their customer or product key."""
    store = replay_from_source(spark, source_dir).store
    update_customers(store, customer_updates(spark, source_dir), None)
    return repair_order_keys(store, stg_orders(spark, source_dir))


# ---------------------------------------------------------------- expected results as SQL (DuckDB)

FACT_CHANGE_FEED_SQL = f"""WITH {_replay_ctes()},
h AS (SELECT *, lag(quantity) OVER w AS oq, lag(unit_price) OVER w AS op, row_number() OVER w AS n
      FROM ld WINDOW w AS (PARTITION BY order_id, order_line_nbr ORDER BY batch_date))
SELECT order_id, order_line_nbr, h.batch_date AS run_date, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change, f.date_id,
       f.customer_sk, f.product_sk, oq AS old_quantity, op AS old_unit_price, h.quantity, h.unit_price,
       CAST(h.quantity * h.unit_price - coalesce(oq * op, 0) AS DECIMAL(13,2)) AS amount_delta
FROM h JOIN facts f USING (order_id, order_line_nbr) WHERE n = 1 OR h.quantity <> oq OR h.unit_price <> op"""

_PLAIN_SQL = "trim(translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), E' \\t\\r\\n')"

ORDER_KEY_REPAIR_SQL = f"""WITH {_replay_ctes()},
src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_line_nbr ORDER BY
          loaded_at DESC NULLS LAST, order_date DESC NULLS LAST, customer_nk DESC NULLS LAST,
          product_sku DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn FROM stg_orders)
        WHERE rn = 1),
kc AS (SELECT customer_nk AS k, customer_sk AS sk FROM cv WHERE close_batch IS NULL),
kp AS (SELECT product_sku AS k, product_sk AS sk FROM prod),
oc AS (SELECT {_PLAIN_SQL.format('k')} AS plain, min(k) AS k FROM kc GROUP BY 1 HAVING count(*) = 1),
op AS (SELECT {_PLAIN_SQL.format('k')} AS plain, min(k) AS k FROM kp GROUP BY 1 HAVING count(*) = 1),
r AS (SELECT s.*, coalesce(c.k, oc.k) AS ck, coalesce(p.k, op.k) AS pk
      FROM src s LEFT JOIN kc c ON c.k = s.customer_nk LEFT JOIN kp p ON p.k = s.product_sku
      LEFT JOIN oc ON oc.plain = {_PLAIN_SQL.format('s.customer_nk')} LEFT JOIN op ON op.plain = {_PLAIN_SQL.format('s.product_sku')}
      WHERE s.order_date IS NOT NULL AND s.quantity IS NOT NULL AND s.unit_price IS NOT NULL)
SELECT r.order_id, r.order_line_nbr,
       coalesce(f.date_id, CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER)) AS date_id,
       coalesce(f.customer_sk, kc.sk) AS customer_sk, CAST(coalesce(f.product_sk, kp.sk) AS BIGINT) AS product_sk, r.quantity, r.unit_price,
       CAST(r.quantity * r.unit_price AS DECIMAL(12,2)) AS line_amount, r.customer_nk AS staged_customer_nk, r.ck AS customer_nk,
       r.product_sku AS staged_product_sku, r.pk AS product_sku
FROM r JOIN kc ON kc.k = r.ck JOIN kp ON kp.k = r.pk LEFT JOIN facts f USING (order_id, order_line_nbr)
WHERE r.ck <> r.customer_nk OR r.pk <> r.product_sku"""
