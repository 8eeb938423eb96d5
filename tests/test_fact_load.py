import datetime as dt
from contextlib import nullcontext
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce
from conftest import rows_of
from starload.operators.calendar import empty_calendar
from starload.operators.quality import QualityCheckError, load_gate
from starload.plans.retail import customer_history
from starload.plans.fact_load import lost_corrections
from starload.plans.store import WarehouseStore
from starload.plans.warehouse import (catch_up, fact_partition, load_batches, publish_fact_rows, read_facts,
                                      replay_from_source, run_daily_load)
from starload.sources.landed import customer_updates, product_feed, stg_orders

T0 = dt.datetime(2026, 3, 1, 8, 0)
T1 = dt.datetime(2026, 3, 11, 8, 0)
D0, RUN = dt.date(2026, 3, 1), dt.date(2026, 3, 12)
CUST = ("customer_nk string, first_name string, last_name string, email string, country string, "
        "staged_at timestamp_ntz, batch_date date")
ORDERS = ("order_id string, order_line_nbr int, order_date date, customer_nk string, product_sku string, "
          "quantity int, unit_price decimal(10,2), loaded_at timestamp_ntz")
FACTS = ("order_id string, order_line_nbr int, date_id int, customer_sk bigint, product_sk bigint, quantity int, "
         "unit_price decimal(10,2), line_amount decimal(12,2)")


def _p(x):
    return Decimal(x)


def _scenario_store(spark, tmp_path, mark=20260310):
    updates = spark.createDataFrame([
        ("C1", "Ana", "Lima", "a@x", "Peru", T0, D0), ("C2", "Bo", "Sato", "b@x", "Japan", T0, D0),
        ("C1", "Ana", "Lima", "a@x", "Chile", T1, dt.date(2026, 3, 11))], CUST)
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    versions = store.replace("customer_versions",
                             customer_history(updates.where(F.col("batch_date") == D0), keep_batches=True))
    store.replace("dim_customer", versions.drop("_open_batch", "_close_batch"))
    store.replace("applied_customer_batches", spark.createDataFrame([(D0,)], "batch_date date"))
    store.replace("dim_product", spark.createDataFrame(
        [(1, "SKU1", "Tea", "Drinks", _p("7.50")), (2, "SKU2", "Soap", "Home", _p("10.00"))],
        "product_sk bigint, product_sku string, product_name string, category string, unit_price decimal(10,2)"))
    store.replace("dim_date", empty_calendar(spark))
    stored = spark.createDataFrame([("A", 1, 20260310, 1, 1, 3, _p("7.50"), _p("22.50")),
                                    ("B", 1, 20260309, 2, 2, 1, _p("10.00"), _p("10.00"))], FACTS)
    store.replace("fact_orders", fact_partition(stored), partition_by=["date_month"])
    store.replace("etl_watermarks", spark.createDataFrame(
        [("fact_orders_incremental", mark, T0)], "pipeline_name string, last_date_id int, updated_at timestamp_ntz"))
    return store, updates


def _staging(spark, with_e=True):
    nine, ten = dt.datetime(2026, 3, 12, 9), dt.datetime(2026, 3, 12, 10)
    rows = [("A", 1, dt.date(2026, 3, 10), "C1", "SKU2", 5, _p("7.50"), nine),
            ("B", 1, dt.date(2026, 3, 9), "C2", "SKU2", 9, _p("10.00"), nine),
            ("C", 1, dt.date(2026, 3, 11), "C1", "SKU1", 1, _p("7.50"), nine),
            ("C", 1, dt.date(2026, 3, 11), "C1", "SKU1", 4, _p("7.50"), ten),
            ("D", 1, dt.date(2026, 3, 11), "C2", "SKU1", 2, _p("7.50"), nine),
            ("D", 1, dt.date(2026, 3, 11), "C2", "SKU9", 2, _p("7.50"), ten)]
    if with_e:
        rows.append(("E", 1, dt.date(2026, 3, 12), "C9", "SKU1", 1, _p("7.50"), nine))
    return spark.createDataFrame(rows, ORDERS)


EXPECTED = [("A", 1, 20260310, 1, 1, 5, _p("7.50"), _p("37.50")),
            ("B", 1, 20260309, 2, 2, 1, _p("10.00"), _p("10.00")),
            ("C", 1, 20260311, 3, 1, 4, _p("7.50"), _p("30.00"))]


def _facts(store):
    return sorted(tuple(r) for r in read_facts(store).collect())


@pytest.mark.parametrize("with_e,mark,gate_ok", [(True, 20260312, False), (False, 20260311, True)])
def test_daily_run_worked_example(spark, tmp_path, with_e, mark, gate_ok):
    store, updates = _scenario_store(spark, tmp_path)
    outcome = nullcontext() if gate_ok else pytest.raises(QualityCheckError)
    with outcome:
        run_daily_load(store, _staging(spark, with_e), updates, RUN, dt.datetime(2026, 3, 12, 11))
    assert _facts(store) == EXPECTED
    assert store.read("etl_watermarks").collect()[0].last_date_id == mark
    assert store.read("load_log").where(F.col("batch_date") == F.lit(RUN)).first().gate_passed is gate_ok
    assert {r.full_date for r in store.read("dim_date").collect()} == {
        dt.date(2026, 3, 9), dt.date(2026, 3, 10), dt.date(2026, 3, 11)} | ({dt.date(2026, 3, 12)} if with_e else set())
    # A rerun of the same batch changes nothing.
    with outcome if gate_ok else pytest.raises(QualityCheckError):
        run_daily_load(store, _staging(spark, with_e), updates, RUN, dt.datetime(2026, 3, 12, 12))
    assert _facts(store) == EXPECTED
    assert store.read("etl_watermarks").collect()[0].last_date_id == mark


def test_set_based_load_worked_example(spark, tmp_path):
    store, updates = _scenario_store(spark, tmp_path)
    run = load_batches(store, _staging(spark).withColumn("batch_date", F.lit(RUN)), updates)
    assert _facts(store) == EXPECTED
    log = run.log.collect()[0]
    assert (log.inserted, log.updated, log.late_lines, log.unknown_key_lines, log.watermark_after,
            log.gate_passed) == (1, 1, 1, 2, 20260312, False)
    assert not all(r.passed for r in load_gate(read_facts(store), store.read("etl_watermarks"),
                                               "fact_orders_incremental").collect())


def _pandas_inputs(source_dir):
    return (pd.read_parquet(f"{source_dir}/stg_orders.parquet"), pd.read_parquet(f"{source_dir}/customer_updates.parquet"),
            pd.read_parquet(f"{source_dir}/product_feed.parquet"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_equals_batch_by_batch_bruteforce(spark, request, which):
    source_dir = request.getfixturevalue(which)
    stg, upd, feed = _pandas_inputs(source_dir)
    detail = {}
    expected, mark, log = bruteforce.replay(stg, upd, feed, detail=detail)
    run = replay_from_source(spark, source_dir)
    got = {(r.order_id, r.order_line_nbr): (r.date_id, r.customer_sk, r.product_sk, r.quantity, r.unit_price)
           for r in run.facts.collect()}
    assert got == {k: (v["date_id"], v["customer_sk"], v["product_sk"], v["quantity"], v["unit_price"])
                   for k, v in expected.items()}
    got_log = {r.batch_date: (r.watermark_before, r.watermark_after, r.inserted, r.updated) for r in run.log.collect()}
    assert got_log == {x[0]: x[1:] for x in log}
    got_counts = {r.batch_date: (r.staged_rows, r.dedup_lines, r.late_lines, r.unknown_key_lines,
                                 r.null_measure_lines, r.gate_passed) for r in run.log.collect()}
    assert got_counts == {x[0]: x[1:] for x in detail["log"]}
    got_lost = {(r.order_id, r.order_line_nbr): (r.dropped_quantity, r.dropped_unit_price, r.batch_date,
                                                 r.stored_quantity, r.stored_unit_price)
                for r in lost_corrections(run.lines, run.facts).collect()}
    assert got_lost == {k: v + (expected[k]["quantity"], expected[k]["unit_price"])
                        for k, v in detail["lost"].items()}


def test_catch_up_in_two_steps_equals_one(spark, small_dir, tmp_path):
    stg = stg_orders(spark, small_dir)
    cut = dt.date(2025, 9, 30)
    args = (customer_updates(spark, small_dir), product_feed(spark, small_dir),
            spark.read.parquet(f"{small_dir}/etl_watermarks.parquet"))
    one = WarehouseStore(spark, str(tmp_path / "one"))
    catch_up(one, stg, *args)
    two = WarehouseStore(spark, str(tmp_path / "two"))
    catch_up(two, stg.where(F.col("batch_date") <= cut), *args)
    # Two more days: few pending customer batches, applied one by one to the stored versions.
    step = cut + dt.timedelta(days=2)
    load_batches(two, stg.where((F.col("batch_date") > cut) & (F.col("batch_date") <= step)), args[0])
    load_batches(two, stg.where(F.col("batch_date") > step), args[0])
    assert _facts(one) == _facts(two)
    assert sorted(tuple(r) for r in one.read("load_log").collect()) == \
        sorted(tuple(r) for r in two.read("load_log").collect())
    # Loading batches that are already loaded changes nothing.
    load_batches(two, stg.where(F.col("batch_date") > cut), args[0])
    assert _facts(one) == _facts(two)


def test_publishing_rows_keeps_other_facts_of_the_month(spark, tmp_path):
    from starload.plans.warehouse import publish_fact_rows
    store, _ = _scenario_store(spark, tmp_path)
    new = spark.createDataFrame([("C", 1, 20260311, 3, 1, 4, _p("7.50"), _p("30.00")),
                                 ("B", 1, 20260309, 2, 2, 2, _p("10.00"), _p("20.00"))], FACTS)
    publish_fact_rows(store, new)
    assert _facts(store) == [("A", 1, 20260310, 1, 1, 3, _p("7.50"), _p("22.50")),
                             ("B", 1, 20260309, 2, 2, 2, _p("10.00"), _p("20.00")),
                             ("C", 1, 20260311, 3, 1, 4, _p("7.50"), _p("30.00"))]


def test_one_batch_variants_on_a_batch_without_repeated_lines(spark, small_dir):
    from starload.plans import fact_jobs
    stg = stg_orders(spark, small_dir)
    clean = (stg.groupBy("batch_date").agg(F.count(F.lit(1)).alias("n"),
                                           F.countDistinct("order_id", "order_line_nbr").alias("k"))
             .where("n = k").agg(F.max("batch_date")).collect()[0][0])
    assert clean is not None
    batch_keys = {(r.order_id, r.order_line_nbr) for r in stg.where(F.col("batch_date") == clean).collect()}
    corrected = fact_jobs.incremental_correct(spark, small_dir, run_date=clean).collect()
    assert {(r.order_id, r.order_line_nbr) for r in corrected} <= batch_keys
    standalone = fact_jobs.standalone_incremental_load(spark, small_dir, run_date=clean).collect()
    assert {(r.order_id, r.order_line_nbr) for r in standalone} <= batch_keys
    assert all(r.line_amount == r.quantity * r.unit_price for r in corrected + standalone)


def test_daily_runs_after_a_catch_up_equal_the_replay(spark, small_dir, tmp_path):
    stg = stg_orders(spark, small_dir)
    dates = [r[0] for r in stg.select("batch_date").distinct().orderBy(F.col("batch_date").desc()).limit(3)
             .collect()][::-1]
    updates = customer_updates(spark, small_dir)
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    catch_up(store, stg.where(F.col("batch_date") < dates[0]), updates, product_feed(spark, small_dir),
             spark.read.parquet(f"{small_dir}/etl_watermarks.parquet"))
    for d in dates:
        batch = stg.where(F.col("batch_date") == d)
        run_daily_load(store, batch.drop("batch_date"), updates, d, batch.agg(F.max("loaded_at")).collect()[0][0])
    expected = replay_from_source(spark, small_dir)
    assert _facts(store) == sorted(tuple(r) for r in expected.facts.collect())
    assert store.read("etl_watermarks").collect() == expected.watermarks.collect() or \
        sorted(r.last_date_id for r in store.read("etl_watermarks").collect()) == \
        sorted(r.last_date_id for r in expected.watermarks.collect())
    got_log = {r.batch_date: (r.dedup_lines, r.late_lines, r.inserted, r.updated, r.watermark_after, r.gate_passed)
               for r in store.read("load_log").collect()}
    exp_log = {r.batch_date: (r.dedup_lines, r.late_lines, r.inserted, r.updated, r.watermark_after, r.gate_passed)
               for r in expected.log.collect()}
    assert got_log == exp_log


def test_first_load_leaves_the_key_lookup_to_the_load_that_needs_it(spark, small_dir):
    run = replay_from_source(spark, small_dir)
    assert not run.store.exists("fact_keys")
    before = rows_of(run.facts)
    publish_fact_rows(run.store, run.facts.orderBy("order_id", "order_line_nbr").limit(5))
    assert run.store.read("fact_keys").count() == len(before)
    assert rows_of(read_facts(run.store)) == before
