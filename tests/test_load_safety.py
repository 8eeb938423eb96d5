"""Loads that only see new batches, gates that fail, and CSV records with awkward fields."""

import csv
import datetime as dt
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from starload.operators.quality import QualityCheckError
from starload.operators.scd2 import Scd2Error, extend_history
from starload.plans import fact_jobs, user_jobs
from starload.plans.retail import customer_history
from starload.plans.store import WarehouseStore
from starload.plans.warehouse import catch_up, run_daily_load, update_customers
from starload.sources.csv_lines import split_fields
from starload.streaming import fact_stream

UPDATES = ("customer_nk string, first_name string, last_name string, email string, country string, "
           "staged_at timestamp_ntz, batch_date date")


def staged(spark, rows):
    """Customer rows (key, country, day of January 2025) as staged records."""
    return spark.createDataFrame(
        [(k, "A", "B", None, c, dt.datetime(2025, 1, d, 6), dt.date(2025, 1, d)) for k, c, d in rows], UPDATES)


def test_new_batches_alone_keep_the_stored_customers(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "w"))
    update_customers(store, staged(spark, [(f"old{i}", "Peru", 1) for i in range(3)]), dt.date(2025, 1, 1))
    new = staged(spark, [(f"new{d}", "Chile", d) for d in range(2, 11)])
    update_customers(store, new, dt.date(2025, 1, 31))
    assert store.read("dim_customer").where("is_current").count() == 12


def test_extending_the_history_equals_building_it_at_once(spark):
    rnd = random.Random(5)
    rows = [(f"c{rnd.randrange(12)}", rnd.choice(["Peru", "Chile", None]), d) for d in range(1, 21) for _ in range(6)]
    first = [r for r in rows if r[2] <= 8]
    whole = customer_history(staged(spark, rows), keep_batches=True)
    grown = extend_history(customer_history(staged(spark, first), keep_batches=True), staged(spark, [r for r in rows if r[2] > 8]))
    assert sorted(map(str, whole.collect())) == sorted(map(str, grown.select(*whole.columns).collect()))
    with pytest.raises(Scd2Error):
        extend_history(whole, staged(spark, [("c1", "Cuba", 1)]))


def test_fields_match_the_csv_module(spark):
    rnd = random.Random(2)
    pick = ["", "a", " b ", 'say "x"', "x,y", "line\nbreak", "é", '"', "12\r"]
    records = [[rnd.choice(pick) for _ in range(rnd.randint(2, 5))] for _ in range(300)] + [["", "Smith", ""], ["q" * 300_000, '"']]
    lines = []
    for record in records:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(record)
        lines.append((len(lines), out.getvalue()))
    got = spark.createDataFrame(lines, "n int, raw string").select("n", split_fields(F.col("raw")).alias("f")).orderBy("n").collect()
    assert [r.f for r in got] == records


def test_a_failed_gate_fails_the_daily_run_after_its_log(spark, small_dir, tmp_path):
    read = lambda name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
    orders = read("stg_orders")
    day = orders.agg(F.max("batch_date")).first()[0]
    store = WarehouseStore(spark, str(tmp_path / "w"))
    first = orders.agg(F.min("batch_date")).first()[0]
    catch_up(store, orders.where(F.col("batch_date") == F.lit(first)), read("customer_updates"), read("product_feed"),
             read("etl_watermarks"))
    # no line of this batch can be resolved, so its watermark date has no facts
    unknown = orders.where(F.col("batch_date") == F.lit(day)).withColumn("customer_nk", F.lit("nobody"))
    with pytest.raises(QualityCheckError):
        run_daily_load(store, unknown, read("customer_updates"), day, dt.datetime(2026, 4, 1))
    assert store.read("load_log").where(F.col("batch_date") == F.lit(day)).first().gate_passed is False


def test_landed_json_gives_the_same_users(spark, small_dir):
    assert_same(user_jobs.users_json_landing(spark, small_dir), small_dir, user_jobs.USERS_JSON_LANDING_SQL)


def test_streamed_facts_equal_the_replay(spark, small_dir):
    assert_same(fact_stream.stream_fact_load(spark, small_dir), small_dir, fact_jobs.FACT_LOAD_REPLAY_SQL)


def test_single_batch_loads_pick_a_batch_that_loads(spark, small_dir):
    corrected = fact_jobs.incremental_correct(spark, small_dir)
    loaded = fact_jobs.standalone_incremental_load(spark, small_dir)
    for facts in (corrected, loaded):
        assert facts.count() == facts.select("order_id", "order_line_nbr").distinct().count() > 0
