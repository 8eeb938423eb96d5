"""Runs in sequence, stops between any two writes, and the loads of one earlier date, on small tables made up for the tests."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import bruteforce
from starload.operators.merge import DuplicateKeyError
from starload.operators.quality import QualityCheckError
from starload.plans import fact_jobs
from starload.plans.store import ConcurrentLoadError, WarehouseStore
from starload.plans.warehouse import prepare_warehouse, read_facts, run_daily_load, run_missing_dates, stored_keys
from starload.sources.landed import customer_updates, etl_watermarks, product_feed, stg_orders

DAYS = [dt.date(2025, 1, 30) + dt.timedelta(days=n) for n in range(4)]
ORDERS = ("order_id string, order_line_nbr int, order_date date, customer_nk string, product_sku string, quantity int, "
          "unit_price decimal(10,2), loaded_at timestamp_ntz, batch_date date")
UPDATES = ("customer_nk string, first_name string, last_name string, email string, country string, staged_at timestamp_ntz, "
           "batch_date date")
FEED = "product_sku string, product_name string, category string, unit_price decimal(10,2), listed_at timestamp_ntz"
MARKS = "pipeline_name string, last_date_id int, updated_at timestamp_ntz"


@pytest.fixture(scope="module", autouse=True)
def quick(spark):
    """Settings for many jobs over a few rows, where compiling code takes longer than running without it."""
    wanted = {"spark.sql.shuffle.partitions": "2", "spark.sql.codegen.wholeStage": "false", "spark.sql.codegen.factoryMode": "NO_CODEGEN"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Four batches with corrections, late and unknown lines; every customer changes country in the last one."""
    rnd, folder = random.Random(6), str(tmp_path_factory.mktemp("source"))
    lines = []
    for n, day in enumerate(DAYS):
        for k in range(12):
            made = rnd.randrange(n + 1)
            lines.append((f"ORD-{DAYS[made]:%Y%m%d}-{k % 5}", k, DAYS[made if k % 4 else n], f"C{rnd.randrange(5)}", f"S{rnd.randrange(4)}",
                          rnd.choice([1, 2, 3, None]), Decimal(rnd.randrange(1, 9)), dt.datetime.combine(day, dt.time(9)), day))
    lines += [lines[-1]]  # the last batch repeats a line
    first = dt.date(2024, 12, 31)
    people = [(f"C{c}", "A", "B", None, country, dt.datetime.combine(day, dt.time(5)), day)
              for day, country in ((first, "Peru"), (DAYS[-1], "Chile")) for c in range(4)]
    goods = [(f"S{s}", "Tea", None, Decimal(1), dt.datetime(2024, 12, 1)) for s in range(3)]
    for name, rows, schema in (("stg_orders", lines, ORDERS), ("customer_updates", people, UPDATES), ("product_feed", goods, FEED),
                               ("etl_watermarks", [], MARKS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def pandas_of(source, *names):
    return [pd.read_parquet(f"{source}/{name}.parquet") for name in names]


def expected_facts(source):
    facts, _, _ = bruteforce.replay(*pandas_of(source, "stg_orders", "customer_updates", "product_feed"))
    return sorted((*k, *v.values()) for k, v in facts.items())


def facts_of(store):
    return sorted(tuple(r)[:7] for r in read_facts(store).collect())


def opened(spark, source, path):
    store = WarehouseStore(spark, path)
    if not store.commits:
        prepare_warehouse(store, product_feed(spark, source), etl_watermarks(spark, source))
    return store


class Stop(Exception):
    """Stands for a lost job."""


def test_a_load_stopped_after_any_write_goes_on_to_the_same_facts(spark, source, tmp_path, monkeypatch):
    write, left, stops = WarehouseStore._write, [0], 0

    def failing_write(self, name, df, by):
        if not left[0]:
            raise Stop
        left[0] -= 1
        return write(self, name, df, by)

    args = stg_orders(spark, source).where(F.col("batch_date") <= DAYS[1]), customer_updates(spark, source)
    monkeypatch.setattr(WarehouseStore, "_write", failing_write)
    while True:
        left[0] = 4 + 3 * stops  # each attempt gets further than the last
        try:
            run_missing_dates(opened(spark, source, str(tmp_path / "w")), *args)
            break
        except Stop:
            stops += 1
    assert stops > 2
    monkeypatch.undo()
    log = run_missing_dates(opened(spark, source, str(tmp_path / "w")), stg_orders(spark, source), args[1])
    assert [r.batch_date for r in log.orderBy("batch_date").collect()] == DAYS
    assert facts_of(opened(spark, source, str(tmp_path / "w"))) == expected_facts(source)


def test_dates_committed_together_leave_the_same_facts_and_log(spark, source, tmp_path):
    tables = []
    orders = stg_orders(spark, source).where(F.col("batch_date") <= DAYS[2])
    for number in (1, 2):
        store = opened(spark, source, str(tmp_path / str(number)))
        log = run_missing_dates(store, orders, customer_updates(spark, source), dates_per_commit=number)
        tables.append([sorted(map(str, t.collect())) for t in (log, store.read("fact_orders"))])
    assert tables[0] == tables[1]


def test_keys_are_looked_up_in_their_groups_only(spark, source, tmp_path):
    store = opened(spark, source, str(tmp_path / "w"))
    run_missing_dates(store, stg_orders(spark, source), customer_updates(spark, source), dates_per_commit=9)
    every, one = stored_keys(store, ["202501", "202502"]), stored_keys(store, ["202502"])
    assert every.count() == read_facts(store).count() > one.count() > 0
    assert one.inputFiles() and all("key_group=202502" in f for f in one.inputFiles())


def test_a_second_writer_is_refused_and_readers_see_commits_only(spark, tmp_path):
    one, two = (WarehouseStore(spark, str(tmp_path / "w")) for _ in range(2))
    one.replace("t", spark.range(3))
    assert not WarehouseStore(spark, str(tmp_path / "w")).exists("t")
    one.commit()
    assert WarehouseStore(spark, str(tmp_path / "w")).read("t").count() == 3
    two.replace("t", spark.range(5))
    with pytest.raises(ConcurrentLoadError):
        two.commit()


def test_a_failed_gate_says_why(spark, source, tmp_path):
    store = opened(spark, source, str(tmp_path / "w"))
    unknown = stg_orders(spark, source).where(F.col("batch_date") == DAYS[0]).withColumn("customer_nk", F.lit("nobody"))
    with pytest.raises(QualityCheckError, match="^DQ FAIL: 0 fact_orders rows for date_id=20250130$"):
        run_daily_load(store, unknown, customer_updates(spark, source), DAYS[0], dt.datetime(2025, 2, 1))


def kept_lines(source, day, strictly):
    """Batch lines that the one-batch loads keep, with the facts and the customers of that day, in plain Python."""
    orders, updates, feed = pandas_of(source, "stg_orders", "customer_updates", "product_feed")
    facts, mark, _ = bruteforce.replay(orders[orders.batch_date < day], updates, feed)
    people = {v["customer_nk"]: v["customer_sk"] for v in bruteforce.customer_history(updates, day) if v["is_current"]}
    goods, kept = bruteforce.product_dim(feed), []
    for r in orders[orders.batch_date == day].to_dict("records"):
        r = {k: bruteforce._v(v) for k, v in r.items()}
        date = bruteforce._date_key(r["order_date"])
        if r["quantity"] and r["customer_nk"] in people and r["product_sku"] in goods and (date > mark if strictly else date >= mark):
            kept.append(((r["order_id"], r["order_line_nbr"]), [date, people[r["customer_nk"]], goods[r["product_sku"]], r["quantity"], r["unit_price"]]))
    return {k: list(v.values()) for k, v in facts.items()}, kept


def test_loads_of_an_earlier_date_use_its_customers(spark, source):
    day = DAYS[2]
    facts, kept = kept_lines(source, day, strictly=True)
    rows = lambda found: sorted(tuple(r)[:7] for r in found.collect())
    assert rows(fact_jobs.incremental_append(spark, source, day)) == sorted((*k, *v) for k, v in kept if k not in facts) != []
    facts, kept = kept_lines(source, day, strictly=False)
    expected = sorted((*k, *(facts[k][:3] + v[3:] if k in facts else v)) for k, v in kept)
    assert rows(fact_jobs.incremental_correct(spark, source, day)) == expected
    assert set(expected) <= set(rows(fact_jobs.standalone_incremental_load(spark, source, day)))


def test_a_repeated_line_only_refuses_a_load_that_would_keep_it(spark, source):
    kept = [k for k, _ in kept_lines(source, DAYS[-1], strictly=False)[1]]
    refused = len(set(kept)) < len(kept)
    assert fact_jobs._latest_accepted_batch(spark, source) == (DAYS[-2] if refused else DAYS[-1])
    if refused:
        with pytest.raises(DuplicateKeyError):
            fact_jobs.incremental_correct(spark, source, DAYS[-1])


def test_recovery_runs_twice_without_a_change(spark, source, tmp_path):
    store = opened(spark, source, str(tmp_path / "w"))
    run_missing_dates(store, stg_orders(spark, source), customer_updates(spark, source), dates_per_commit=9)
    before = store.read("etl_watermarks").collect()
    first = fact_jobs.recover_lines(store, stg_orders(spark, source)).collect()
    again = fact_jobs.recover_lines(store, stg_orders(spark, source)).collect()
    assert {r.recovery for r in first} > {"none"} == {r.recovery for r in again}
    assert sorted(tuple(r)[:8] for r in first) == sorted(tuple(r)[:8] for r in again)
    assert store.read("etl_watermarks").collect() == before
