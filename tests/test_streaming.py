import datetime as dt

from pyspark.sql import functions as F

from starload.plans.store import WarehouseStore
from starload.plans.warehouse import replay_from_source
from starload.sources.landed import read_landed
from starload.streaming.fact_stream import land_order_batches, run_stream_load


def test_stream_load_equals_replay_across_restarts(spark, small_dir, tmp_path):
    work, landing = str(tmp_path / "work"), str(tmp_path / "landing")
    orders = read_landed(spark, small_dir, "stg_orders")
    cut = dt.date(2025, 8, 31)
    land_order_batches(orders.where(F.col("batch_date") <= cut), landing)
    first = run_stream_load(spark, landing, work, small_dir, max_files_per_trigger=7)
    assert first.count() > 0
    land_order_batches(orders.where(F.col("batch_date") > cut), landing)
    run_stream_load(spark, landing, work, small_dir, max_files_per_trigger=50)
    final = run_stream_load(spark, landing, work, small_dir)  # nothing new: no batch loads twice
    expected = replay_from_source(spark, small_dir).facts
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expected.collect())
    log = WarehouseStore(spark, f"{work}/warehouse").read("load_log")
    assert log.count() == orders.select("batch_date").distinct().count()
    assert log.groupBy("batch_date").count().where("count > 1").count() == 0
