"""Physical plans: no Python evaluation in the jobs, pruned scans, partition filters on fact reads."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from starload.operators.joins import beside_rows
from starload.plans import fact_jobs, line_jobs, reports, staging_jobs, user_jobs
from starload.plans.fact_load import FACT_COLUMNS, classify_batches
from starload.plans.warehouse import facts_in_months, replay_from_source


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [reports.revenue_by_year_country_category, staging_jobs.dedup_latest_lines,
                                 staging_jobs.correction_report, line_jobs.resolve_order_keys,
                                 line_jobs.approx_line_amount_quantiles, fact_jobs.fact_upsert])
def test_jobs_run_without_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.revenue_by_year_country_category(spark, small_dir))
    order_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "order_id" in line]
    assert order_scan and "batch_date" not in order_scan[0]


@pytest.mark.parametrize("job", [user_jobs.users_per_country, user_jobs.user_sample_names])
def test_user_jobs_read_only_the_nested_fields_they_need(spark, small_dir, job):
    scans = [line for line in _plan(job(spark, small_dir)).splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("login" in line or "picture" in line for line in scans)


def test_correction_report_reads_staging_once(spark, small_dir):
    assert _plan(staging_jobs.correction_report(spark, small_dir)).count("ReadSchema") == 1


def test_fact_reads_by_month_use_partition_filters(spark, small_dir):
    run = replay_from_source(spark, small_dir)
    df = facts_in_months(run.store, [202603])
    plan = _plan(df)
    assert "PartitionFilters" in plan and "date_month" in plan.split("PartitionFilters", 1)[1].splitlines()[0]
    assert df.columns == FACT_COLUMNS


def test_load_moves_no_lines_to_meet_their_products(spark):
    day = dt.date(2025, 3, 1)
    staging = spark.createDataFrame(
        [("A-1", n, day, "C1", sku, n, 2.5, dt.datetime(2025, 3, 2), day) for n, sku in ((1, "S1"), (2, "S2"), (2, "S1"), (3, None))],
        "order_id string, order_line_nbr int, order_date date, customer_nk string, product_sku string, quantity int, "
        "unit_price double, loaded_at timestamp, batch_date date").withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    customers = spark.createDataFrame([("C1", 7, day, None)], "customer_nk string, customer_sk bigint, _open_batch date, _close_batch date")
    products = spark.createDataFrame([("S1", 1), ("S2", 2)], "product_sku string, product_sk bigint")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        lines = classify_batches(staging, customers, products, 0)
        assert "hashpartitioning(product_sku" not in _plan(lines)
        assert "hashpartitioning(product_sku" in _plan(staging.join(beside_rows(products, 1), "product_sku"))
        got = {(r.order_line_nbr, r.product_sk, r.customer_sk, r.status) for r in lines.collect()}
    finally:
        spark.conf.set(threshold, before)
    assert got == {(1, 1, 7, "loaded"), (2, 2, 7, "loaded"), (3, None, 7, "unknown_key")}
