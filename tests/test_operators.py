import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.aggregates import summarize
from starload.operators.dedup import dedup_latest
from starload.operators.merge import DuplicateKeyError, insert_if_absent, upsert
from starload.operators.numbering import number_rows
from starload.operators.quality import (QualityCheckError, check_foreign_key, check_not_null, check_unique,
                                        enforce, load_gate)
from starload.operators.watermark import watermark_advance, watermark_filter, watermark_init
from starload.plans.fact_load import line_amount


def test_number_rows_equals_row_number_for_any_partitioning(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    expected = {r.k: r.n for r in df.select("k", F.row_number().over(Window.orderBy("k")).alias("n")).collect()}
    for parts in (1, 3, 16):
        got = {r.k: r.n for r in number_rows(df.repartition(parts), ["k"], "n", start=100, num_partitions=parts)
               .collect()}
        assert got == {k: v + 100 for k, v in expected.items()}


def test_dedup_latest_prefers_greatest_with_nulls_lowest(spark):
    rows = [("a", 1, None), ("a", 1, 5), ("a", 2, None), ("b", None, 1), ("b", None, 1)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    got = sorted(tuple(r) for r in dedup_latest(df, ["k"], ["t", "v"]).collect())
    assert got == [("a", 2, None), ("b", None, 1)]


def test_insert_if_absent_keeps_stored_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "new"), (2, "x"), (2, "y")], "k int, v string")
    got = sorted(tuple(r) for r in insert_if_absent(target, source, ["k"]).collect())
    assert got == [(1, "old"), (2, "y")]


def test_upsert_updates_only_named_columns_and_rejects_repeats(spark):
    target = spark.createDataFrame([(1, 10, 3)], "k int, d int, q int")
    source = spark.createDataFrame([(1, 99, 5), (2, 20, 1)], "k int, d int, q int")
    got = sorted(tuple(r) for r in upsert(target, source, ["k"], ["q"]).collect())
    assert got == [(1, 10, 5), (2, 20, 1)]
    with pytest.raises(DuplicateKeyError):
        upsert(target, source.unionByName(source), ["k"], ["q"])


def test_summarize_gives_zeros_on_empty_input(spark):
    empty = spark.createDataFrame([], "v decimal(12,2)")
    row = summarize(empty, "v", total_type="decimal(22,2)").collect()[0]
    assert (row.total, row.row_count, row.mean) == (Decimal("0.00"), 0, 0.0)


def test_line_amount_overflow_raises(spark):
    df = spark.createDataFrame([(1000, Decimal("99999999.99"))], "quantity int, unit_price decimal(10,2)")
    with pytest.raises(Exception):
        df.select(line_amount()).collect()


def test_watermarks(spark):
    as_of = dt.datetime(2026, 3, 12, 9, 0)
    state = watermark_init(spark.createDataFrame([], "pipeline_name string, last_date_id int, updated_at timestamp_ntz"),
                           "p", dt.datetime(2025, 1, 1))
    assert [tuple(r)[:2] for r in state.collect()] == [("p", 0)]
    batch = spark.createDataFrame([(dt.date(2026, 3, 11),), (None,)], "order_date date")
    moved = watermark_advance(state, "p", batch, as_of).collect()[0]
    assert (moved.last_date_id, moved.updated_at) == (20260311, as_of)
    empty = batch.where(F.lit(False))
    kept = watermark_advance(spark.createDataFrame([moved]), "p", empty, as_of).collect()[0]
    assert kept.last_date_id == 20260311
    lines = spark.createDataFrame([(dt.date(2026, 3, 10),), (dt.date(2026, 3, 11),), (None,)], "order_date date")
    mstate = spark.createDataFrame([moved])
    assert watermark_filter(lines, mstate, "p", inclusive=True).count() == 1
    assert watermark_filter(lines, mstate, "p", inclusive=False).count() == 0
    assert watermark_filter(lines, mstate, "missing").count() == 0


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None), (1, "x"), (2, "y")], "k int, v string")
    report = {r.column_name: r.null_count for r in check_not_null(df, ["k", "v"]).collect()}
    assert report == {"k": 0, "v": 1}
    with pytest.raises(QualityCheckError):
        enforce(check_not_null(df, ["v"]))
    assert [r.k for r in check_unique(df, ["k"]).collect()] == [1]
    parent = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in check_foreign_key(df, parent, ["k"]).collect()] == [2]


def test_load_gate_reports_three_checks_in_order(spark):
    facts = spark.createDataFrame([("A", 1, 20260311, 1, None)],
                                  "order_id string, order_line_nbr int, date_id int, customer_sk bigint, product_sk bigint")
    state = spark.createDataFrame([("p", 20260311, dt.datetime(2026, 3, 12))],
                                  "pipeline_name string, last_date_id int, updated_at timestamp_ntz")
    rows = [tuple(r) for r in load_gate(facts, state, "p").orderBy("seq").collect()]
    assert rows == [(1, "watermark_exists", 1, True), (2, "facts_on_watermark_date", 1, True),
                    (3, "no_null_keys_on_watermark_date", 1, False)]
    rows = [tuple(r) for r in load_gate(facts, state, "other").orderBy("seq").collect()]
    assert rows == [(1, "watermark_exists", 0, False), (2, "facts_on_watermark_date", None, False),
                    (3, "no_null_keys_on_watermark_date", None, False)]


def test_count_where_counts_in_one_pass(spark):
    from starload.operators.aggregates import count_where
    df = spark.createDataFrame([(1,), (-1,), (None,)], "q int")
    row = count_where(df, {"all": F.lit(True), "nonpositive": F.col("q") <= 0}).collect()[0]
    assert (row["all"], row["nonpositive"]) == (3, 1)


def test_product_dimension_is_insert_once(spark):
    from starload.plans.retail import product_dimension
    schema = "product_sku string, product_name string, category string, unit_price decimal(10,2), listed_at timestamp_ntz"
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    feed = spark.createDataFrame([("SKU-B", "Tea", "Drinks", Decimal("2.00"), t0),
                                  ("SKU-A", "Soap", "Home", Decimal("1.00"), t0),
                                  ("SKU-A", "Soap XL", "Home", Decimal("1.50"), t1)], schema)
    first = product_dimension(feed)
    assert sorted(tuple(r) for r in first.collect()) == [(1, "SKU-A", "Soap", "Home", Decimal("1.00")),
                                                        (2, "SKU-B", "Tea", "Drinks", Decimal("2.00"))]
    later = feed.unionByName(spark.createDataFrame([("SKU-0", "New", None, None, t1),
                                                    ("SKU-B", "Tea 2", "drinks ", Decimal("3.00"), t1)], schema))
    again = product_dimension(later, existing=first)
    assert sorted(tuple(r) for r in again.collect()) == sorted(
        [tuple(r) for r in first.collect()] + [(3, "SKU-0", "New", None, None)])
