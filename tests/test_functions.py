import datetime as dt

import pytest

from starload.functions import date_key, date_parts, parse_date_key
from starload.operators.calendar import calendar_window, date_series, empty_calendar


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).collect()[0][0]


def test_date_key(spark):
    assert _one(spark, date_key("d"), dt.date(2026, 3, 10), "d date") == 20260310


@pytest.mark.parametrize("day,year,week", [(dt.date(2025, 12, 29), 2025, 1), (dt.date(2027, 1, 1), 2027, 53),
                                          (dt.date(2024, 2, 29), 2024, 9)])
def test_iso_week_with_calendar_year(spark, day, year, week):
    parts = date_parts("d")
    row = spark.createDataFrame([(day,)], "d date").select(parts["year"], parts["week_of_year"]).collect()[0]
    assert (row[0], row[1]) == (year, week)


def test_parse_date_key_valid_and_impossible(spark):
    assert _one(spark, parse_date_key("k"), 20260310, "k int") == dt.date(2026, 3, 10)
    with pytest.raises(Exception):
        _one(spark, parse_date_key("k"), 20260230, "k int")


def test_date_series_reversed_is_empty(spark):
    assert date_series(spark, "2026-03-02", "2026-03-01").count() == 0
    assert date_series(spark, "2026-03-01", "2026-03-03").count() == 3


def test_calendar_window_has_91_rows_and_rerun_adds_nothing(spark):
    cal = calendar_window(empty_calendar(spark), dt.date(2026, 3, 31))
    assert cal.count() == 91
    assert calendar_window(cal, dt.date(2026, 3, 31)).count() == 91


def test_order_id_dates_fail_on_an_impossible_day(spark, tmp_path):
    from starload.plans.staging_jobs import parse_order_id_dates
    cols = ("order_id string, order_line_nbr int, order_date date, customer_nk string, product_sku string, "
            "quantity int, unit_price decimal(10,2), loaded_at timestamp_ntz, batch_date date")
    good = ("ORD-20260310-001", 1, None, None, None, None, None, dt.datetime(2026, 3, 10), dt.date(2026, 3, 10))
    bad = ("ORD-20260230-002", 1, None, None, None, None, None, dt.datetime(2026, 3, 10), dt.date(2026, 3, 10))
    ok_dir, bad_dir = tmp_path / "ok", tmp_path / "bad"
    spark.createDataFrame([good], cols).write.parquet(str(ok_dir / "stg_orders.parquet"))
    spark.createDataFrame([good, bad], cols).write.parquet(str(bad_dir / "stg_orders.parquet"))
    assert [tuple(r) for r in parse_order_id_dates(spark, str(ok_dir)).collect()] == [
        ("ORD-20260310-001", dt.date(2026, 3, 10))]
    with pytest.raises(Exception):
        parse_order_id_dates(spark, str(bad_dir)).collect()
