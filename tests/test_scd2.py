import datetime as dt

import pytest
from pyspark.sql import functions as F

from starload.operators.joins import asof_lookup
from starload.operators.quality import check_intervals
from starload.operators.scd2 import OPEN_END, Scd2Error, scd2_apply, scd2_seed
from starload.plans.retail import current_customer_values, customer_history

T0 = dt.datetime(2026, 3, 1, 8, 0)
T1 = dt.datetime(2026, 3, 11, 8, 0)
D0, D1 = dt.date(2026, 3, 1), dt.date(2026, 3, 11)
SCHEMA = ("customer_nk string, first_name string, last_name string, email string, country string, "
          "staged_at timestamp_ntz, batch_date date")


def _updates(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _scenario(spark):
    return _updates(spark, [
        ("C1", "Ana", "Lima", "a@x", "Peru", T0, D0), ("C2", "Bo", "Sato", "b@x", "Japan", T0, D0),
        ("C1", "Ana", "Lima", "a@x", "Chile", T1, D1), ("C2", "Bo", "Sato", "b@x", "Japan", T1, D1),
        ("C3", "Cy", "Otieno", "c@x", "Kenya", T1, D1)])


def _rows(dim):
    return sorted((r.customer_sk, r.customer_nk, r.country, r.effective_start, r.effective_end, r.is_current)
                  for r in dim.collect())


EXPECTED = [(1, "C1", "Peru", T0, T1, False), (2, "C2", "Japan", T0, OPEN_END, True),
            (3, "C1", "Chile", T1, OPEN_END, True), (4, "C3", "Kenya", T1, OPEN_END, True)]


def test_history_build_matches_worked_example(spark):
    dim = customer_history(_scenario(spark))
    assert _rows(dim) == EXPECTED
    assert check_intervals(dim, "customer_nk").count() == 0


def test_apply_one_batch_equals_history_and_replay_is_noop(spark):
    upd = _scenario(spark)
    before = customer_history(upd.where(F.col("batch_date") == D0))
    batch = upd.where(F.col("batch_date") == D1).drop("staged_at", "batch_date")
    change = scd2_apply(before, batch, T1)
    assert _rows(change.dimension) == EXPECTED
    assert sorted(r.customer_sk for r in change.closed.collect()) == [1]
    assert sorted(r.customer_sk for r in change.opened.collect()) == [3, 4]
    again = scd2_apply(change.dimension, batch, T1)
    assert _rows(again.dimension) == EXPECTED
    assert again.opened.count() == 0 and again.closed.count() == 0


def test_conflicting_rows_in_a_batch_skip_the_key(spark):
    upd = _scenario(spark).unionByName(_updates(spark, [("C1", "Ana", "Lima", "a@x", "Peru", T1, D1)]))
    dim = customer_history(upd)
    c1 = sorted((r.country, r.is_current) for r in dim.where(F.col("customer_nk") == "C1").collect())
    assert c1 == [("Peru", True)]
    assert {r.customer_nk: r.country for r in current_customer_values(upd).collect()}["C1"] == "Peru"


def test_identical_rows_count_once_and_null_equals_null(spark):
    upd = _updates(spark, [("C1", None, "L", None, "Peru", T0, D0), ("C1", None, "L", None, "Peru", T0, D0),
                           ("C1", None, "L", None, "Peru", T1, D1), ("C1", None, "L ", None, "Peru", T1, D1)])
    dim = customer_history(upd)
    assert dim.count() == 1  # batch D1 conflicts ("L" vs "L "), so it is skipped


def test_case_and_space_changes_open_versions(spark):
    upd = _updates(spark, [("C1", "a", "L", "e", "Peru", T0, D0), ("C1", "a", "L", "e", "PERU", T1, D1)])
    assert customer_history(upd).count() == 2


def test_apply_before_current_start_raises(spark):
    dim = customer_history(_scenario(spark))
    batch = _updates(spark, [("C1", "Ana", "Lima", "a@x", "Brazil", T0, D0)]).drop("staged_at", "batch_date")
    with pytest.raises(Scd2Error):
        scd2_apply(dim, batch, T0)


def test_asof_lookup(spark):
    dim = customer_history(_scenario(spark))
    probes = spark.createDataFrame([("C1", T1), ("C1", T1 - dt.timedelta(seconds=1)),
                                    ("C1", T0 - dt.timedelta(days=1))], "customer_nk string, t timestamp_ntz")
    got = sorted((r.t, r.customer_sk) for r in asof_lookup(probes, dim, "customer_nk", "customer_nk",
                                                             F.col("t")).collect())
    assert got == [(T0 - dt.timedelta(days=1), None), (T1 - dt.timedelta(seconds=1), 1), (T1, 3)]


def test_seed_opens_only_missing_keys(spark):
    dim = customer_history(_scenario(spark).where(F.col("batch_date") == D0))
    rows = _updates(spark, [("C1", "Ana", "Lima", "a@x", "Chile", T1, D1), ("C9", "Z", "Z", "z@x", None, T1, D1)])
    seeded = scd2_seed(dim, rows, T1)
    got = sorted((r.customer_sk, r.customer_nk, r.country) for r in seeded.collect())
    assert got == [(1, "C1", "Peru"), (2, "C2", "Japan"), (3, "C9", None)]
