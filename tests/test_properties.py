"""Property tests on random small inputs (Hypothesis), checked against plain-Python versions."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import bruteforce
from starload.operators.dedup import dedup_order_lines
from starload.operators.quality import check_intervals
from starload.operators.scd2 import CUSTOMER_TRACKED, scd2_apply
from starload.plans.retail import customer_history

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ORDERS = ("order_id string, order_line_nbr int, order_date date, customer_nk string, product_sku string, "
          "quantity int, unit_price decimal(10,2), loaded_at timestamp_ntz, batch_date date")
CUST = ("customer_nk string, first_name string, last_name string, email string, country string, "
        "staged_at timestamp_ntz, batch_date date")

order_rows = st.lists(st.tuples(
    st.sampled_from(["O1", "O2", "O3"]), st.integers(1, 2),
    st.one_of(st.none(), st.sampled_from([dt.date(2025, 1, 1), dt.date(2025, 1, 2)])),
    st.one_of(st.none(), st.sampled_from(["C1", "c1", "C1 "])),
    st.sampled_from(["S1", "S2"]),
    st.one_of(st.none(), st.integers(-1, 3)),
    st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("2.50")])),
    st.sampled_from([dt.datetime(2025, 1, 1, 9), dt.datetime(2025, 1, 1, 10)]),
    st.just(dt.date(2025, 1, 2)),
), min_size=1, max_size=14)


@SETTINGS
@given(rows=order_rows, parts=st.integers(1, 4))
def test_dedup_matches_bruteforce_for_any_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, ORDERS).repartition(parts)
    got = {(r.order_id, r.order_line_nbr): tuple(r) for r in dedup_order_lines(df).collect()}
    pdf = pd.DataFrame(rows, columns=df.columns)
    exp = {k: tuple(v[c] for c in df.columns) for k, v in bruteforce.dedup(pdf).items()}
    assert got == exp


customer_rows = st.lists(st.tuples(
    st.sampled_from(["C1", "C2", "C3"]),
    st.sampled_from(["Ana", None]), st.just("Lima"), st.sampled_from(["a@x", ""]),
    st.sampled_from(["Peru", "Chile", None]),
    st.integers(0, 2),
), min_size=1, max_size=12)


def _to_updates(spark, rows):
    base = dt.date(2025, 1, 1)
    full = [(nk, f, l, e, c, dt.datetime(2025, 1, 1 + b, 6), base + dt.timedelta(days=b))
            for nk, f, l, e, c, b in rows]
    return spark.createDataFrame(full, CUST), full


@SETTINGS
@given(rows=customer_rows)
def test_history_equals_batch_by_batch_apply(spark, rows):
    updates, full = _to_updates(spark, rows)
    built = customer_history(updates)
    assert check_intervals(built, "customer_nk").count() == 0
    exp = bruteforce.customer_history(pd.DataFrame(full, columns=updates.columns))
    got = sorted((r.customer_sk, r.customer_nk, *[r[c] for c in CUSTOMER_TRACKED], r.effective_start,
                  r.effective_end, r.is_current) for r in built.collect())
    assert got == sorted((v["customer_sk"], v["customer_nk"], *[v[c] for c in CUSTOMER_TRACKED],
                          v["effective_start"], v["effective_end"], v["is_current"]) for v in exp)
    # Applying the last batch to the history of the earlier ones gives the same dimension.
    last = max(r[6] for r in full)
    before = customer_history(updates.where(F.col("batch_date") < last))
    batch = updates.where(F.col("batch_date") == last)
    if before.count():
        as_of = batch.agg(F.max("staged_at")).collect()[0][0]
        applied = scd2_apply(before, batch.drop("staged_at", "batch_date"), as_of).dimension
        assert sorted(tuple(r) for r in applied.collect()) == sorted(tuple(r) for r in built.collect())
