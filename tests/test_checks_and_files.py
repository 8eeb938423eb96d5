import datetime as dt

import pytest
from pyspark.sql import types as T

from starload.operators.quality import QualityCheckError, check_intervals, require_empty
from starload.operators.scd2 import OPEN_END
from starload.plans.user_jobs import flatten_users, user_records
from starload.sources.files import json_scan, json_sink

DIM = ("customer_sk bigint, customer_nk string, effective_start timestamp_ntz, effective_end timestamp_ntz, "
       "is_current boolean")
T0, T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)


def test_interval_check_passes_clean_history(spark):
    dim = spark.createDataFrame([(1, "C1", T0, T1, False), (2, "C1", T1, OPEN_END, True)], DIM)
    assert check_intervals(dim, "customer_nk").count() == 0


@pytest.mark.parametrize("rows,bad", [
    ([(1, "C1", T0, T2, False), (2, "C1", T1, OPEN_END, True)], {2}),          # overlap
    ([(1, "C1", T1, T0, False), (2, "C1", T1, OPEN_END, True)], {1}),          # ends before it starts
    ([(1, "C1", T0, OPEN_END, True), (2, "C1", T1, OPEN_END, True)], {1, 2}),  # two current versions
    ([(1, "C1", T0, T1, False)], {1}),                                          # no current version
])
def test_interval_check_flags_injected_faults(spark, rows, bad):
    dim = spark.createDataFrame(rows, DIM)
    flagged = check_intervals(dim, "customer_nk")
    assert {r.customer_sk for r in flagged.collect()} >= bad
    with pytest.raises(QualityCheckError):
        require_empty(flagged, "type-2 rules")


USERS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("name", T.StructType([T.StructField("title", T.StringType()),
                                            T.StructField("first", T.StringType()),
                                            T.StructField("last", T.StringType())])),
        T.StructField("location", T.StructType([T.StructField("country", T.StringType()),
                                                T.StructField("postcode", T.StringType())])),
        T.StructField("email", T.StringType()),
    ]))),
])


def test_json_round_trip_keeps_nesting_nulls_and_unicode(spark, tmp_path):
    # Made-up people records for the test: a mixed-type postcode, non-ASCII text,
    # an empty string beside a null, a missing name and a failed (null) response.
    rows = [(1, T0, [(("Ms", "Zoë", "Ünal "), ("Türkiye", "34000"), "z@x"),
                     (None, ("", "N1 9GU"), None)]),
            (2, T1, None), (3, T2, [])]
    df = spark.createDataFrame(rows, USERS)
    out = str(tmp_path / "raw")
    json_sink(df, out)
    back = json_scan(spark, out, USERS)
    assert sorted(back.collect(), key=lambda r: r.response_id) == sorted(df.collect(), key=lambda r: r.response_id)
    flat = sorted(tuple(r) for r in flatten_users(user_records(back)).collect())
    assert flat == [(1, 0, "Zoë", "Ünal ", "Türkiye", "z@x"), (1, 1, None, None, "", None)]
