"""Change feed, key repair, as-of lookup, scores and raw documents, on small tables made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from starload.operators.joins import asof_lookup
from starload.operators.numbering import sum_before
from starload.plans import change_jobs
from starload.plans.fact_load import fact_changes
from starload.plans.store import WarehouseStore
from starload.plans.user_jobs import load_user_addresses
from starload.plans.warehouse import replay_from_source
from starload.sources.landed import stg_orders


@pytest.mark.parametrize("with_end", [True, False])
def test_asof_lookup_equals_a_search_through_all_versions(spark, with_end):
    rnd = random.Random(3)
    day = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=rnd.randrange(200))
    versions = [(rnd.choice("abc"), start, rnd.choice([start, start + dt.timedelta(days=rnd.randrange(90)), None]), n)
                for n in range(25) for start in [day()]]
    rows = [(n, rnd.choice(["a", "b", "c", "unknown", None]), rnd.choice([None, day(), day(), day()])) for n in range(400)]
    rows += rows[:3]
    found = asof_lookup(spark.createDataFrame(rows, "n int, k string, t timestamp_ntz"),
                        spark.createDataFrame(versions, "k string, s timestamp_ntz, e timestamp_ntz, sk int"),
                        "k", "k", F.col("t"), "s", "e" if with_end else None, ["sk"])

    def version_of(key, time):
        met = [v[1:] for v in versions if time and v[0] == key and v[1] <= time]
        if not met:
            return None
        start, end, sk = max(met, key=lambda v: (v[0], (v[1] or dt.datetime.min) if with_end else 0, v[2]))
        return None if with_end and end and end <= time else sk

    assert found.columns == ["n", "k", "t", "sk"]
    text = lambda pairs: sorted(map(str, pairs))
    assert text((r.n, r.sk) for r in found.collect()) == text((n, version_of(k, t)) for n, k, t in rows)


def test_sum_before_adds_up_all_earlier_rows(spark):
    amounts = {n: n * 7 % 11 for n in range(300)}
    got = sum_before(spark.createDataFrame(list(amounts.items()), "k int, a long").repartition(7), ["k"], "a", "s").collect()
    assert {r.k: r.s for r in got} == {k: sum(amounts[n] for n in range(k)) for k in amounts} and len(got) == 300


def test_the_feed_rebuilds_the_facts_and_is_read_by_run_date(spark, small_dir):
    run = replay_from_source(spark, small_dir)
    feed = change_jobs.record_changes(run.store, run.lines).collect()
    facts = {}
    for r in sorted(feed, key=lambda r: r.run_date):
        key, before = (r.order_id, r.order_line_nbr), facts.get((r.order_id, r.order_line_nbr))
        assert (r.change == "insert") == (before is None) and (before or [None] * 6)[3:5] == [r.old_quantity, r.old_unit_price]
        facts[key] = [r.date_id, r.customer_sk, r.product_sk, r.quantity, r.unit_price, (before[5] if before else 0) + r.amount_delta]
    assert sorted((*k, *v) for k, v in facts.items()) == sorted(tuple(r) for r in run.facts.collect())

    last = max(r.run_date for r in feed)
    week = change_jobs.changes_after(run.store, last - dt.timedelta(days=7))
    assert week.count() == sum(r.run_date > last - dt.timedelta(days=7) for r in feed) > 0
    assert len({f.split("run_date=")[1][:10] for f in week.inputFiles()}) <= 7
    latest = run.lines.where(F.col("batch_date") == F.lit(last))
    assert fact_changes(latest, stored=run.store.read("fact_orders")).isEmpty()  # the latest run once more


def test_unknown_keys_are_matched_only_if_one_known_key_fits(spark):
    known = spark.createDataFrame([("Ab",), ("x1",), ("X1",), ("É",)], "k string")
    staged = spark.createDataFrame([(" aB\n",), ("Ab",), ("x1 ",), ("x1",), ("é",), ("",), (None,), (" aB\n",)], "k string")
    got = {r.staged_key: (r.matches, r.known_key) for r in change_jobs.match_unknown_keys(staged, known).collect()}
    assert got == {" aB\n": (1, "Ab"), "x1 ": (2, None), "é": (0, None), "": (0, None)}


def test_a_second_key_repair_changes_no_fact(spark, small_dir):
    store = replay_from_source(spark, small_dir).store
    marks = store.read("etl_watermarks").collect()
    first = sorted(map(tuple, change_jobs.repair_order_keys(store, stg_orders(spark, small_dir)).collect()))
    facts = sorted(map(str, store.read("fact_orders").collect()))
    assert first and sorted(map(tuple, change_jobs.repair_order_keys(store, stg_orders(spark, small_dir)).collect())) == first
    assert sorted(map(str, store.read("fact_orders").collect())) == facts and store.read("recovered_lines").isEmpty()
    assert store.read("etl_watermarks").collect() == marks
    assert all(r.matches != 1 for r in store.read("unmatched_keys").collect())


def test_postcodes_keep_their_type_and_broken_documents_their_text(spark, tmp_path):
    # Made-up addresses, some deliberately incomplete, and a download that was cut off.
    homes = [{"street": {"number": 7, "name": "Via Roma "}, "city": "Rome", "country": "Italy", "postcode": 118},
             {"city": "Leeds", "country": None, "postcode": "LS1 4AP"}, {"country": "Peru", "postcode": "00118"}, {"country": "Chile"}]
    whole = json.dumps({"results": [{"location": h, "email": 1} for h in homes] + [{}]})
    documents = [(1, whole[:90]), (1, whole), (2, '{"results": null}'), (3, '{"results": []}'), (4, '{"error": "busy"}'), (5, "")]
    store = WarehouseStore(spark, str(tmp_path / "w"))
    got = load_user_addresses(store, spark.createDataFrame(documents, "response_id long, document string")).orderBy("pos").collect()
    assert [(r.response_id, r.pos, r.country, r.postcode, r.postcode_type) for r in got] == [
        (1, 0, "Italy", "118", "number"), (1, 1, None, "LS1 4AP", "string"), (1, 2, "Peru", "00118", "string"),
        (1, 3, "Chile", None, None), (1, 4, None, None, None)]
    assert (got[0].street_number, got[0].street_name) == (7, "Via Roma ")
    assert sorted(map(tuple, store.read("broken_responses").collect())) == [(1, whole[:90]), (5, "")]
    assert sorted(r.pos for r in store.read("users_without_country").collect()) == [1, 4]
