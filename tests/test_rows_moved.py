"""How often the jobs over the facts move their rows, and which rows they move."""

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from starload.plans.fact_jobs import write_changed_facts
from starload.plans.fact_load import classify_batches, fact_changes, facts_from_loads, facts_of_marked, lost_corrections, mark_loads
from starload.plans.warehouse import append_fact_rows, replay_from_source
from starload.sources.landed import stg_orders


@pytest.fixture(scope="module")
def replay(spark, small_dir):
    return replay_from_source(spark, small_dir)


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line and "BroadcastExchange" not in line]


def test_natural_keys_leave_the_lines_once_they_are_matched(replay):
    known = F.col("product_sk").isNotNull(), F.col("customer_sk").isNotNull()
    assert replay.lines.where(known[0] & F.col("product_sku").isNotNull() | known[1] & F.col("customer_nk").isNotNull()).isEmpty()
    unknown = replay.lines.where("status = 'unknown_key'")
    assert not unknown.where("product_sku is not null").isEmpty() and not unknown.where("customer_nk is not null").isEmpty()


def test_a_load_deals_its_lines_once_by_order(replay, spark, small_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many customers
    try:
        dealt = shuffles(mark_loads(classify_batches(stg_orders(spark, small_dir), replay.versions, replay.products, 0)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(order_id" in dealt[0] and "REPARTITION_BY_COL" in dealt[0]
    assert not any("order_line_nbr" in line for line in dealt)


def test_stored_lines_give_the_facts_without_moving(replay):
    facts = facts_of_marked(replay.lines)
    assert shuffles(facts) == []
    assert not replay.lines.where("first_load is not null").isEmpty()
    assert rows_of(facts) == rows_of(facts_from_loads(replay.lines))


def test_changes_and_lost_corrections_deal_lines_in_ranges_of_their_keys(replay):
    for job in (fact_changes(replay.lines), lost_corrections(replay.lines, replay.facts)):
        dealt = [line for line in shuffles(job) if "order_line_nbr" in line]
        assert "rangepartitioning(order_id" in dealt[-1]


def test_recovery_resolves_only_lines_that_differ_from_their_fact(replay, spark, small_dir):
    rows = replay.facts.limit(50).collect()
    changed = [r.order_line_nbr for r in rows[:3]]
    lines = spark.createDataFrame(rows, replay.facts.schema).withColumn(
        "quantity", F.when(F.col("order_id").isin([r.order_id for r in rows[:3]]) & F.col("order_line_nbr").isin(changed),
                           F.col("quantity") + 1).otherwise(F.col("quantity")))
    seen = []

    def resolve(found):
        seen.extend(found.collect())
        return found

    facts = write_changed_facts(replay.store, lines, replay.facts.columns[2:], resolve)
    assert 3 <= len(seen) < 50 and all(r.quantity == r.fact.quantity + 1 for r in seen)
    assert facts.where("recovery = 'corrected'").count() == len(seen) and facts.count() == replay.facts.count()


def test_new_facts_are_written_beside_the_stored_ones(replay):
    before = set(replay.store.read("fact_orders").inputFiles())
    count = replay.store.read("fact_orders").count()
    new = replay.store.read("fact_orders").limit(5).withColumn("order_id", F.concat(F.lit("new-"), "order_id"))
    append_fact_rows(replay.store, new)
    now = replay.store.read("fact_orders")
    assert before < set(now.inputFiles()) and now.count() == count + 5
