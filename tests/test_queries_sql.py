"""Every job with an SQL statement of its expected result returns what DuckDB computes from the same tables."""

import pytest

from conftest import assert_same
from starload.plans import dimension_jobs as dims
from starload.plans import fact_jobs as facts
from starload.plans import line_jobs as lines
from starload.plans import reports
from starload.plans import staging_jobs as staging
from starload.plans import user_jobs as users

CHEAP = [
    (staging.stage_order_batch, staging.STAGE_ORDER_BATCH_SQL),
    (staging.staging_reload, staging.STAGING_RELOAD_SQL),
    (staging.conform_order_staging, staging.CONFORM_ORDER_STAGING_SQL),
    (staging.staging_null_check, staging.STAGING_NULL_CHECK_SQL),
    (staging.duplicate_line_keys, staging.DUPLICATE_LINE_KEYS_SQL),
    (staging.staging_counts, staging.STAGING_COUNTS_SQL),
    (staging.batch_amount_summary, staging.BATCH_AMOUNT_SUMMARY_SQL),
    (staging.calendar_window, staging.CALENDAR_WINDOW_SQL),
    (staging.calendar_backfill, staging.CALENDAR_BACKFILL_SQL),
    (staging.date_series, staging.DATE_SERIES_SQL),
    (staging.order_date_keys, staging.ORDER_DATE_KEYS_SQL),
    (staging.order_date_parts, staging.ORDER_DATE_PARTS_SQL),
    (staging.parse_order_id_dates, staging.PARSE_ORDER_ID_DATES_SQL),
    (staging.staging_row_hash, staging.STAGING_ROW_HASH_SQL),
    (staging.batch_max_date_key, staging.BATCH_MAX_DATE_KEY_SQL),
    (staging.lines_after_watermark, staging.LINES_AFTER_WATERMARK_SQL),
    (staging.watermark_init, staging.WATERMARK_INIT_SQL),
    (staging.watermark_advance, staging.WATERMARK_ADVANCE_SQL),
    (staging.dedup_latest_lines, staging.DEDUP_LATEST_LINES_SQL),
    (staging.line_amounts, staging.LINE_AMOUNTS_SQL),
    (staging.correction_report, staging.CORRECTION_REPORT_SQL),
    (staging.batch_landing_profile, staging.BATCH_LANDING_PROFILE_SQL),
    (dims.product_dim_load, dims.PRODUCT_DIM_LOAD_SQL),
    (dims.product_feed_drift, dims.PRODUCT_FEED_DRIFT_SQL),
    (dims.customer_history_build, dims.CUSTOMER_HISTORY_BUILD_SQL),
    (dims.customer_dim_seed, dims.CUSTOMER_DIM_SEED_SQL),
    (dims.current_customers, dims.CURRENT_CUSTOMERS_SQL),
    (dims.customer_key_history, dims.CUSTOMER_KEY_HISTORY_SQL),
    (dims.country_moves, dims.COUNTRY_MOVES_SQL),
    (dims.customer_changes_by_batch, dims.CUSTOMER_CHANGES_BY_BATCH_SQL),
    (dims.seed_fact_lookup, dims.SEED_FACT_LOOKUP_SQL),
    (dims.changed_customers, dims.CHANGED_CUSTOMERS_SQL),
    (dims.new_customer_keys, dims.NEW_CUSTOMER_KEYS_SQL),
    (dims.scd2_apply_batch, dims.SCD2_APPLY_BATCH_SQL),
    (lines.resolve_order_keys, lines.RESOLVE_ORDER_KEYS_SQL),
    (lines.orphan_staged_keys, lines.ORPHAN_STAGED_KEYS_SQL),
    (lines.customer_as_of_order_date, lines.CUSTOMER_AS_OF_ORDER_DATE_SQL),
    (reports.revenue_by_year_country_category, reports.REVENUE_BY_YEAR_COUNTRY_CATEGORY_SQL),
    (users.user_record_count, users.USER_RECORD_COUNT_SQL),
    (users.users_per_country, users.USERS_PER_COUNTRY_SQL),
    (users.user_sample_names, users.USER_SAMPLE_NAMES_SQL),
    (users.users_json_to_csv, users.USERS_JSON_TO_CSV_SQL),
    (users.distinct_user_records, users.DISTINCT_USER_RECORDS_SQL),
    (facts.fact_upsert, facts.FACT_UPSERT_SQL),
    (dims.customer_dimension_rule_check, dims.CUSTOMER_DIMENSION_RULE_CHECK_SQL),
    (staging.late_arrival_profile, staging.LATE_ARRIVAL_PROFILE_SQL),
]

REPLAYED = [
    (facts.fact_load_replay, facts.FACT_LOAD_REPLAY_SQL),
    (facts.star_join_facts, facts.STAR_JOIN_FACTS_SQL),
    (facts.fact_listing, facts.FACT_LISTING_SQL),
    (facts.revenue_by_month_country, facts.REVENUE_BY_MONTH_COUNTRY_SQL),
    (facts.weekly_revenue, facts.WEEKLY_REVENUE_SQL),
    (facts.top_products_by_revenue, facts.TOP_PRODUCTS_BY_REVENUE_SQL),
    (facts.customer_revenue, facts.CUSTOMER_REVENUE_SQL),
    (facts.daily_fact_load, facts.DAILY_FACT_LOAD_SQL),
    (facts.fact_foreign_key_check, facts.FACT_FOREIGN_KEY_CHECK_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CHEAP + REPLAYED, ids=_id)
def test_matches_sql_on_small_tables(spark, small_dir, case):
    fn, sql = case
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("case", CHEAP + REPLAYED[:2], ids=_id)
def test_matches_sql_on_odd_rows(spark, odd_dir, case):
    fn, sql = case
    assert_same(fn(spark, odd_dir), odd_dir, sql)
