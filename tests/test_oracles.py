"""Every job with DuckDB SQL stating its result agrees with DuckDB on the small scale and on
the odd tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from ledgerlake import jobs
from ledgerlake.plans import baskets, checks, incremental, model, profiling, reports
from oracle import compare

CASES = {
    "dim_customer": (jobs.dim_customer, model.DIM_CUSTOMER_ORACLE),
    "dim_customer_quarantine": (jobs.dim_customer_quarantine, model.DIM_CUSTOMER_QUARANTINE_ORACLE),
    "dim_product": (jobs.dim_product, model.DIM_PRODUCT_ORACLE),
    "dim_product_quarantine": (jobs.dim_product_quarantine, model.DIM_PRODUCT_QUARANTINE_ORACLE),
    "fact_order": (jobs.fact_order, model.FACT_ORDER_ORACLE),
    "fact_order_quarantine": (jobs.fact_order_quarantine, model.FACT_ORDER_QUARANTINE_ORACLE),
    "aggregate_profit": (jobs.aggregate_profit, model.AGGREGATE_PROFIT_ORACLE),
    "profit_by_year": (jobs.profit_by_year, reports.PROFIT_BY_YEAR_SQL),
    "profit_by_year_category": (jobs.profit_by_year_category, reports.PROFIT_BY_YEAR_CATEGORY_SQL),
    "profit_by_customer": (jobs.profit_by_customer, reports.PROFIT_BY_CUSTOMER_SQL),
    "profit_by_customer_year": (jobs.profit_by_customer_year, reports.PROFIT_BY_CUSTOMER_YEAR_SQL),
    "quarantine_summary": (jobs.quarantine_summary, reports.QUARANTINE_SUMMARY_SQL),
    "grand_total_profit": (jobs.grand_total_profit, reports.GRAND_TOTAL_PROFIT_SQL),
    "clean_customer_names": (jobs.clean_customer_names, profiling.CLEAN_CUSTOMER_NAMES_SQL),
    "clean_phones": (jobs.clean_phones, profiling.CLEAN_PHONES_SQL),
    "parse_order_dates": (jobs.parse_order_dates, profiling.PARSE_ORDER_DATES_SQL),
    "round_profit": (jobs.round_profit, profiling.ROUND_PROFIT_SQL),
    "duplicate_product_ids": (jobs.duplicate_product_ids, profiling.DUPLICATE_PRODUCT_IDS_SQL),
    "key_uniqueness_profile": (jobs.key_uniqueness_profile, profiling.KEY_UNIQUENESS_PROFILE_SQL),
    "orphan_lines_by_cause": (jobs.orphan_lines_by_cause, profiling.ORPHAN_LINES_BY_CAUSE_SQL),
    "late_lines_by_year": (jobs.late_lines_by_year, profiling.LATE_LINES_BY_YEAR_SQL),
    "bad_date_lines": (jobs.bad_date_lines, profiling.BAD_DATE_LINES_SQL),
    "profit_by_country": (jobs.profit_by_country, reports.PROFIT_BY_COUNTRY_SQL),
    "profit_by_segment_region": (jobs.profit_by_segment_region, reports.PROFIT_BY_SEGMENT_REGION_SQL),
    "loss_lines_by_category": (jobs.loss_lines_by_category, reports.LOSS_LINES_BY_CATEGORY_SQL),
    "top_customers_per_year": (jobs.top_customers_per_year, reports.TOP_CUSTOMERS_PER_YEAR_SQL),
    "profit_rollup_year_category": (jobs.profit_rollup_year_category, reports.PROFIT_ROLLUP_YEAR_CATEGORY_SQL),
    "profit_by_discount": (jobs.profit_by_discount, reports.PROFIT_BY_DISCOUNT_SQL),
    "ship_delay_by_mode": (jobs.ship_delay_by_mode, reports.SHIP_DELAY_BY_MODE_SQL),
    "customer_order_summary": (jobs.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    "monthly_profit": (jobs.monthly_profit, reports.MONTHLY_PROFIT_SQL),
    "category_profit_yoy": (jobs.category_profit_yoy, reports.CATEGORY_PROFIT_YOY_SQL),
    "order_totals": (jobs.order_totals, reports.ORDER_TOTALS_SQL),
    "dedup_redelivered_lines": (jobs.dedup_redelivered_lines, incremental.DEDUP_REDELIVERED_LINES_SQL),
    "latest_line_versions": (jobs.latest_line_versions, incremental.LATEST_LINE_VERSIONS_SQL),
    "merge_order_lines_incremental": (jobs.merge_order_lines_incremental, incremental.CURRENT_ORDER_LINES_SQL),
    "fact_order_year_overwrite": (jobs.fact_order_year_overwrite, incremental.FACT_ORDER_YEAR_OVERWRITE_SQL),
    "year_slice_profit_by_category": (jobs.year_slice_profit_by_category, reports.YEAR_SLICE_PROFIT_BY_CATEGORY_SQL),
    "profit_by_ship_mode_year": (jobs.profit_by_ship_mode_year, reports.PROFIT_BY_SHIP_MODE_YEAR_SQL),
    "customer_retention_by_year": (jobs.customer_retention_by_year, reports.CUSTOMER_RETENTION_BY_YEAR_SQL),
    "trim_string_columns": (jobs.trim_string_columns, model.TRIM_STRING_COLUMNS_SQL),
    "customer_standardized": (jobs.customer_standardized, model.CUSTOMER_STANDARDIZED_ORACLE),
    "dim_customer_clean_then_split": (jobs.dim_customer_clean_then_split, model.DIM_CUSTOMER_CLEAN_THEN_SPLIT_SQL),
    "dim_product_numeric_price": (jobs.dim_product_numeric_price, model.DIM_PRODUCT_NUMERIC_PRICE_SQL),
    "fact_order_standardized_keys": (jobs.fact_order_standardized_keys, model.FACT_ORDER_STANDARDIZED_KEYS_SQL),
    "product_price_spread": (jobs.product_price_spread, profiling.PRODUCT_PRICE_SPREAD_SQL),
    "profit_reconciliation": (jobs.profit_reconciliation, checks.PROFIT_RECONCILIATION_SQL),
    "stage_quality_report": (jobs.stage_quality_report, checks.STAGE_QUALITY_REPORT_SQL),
    "check_required_columns": (jobs.check_required_columns, checks.CHECK_REQUIRED_COLUMNS_SQL),
    "check_unique_keys": (jobs.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    "check_quarantine_contained": (jobs.check_quarantine_contained, checks.CHECK_QUARANTINE_CONTAINED_SQL),
    "customer_profit_curve": (jobs.customer_profit_curve, reports.CUSTOMER_PROFIT_CURVE_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "profit_restatement_by_year": (jobs.profit_restatement_by_year, incremental.PROFIT_RESTATEMENT_BY_YEAR_SQL),
    **{name: (getattr(jobs, name), sql) for name, sql in checks.FAMILY_SQL.items()},
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = os.path.join(data_root(), scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    problems = compare(job(spark, folder), folder, sql)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["fact_order", "orphan_lines_by_cause", "profit_by_segment_region"])
def test_shuffled_dimension_joins_match_sql(spark, monkeypatch, name):
    """With broadcasting switched off the split hot-key path gives the same rows."""
    from ledgerlake.operators import relational

    monkeypatch.setattr(relational, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(relational, "SKEW_SHARE", 0.02)
    folder = os.path.join(data_root(), "sf0.01")
    job, sql = CASES[name]
    problems = compare(job(spark, folder), folder, sql)
    assert not problems, "\n".join(problems)
