"""Runnable jobs: each takes a Spark session and the folder holding the
source tables (``order_lines``, ``customer_sheet``, ``product_catalog``,
``landing_files`` as Parquet) and returns the job's result as a DataFrame.

Jobs that store tables write them under a fresh folder inside the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import approx, baskets, checks, daily, erasure, forecast, history, incremental, ingest, model, profiling, reports
from ledgerlake.plans.refresh import ModelOptions, store_tables
from ledgerlake.plans.refresh import full_refresh as run_full_refresh
from ledgerlake.sources import landing
from ledgerlake.sources.tables import load_sources, new_work_dir, read_source, read_table, write_table
from ledgerlake.sources.workbook import workbook_cells

LOG = logging.getLogger("ledgerlake")


def sales_model(spark: SparkSession, source_dir: str, **options) -> model.SalesModel:
    return model.SalesModel(load_sources(spark, source_dir), **options)


class ModelTableMap(Mapping):
    """The model's tables by name, each built only when a rule reads it."""

    ATTRIBUTES = {
        "orders": "orders",
        "dim_customer": "dim_customer",
        "dim_customer_quarantine": "dim_customer_quarantine",
        "dim_product": "dim_product",
        "dim_product_quarantine": "dim_product_quarantine",
        "fact_order": "fact_order",
        "fact_order_quarantine": "fact_order_quarantine",
        "aggregate_profit": "aggregate_profit",
    }

    def __init__(self, m: model.SalesModel):
        self.model = m

    def __getitem__(self, name: str) -> DataFrame:
        if name == "customers":
            return self.model.sources.customer_sheet
        if name == "products":
            return self.model.sources.product_catalog
        return getattr(self.model, self.ATTRIBUTES[name])

    def __iter__(self):
        return iter(["orders", "customers", "products", *list(self.ATTRIBUTES)[1:]])

    def __len__(self) -> int:
        return len(self.ATTRIBUTES) + 2


def model_tables(m: model.SalesModel) -> checks.ModelTables:
    return ModelTableMap(m)


# ------------------------------------------------------------------ tables


# These jobs store their tables in ``warehouse``, replacing earlier contents, and
# return what was stored.  Without one they take a fresh folder.


def _stored(spark: SparkSession, source_dir: str, warehouse: str | None, *tables: str, **options) -> DataFrame:
    """Store ``tables`` and return the first."""
    target = warehouse or new_work_dir(spark, tables[0])
    return store_tables(spark, load_sources(spark, source_dir), target, tables, ModelOptions(**options)).read(tables[0])


def dim_customer(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_customer")


def dim_customer_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_customer_quarantine")


def dim_customer_clean_then_split(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_customer", clean_then_split=True)


def dim_product(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_product")


def dim_product_numeric_price(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_product", price_order=model.NUMERIC_PRICE_ORDER)


def dim_product_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "dim_product_quarantine")


def fact_order(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "fact_order", "fact_order_quarantine")


def fact_order_standardized_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_model(spark, source_dir, standardize_keys=True).fact_order


def fact_order_quarantine(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "fact_order_quarantine")


def aggregate_profit(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    return _stored(spark, source_dir, warehouse, "aggregate_profit")


# ----------------------------------------------------------------- reports


def profit_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year(sales_model(spark, source_dir).typed_lines)


def profit_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_year_category(sales_model(spark, source_dir).fact_order)


def profit_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer(sales_model(spark, source_dir).customer_lines)


def profit_by_customer_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_customer_year(sales_model(spark, source_dir).customer_lines)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sales_model(spark, source_dir)
    return reports.quarantine_summary(m.dim_customer_quarantine, m.dim_product_quarantine, m.fact_order_quarantine)


def grand_total_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.grand_total_profit(load_sources(spark, source_dir).order_lines)


def profit_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sales_model(spark, source_dir)
    return reports.profit_reconciliation(m.fact_order, m.aggregate_profit)


def profit_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_country(sales_model(spark, source_dir).customer_lines)


def profit_by_segment_region(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sales_model(spark, source_dir)
    return reports.profit_by_segment_region(m.orders, m.dim_customer, m.sources.customer_sheet)


def loss_lines_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.loss_lines_by_category(sales_model(spark, source_dir).fact_order)


def top_customers_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_per_year(sales_model(spark, source_dir).fact_order)


def profit_rollup_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_rollup_year_category(sales_model(spark, source_dir).fact_order)


def profit_by_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_discount(load_sources(spark, source_dir).order_lines)


def ship_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ship_delay_by_mode(load_sources(spark, source_dir).order_lines)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_order_summary(sales_model(spark, source_dir).fact_order)


def monthly_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_profit(load_sources(spark, source_dir).order_lines)


def category_profit_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_profit_yoy(sales_model(spark, source_dir).fact_order)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(load_sources(spark, source_dir).order_lines)


# ---------------------------------------------------------------- profiles


def trim_string_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.trim_customer_sheet(load_sources(spark, source_dir).customer_sheet)


def customer_standardized(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.customers_with_blank_flag(load_sources(spark, source_dir).customer_sheet)


def clean_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.clean_customer_names(load_sources(spark, source_dir).customer_sheet)


def clean_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.clean_phones(load_sources(spark, source_dir).customer_sheet)


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.parse_order_dates(load_sources(spark, source_dir).order_lines)


def round_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.round_profit(load_sources(spark, source_dir).order_lines)


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_product_ids(load_sources(spark, source_dir).product_catalog)


def key_uniqueness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = load_sources(spark, source_dir)
    return profiling.key_uniqueness_profile(s.order_lines, s.customer_sheet, s.product_catalog)


def product_price_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.product_price_spread(load_sources(spark, source_dir).product_catalog)


def orphan_lines_by_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sales_model(spark, source_dir)
    return profiling.orphan_lines_by_cause(
        m.orders,
        m.dim_customer,
        m.dim_product,
        customer_bound=m.sources.customer_sheet,
        product_bound=m.sources.product_catalog,
    )


def late_lines_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.late_lines_by_year(load_sources(spark, source_dir).order_lines)


def bad_date_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.bad_date_lines(load_sources(spark, source_dir).order_lines)


# ------------------------------------------------------------ quality rules


def _tables(spark: SparkSession, source_dir: str) -> checks.ModelTables:
    return model_tables(sales_model(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_required_columns(spark, _tables(spark, source_dir))


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_not_empty")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_not_null")


def check_not_blank_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_not_blank_names")


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_unique_keys(_tables(spark, source_dir))


def check_name_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_name_patterns")


def check_phone_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_phone_values")


def check_canonical_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_canonical_values")


def check_ship_after_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_ship_after_order")


def check_derived_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_derived_columns")


def check_expected_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.family_report(_tables(spark, source_dir), "check_expected_presence")


def check_quarantine_contained(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.check_quarantine_contained(_tables(spark, source_dir))


def stage_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    m = sales_model(spark, source_dir, materialize_fact=True)
    reconciliation = reports.profit_reconciliation(m.fact_order, m.aggregate_profit)
    return checks.stage_quality_report(spark, model_tables(m), reconciliation)


# ----------------------------------------------------------------- refresh


def full_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all ten tables in ``warehouse`` (a fresh folder if none is named)."""
    return run_full_refresh(spark, load_sources(spark, source_dir), warehouse or new_work_dir(spark, "full_refresh"))


def check_tables_exist(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Whether a refresh left every table behind.  Without a ``warehouse`` to
    look at, a refresh into an empty one comes first."""
    if warehouse is None:
        warehouse = new_work_dir(spark, "full_refresh")
        full_refresh(spark, source_dir, warehouse)
    return checks.check_tables_exist(spark, warehouse)


def insights_from_store(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The five reports, read from the tables stored in ``warehouse``.  Without
    one, the jobs that store these tables run first."""
    if warehouse is None:
        warehouse = new_work_dir(spark, "insights")
        tables = [name for name, _ in reports.QUARANTINE_LABELS if name != "fact_order_quarantine"]
        store_tables(spark, load_sources(spark, source_dir), warehouse, [*tables, "fact_order", "fact_order_quarantine"])
    return reports.insights_from_store(spark, warehouse)


# ----------------------------------------------------------------- landing


def _landing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landing_files")


def _workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "customer_workbooks")


def refresh_from_landing(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild all ten tables from the landed feed files."""
    target = warehouse or new_work_dir(spark, "landing_refresh")
    return ingest.refresh_from_landing(spark, _landing(spark, source_dir), _workbooks(spark, source_dir), target)


def normalize_column_names(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The snake_case name of every column of the raw tables in ``warehouse``;
    without one, the feed files are landed first."""
    if warehouse is None:
        warehouse = new_work_dir(spark, "raw_tables")
        ingest.store_raw_tables(_landing(spark, source_dir), _workbooks(spark, source_dir), warehouse)
    return ingest.normalize_column_names(spark, warehouse)


def decode_workbook_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell of the customer workbooks with the text that ingest lands."""
    return workbook_cells(_workbooks(spark, source_dir))


def customer_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every version of each customer across the workbooks, stored as a table."""
    target = warehouse or new_work_dir(spark, "customer_history")
    versions = history.customer_history(history.customer_snapshots(_workbooks(spark, source_dir)))
    write_table(versions, target, "customer_history")
    return read_table(spark, target, "customer_history")


def fact_order_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the customer's details as they were on the order date."""
    lines = load_sources(spark, source_dir).order_lines
    return history.lines_with_customer_versions(lines, customer_history(spark, source_dir))


def infer_landing_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.infer_landing_columns(_landing(spark, source_dir))


def landing_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate every landed file, then store accepted and rejected files
    apart so only accepted ones feed ingestion."""
    files = _landing(spark, source_dir)
    verdicts = landing.validate_landing_files(files)
    landing.route_landing_files(files, verdicts, new_work_dir(spark, "landing"))
    return verdicts


# -------------------------------------------------------------- incremental


def dedup_redelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.dedup_redelivered_lines(load_sources(spark, source_dir).order_lines)


def latest_line_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of each line; lines without a row id are left
    out, and how many is logged."""
    lines = load_sources(spark, source_dir).order_lines
    left_out = lines.where(F.col("row_id").isNull()).count()
    LOG.info("latest_line_versions: %d order lines without a row id left out", left_out)
    return incremental.latest_line_versions(lines)


def merge_order_lines_incremental(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the order feed's load days into the orders table stored in
    ``warehouse``, where a later run goes on with the days that are due (a
    fresh folder when none is named).  A year's worth of due days is merged at
    once, which gives the same table as day by day."""
    lines = load_sources(spark, source_dir).order_lines
    return incremental.apply_batches(spark, lines, warehouse or new_work_dir(spark, "orders_merge"), days_per_merge=366)


def refresh_incremental(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, days_per_run: int = 3660
) -> DataFrame:
    """Bring the model stored in ``warehouse`` up to date with the order lines
    and customer workbooks that have arrived since, and return its profit
    roll-up.  A daily run has one day to apply; a first load takes up to
    ``days_per_run`` days at once, as each step rewrites the years it touches."""
    store = daily.DailyModel(spark, warehouse or new_work_dir(spark, "daily_model"))
    return store.apply(load_sources(spark, source_dir), _workbooks(spark, source_dir), days_per_run)


def erase_customers(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, customer_ids: DataFrame | None = None
) -> DataFrame:
    """Erase customers from the tables stored in ``warehouse`` (built first when
    none is named): those in ``customer_ids``, else all without an order since 2016."""
    sources = load_sources(spark, source_dir)
    if warehouse is None:
        warehouse = new_work_dir(spark, "erasure")
        store_tables(spark, sources, warehouse, ["dim_product", *erasure.TABLES])
    if customer_ids is None:
        customer_ids = erasure.inactive_customers(sources.order_lines, dt.date(2016, 1, 1))
    return erasure.erase_customers(spark, warehouse, customer_ids)


def loss_risk_by_line(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """The chance of a loss for each order line of ``year``, learned from earlier years."""
    sources = load_sources(spark, source_dir)
    return forecast.loss_risk_by_line(sources.order_lines, sources.product_catalog, year)


def fact_order_year_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    cutoff = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
    return incremental.fact_order_year_overwrite(spark, load_sources(spark, source_dir), new_work_dir(spark, "fact_years"), cutoff)


def year_slice_profit_by_category(spark: SparkSession, source_dir: str, year: int = 2016) -> DataFrame:
    """Store the fact by year, then report one year from its partition only."""
    target = incremental.store_fact(spark, load_sources(spark, source_dir), new_work_dir(spark, "fact_slice"))
    return reports.year_slice_profit_by_category(spark.read.parquet(target), year)


# ------------------------------------------------------------- approximate


def approx_distinct_customers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_year(load_sources(spark, source_dir).order_lines)


def approx_profit_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_profit_quantiles_by_category(sales_model(spark, source_dir).fact_order)


def frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.frequent_products(load_sources(spark, source_dir).order_lines)


def ingest_orders_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw orders table from the landed JSON files (validated files only)."""
    files = _landing(spark, source_dir)
    return landing.landing_orders(landing.accepted_files(files, landing.validate_landing_files(files)))


def ingest_products_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw products table from the landed CSV files, bound by position."""
    files = _landing(spark, source_dir)
    return landing.landing_products(landing.accepted_files(files, landing.validate_landing_files(files)))


def profit_by_ship_mode_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_by_ship_mode_year(load_sources(spark, source_dir).order_lines)


def customer_retention_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_retention_by_year(sales_model(spark, source_dir).fact_order)


def customer_profit_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_profit_curve(sales_model(spark, source_dir).customer_lines)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(load_sources(spark, source_dir).order_lines)


def profit_restatement_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental.profit_restatement_by_year(load_sources(spark, source_dir).order_lines)
