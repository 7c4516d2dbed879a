"""From feed files to stored raw tables: the files that validation accepts
become three tables under the feeds' own column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import column_name_collisions, normalize_col_name
from ledgerlake.operators.quality import literal_rows
from ledgerlake.plans.refresh import full_refresh
from ledgerlake.sources.landing import (
    accepted_files,
    landing_orders,
    landing_products,
    rejected_files,
    validate_landing_files,
)
from ledgerlake.sources.tables import SalesSources, read_table, staged, write_table
from ledgerlake.sources.workbook import workbook_rows

NAME_MAP_SCHEMA = "table_name string, position int, source_name string, normalized_name string, collides boolean"

RAW_TABLES = ("orders", "products", "customers")


def land_feeds(landing_files: DataFrame, customer_workbooks: DataFrame, warehouse: str) -> SalesSources:
    """Store the rejected files as ``landing_quarantine``, and give the raw
    tables of the accepted ones, parsed as they are read."""
    verdicts = staged(validate_landing_files(landing_files), "verdicts")
    write_table(rejected_files(landing_files, verdicts), warehouse, "landing_quarantine")
    accepted = accepted_files(landing_files, verdicts)
    return SalesSources(
        order_lines=landing_orders(accepted).drop("path"),
        product_catalog=landing_products(accepted).drop("path"),
        customer_sheet=workbook_rows(customer_workbooks).drop("path", "sheet_row"),
    )


def refresh_from_landing(
    spark: SparkSession, landing_files: DataFrame, customer_workbooks: DataFrame, warehouse: str
) -> DataFrame:
    """The full refresh, starting from feed files.  Its first three stages store
    the raw tables under their source column names."""
    return full_refresh(spark, land_feeds(landing_files, customer_workbooks, warehouse), warehouse)


def store_raw_tables(landing_files: DataFrame, customer_workbooks: DataFrame, warehouse: str) -> None:
    """Only the first three stages, without their gates."""
    sources = land_feeds(landing_files, customer_workbooks, warehouse)
    for name, df in zip(RAW_TABLES, (sources.orders, sources.product_catalog, sources.customer_sheet)):
        write_table(df, warehouse, name)


def normalize_column_names(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row per column of each stored raw table: its position, source name,
    the snake_case name it becomes, and whether that name collides."""
    rows = []
    for table in RAW_TABLES:
        names = read_table(spark, warehouse, table).columns
        for pos, (name, collides) in enumerate(zip(names, column_name_collisions(names)), start=1):
            rows.append((table, pos, name, normalize_col_name(name), collides))
    return literal_rows(spark, rows, NAME_MAP_SCHEMA)
