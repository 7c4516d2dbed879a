"""Readers for feed files on a shared file system, and the raw-table ingest.

These read files directly with Spark's JSON and CSV sources (one task per
multi-line JSON file; CSV files split by size).  The same feeds held as rows
of a landing table are parsed by ``ledgerlake.sources.landing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.sources.schemas import (
    CUSTOMERS_SOURCE_SCHEMA,
    ORDERS_SOURCE_SCHEMA,
    PRODUCTS_SOURCE_SCHEMA,
)
from ledgerlake.sources.tables import write_table


def scan_json(spark: SparkSession, path: str, schema: StructType = ORDERS_SOURCE_SCHEMA, mode: str = "PERMISSIVE") -> DataFrame:
    """Multi-line JSON documents (one array of objects per file) bound by
    field name to ``schema``; a missing or mistyped field is NULL."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", mode).json(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = PRODUCTS_SOURCE_SCHEMA,
    *,
    escape: str = '"',
    enforce_schema: bool = True,
) -> DataFrame:
    """CSV files with a header row, all text, bound by position to
    ``schema``.  Doubled quotes escape a quote; ``enforce_schema=False``
    makes Spark check each file's header against the schema instead."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", escape)
        .option("enforceSchema", enforce_schema)
        .csv(path)
    )


def scan_inferred(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """Files read without a declared schema, to see which columns they have
    (``json`` or ``csv``)."""
    if fmt == "json":
        return spark.read.option("multiLine", True).json(path)
    if fmt == "csv":
        return spark.read.option("header", True).option("escape", '"').csv(path)
    raise ValueError(f"unknown format {fmt!r}")


RAW_SCHEMAS = {
    "orders": ("json", ORDERS_SOURCE_SCHEMA),
    "products": ("csv", PRODUCTS_SOURCE_SCHEMA),
    "customers": ("xlsx", CUSTOMERS_SOURCE_SCHEMA),
}


def bronze_ingest(spark: SparkSession, name: str, path: str, warehouse: str) -> int:
    """Land one feed unchanged (source column names kept) as table ``name``
    (``orders``, ``products`` or ``customers``); return rows written."""
    fmt, schema = RAW_SCHEMAS[name]
    if fmt == "json":
        df = scan_json(spark, path, schema)
    elif fmt == "csv":
        df = scan_csv(spark, path, schema)
    else:
        from ledgerlake.sources.workbook import read_workbooks

        df = read_workbooks(spark, path, schema).drop("path")
    return write_table(df, warehouse, name)
