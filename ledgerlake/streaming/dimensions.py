"""Dimensions stored once for streams that look attributes up in them, with the
keys that are hot among the order lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.quality import literal_rows
from ledgerlake.operators.relational import SKEW_SHARE, hot_keys
from ledgerlake.sources.tables import read_table, write_table

HOT_KEYS = "hot_keys"


@dataclass(frozen=True)
class FixedDimensions:
    """Both dimensions as stored, and the share of lines of each hot key."""

    customers: DataFrame
    products: DataFrame
    hot: dict[str, dict[str, float]]


def store_dimensions(
    spark: SparkSession, warehouse: str, customers: DataFrame, products: DataFrame, lines: DataFrame
) -> FixedDimensions:
    """Store the dimensions and the keys that are hot in ``lines``, the order
    lines known so far.  A stream can't count its own lines before it joins them."""
    write_table(customers, warehouse, "dim_customer")
    write_table(products, warehouse, "dim_product")
    found = [(key, *hot) for key in ("customer_id", "product_id") for hot in hot_keys(lines, key, SKEW_SHARE).items()]
    write_table(literal_rows(spark, found, "key string, value string, share double"), warehouse, HOT_KEYS)
    return read_dimensions(spark, warehouse)


def read_dimensions(spark: SparkSession, warehouse: str) -> FixedDimensions:
    hot: dict[str, dict[str, float]] = {"customer_id": {}, "product_id": {}}
    for row in read_table(spark, warehouse, HOT_KEYS).collect():
        hot[row.key][row.value] = row.share
    return FixedDimensions(read_table(spark, warehouse, "dim_customer"), read_table(spark, warehouse, "dim_product"), hot)
