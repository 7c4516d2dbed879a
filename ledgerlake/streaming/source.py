"""Streaming sources for the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Order lines as landed: the typed feed plus its two landing columns.
ORDER_LINE_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("ship_date", StringType()),
        StructField("ship_mode", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("profit", DoubleType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def order_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files in ``folder``, oldest file
    first.  Files must land in ``loaded_at`` order for the load-order
    guarantees of the consumers to hold."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
