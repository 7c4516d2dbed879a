"""Declared schemas of the three sales feeds and the column lists of every
table the job builds."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# The order feed, one JSON object per order line, bound by field name.
ORDERS_SOURCE_SCHEMA = StructType(
    [
        StructField("Row ID", LongType()),
        StructField("Order ID", StringType()),
        StructField("Order Date", StringType()),
        StructField("Ship Date", StringType()),
        StructField("Ship Mode", StringType()),
        StructField("Customer ID", StringType()),
        StructField("Product ID", StringType()),
        StructField("Quantity", LongType()),
        StructField("Price", DoubleType()),
        StructField("Discount", DoubleType()),
        StructField("Profit", DoubleType()),
    ]
)

# The product CSV export, all text, bound by position.
PRODUCTS_SOURCE_SCHEMA = StructType(
    [
        StructField("Product ID", StringType()),
        StructField("Category", StringType()),
        StructField("Sub-Category", StringType()),
        StructField("Product Name", StringType()),
        StructField("State", StringType()),
        StructField("Price per product", StringType()),
    ]
)

# The customer workbook's first sheet, all text, bound by position.
CUSTOMERS_SOURCE_SCHEMA = StructType(
    [
        StructField("Customer ID", StringType()),
        StructField("Customer Name", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("address", StringType()),
        StructField("Segment", StringType()),
        StructField("Country", StringType()),
        StructField("City", StringType()),
        StructField("State", StringType()),
        StructField("Postal Code", StringType()),
        StructField("Region", StringType()),
    ]
)

ORDER_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "discount",
    "profit",
]
LANDING_COLUMNS = ["source_file", "loaded_at"]
ORDER_LINE_COLUMNS = ORDER_COLUMNS + LANDING_COLUMNS

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "address",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
]

PRODUCT_COLUMNS = [
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "state",
    "price_per_product",
]

FACT_COLUMNS = [
    "product_id",
    "customer_id",
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "quantity",
    "price",
    "discount",
    "profit",
    "year",
    "profit_rounded",
    "customer_name",
    "country",
    "category",
    "sub_category",
]

AGGREGATE_COLUMNS = ["year", "category", "sub_category", "customer_id", "customer_name", "total_profit"]

# Columns each source must have (extras allowed).
REQUIRED_SOURCE_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "customers": [
        "customer_id",
        "customer_name",
        "email",
        "segment",
        "country",
        "city",
        "state",
        "region",
    ],
    "products": ["product_id", "category", "sub_category", "product_name"],
}
