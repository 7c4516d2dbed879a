"""File readers agree with the landing-table parsers on the same content.

The file contents are made up for the test, with a quoted number, a missing
field, a doubled quote inside a quoted field and an empty line."""

from __future__ import annotations

import datetime as dt
import os

from ledgerlake.sources.files import bronze_ingest, scan_csv, scan_inferred, scan_json
from ledgerlake.sources.landing import landing_orders, landing_products
from ledgerlake.sources.tables import read_table

ORDERS = """[
  {"Row ID": 1, "Order ID": "OR-1", "Order Date": "1/2/2016", "Ship Date": "3/2/2016", "Ship Mode": "Same Day",
   "Customer ID": "CU-1", "Product ID": "P-1", "Quantity": 2, "Price": 10.5, "Discount": 0.0, "Profit": 1.25},
  {"Row ID": 2, "Order ID": "OR-1", "Order Date": "1/2/2016", "Ship Date": "3/2/2016", "Ship Mode": "Same Day",
   "Customer ID": "CU-2", "Product ID": "P-2", "Quantity": 1, "Price": "12.5", "Discount": 0.1}
]
"""
PRODUCTS = (
    "Product ID,Category,Sub-Category,Product Name,State,Price per product\n"
    'P-1,Furniture,Chairs,"Chair, 26"" wide",Texas,12.50\n'
    "\n"
    "P-2,Technology,Phones,Phone,Ohio,$15.00\n"
)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def landing_of(spark, rows):
    when = dt.datetime(2016, 2, 4, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(p, f, c, len(c), when) for p, f, c in rows],
        "path string, format string, content string, size_bytes bigint, modified_at timestamp",
    )


def test_json_reader_matches_landing_parser(spark, scratch):
    write(os.path.join(scratch, "orders"), "a.json", ORDERS)
    from_files = sorted(tuple(r) for r in scan_json(spark, os.path.join(scratch, "orders")).collect())
    from_rows = sorted(
        tuple(r) for r in landing_orders(landing_of(spark, [("a", "json", ORDERS)])).drop("path").collect()
    )
    assert from_files == from_rows
    assert len(from_files) == 2


def test_csv_reader_matches_landing_parser(spark, scratch):
    write(os.path.join(scratch, "products"), "a.csv", PRODUCTS)
    from_files = sorted(tuple(r) for r in scan_csv(spark, os.path.join(scratch, "products")).collect())
    from_rows = sorted(
        tuple(r) for r in landing_products(landing_of(spark, [("a", "csv", PRODUCTS)])).drop("path").collect()
    )
    assert from_files == from_rows
    assert ("P-1", "Furniture", "Chairs", 'Chair, 26" wide', "Texas", "12.50") in from_files


def test_inferred_columns_and_bronze_ingest(spark, scratch):
    write(os.path.join(scratch, "orders"), "a.json", ORDERS)
    assert "Profit" in scan_inferred(spark, os.path.join(scratch, "orders"), "json").columns
    rows = bronze_ingest(spark, "orders", os.path.join(scratch, "orders"), os.path.join(scratch, "wh"))
    stored = read_table(spark, os.path.join(scratch, "wh"), "orders")
    assert rows == 2 and stored.columns[0] == "Row ID"
