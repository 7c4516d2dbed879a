"""Landed JSON and CSV files: parsing, profiling and validation.

The file contents below are made up for the test, including a file cut off
mid-object, quoted numbers, a word for a number and swapped CSV columns."""

from __future__ import annotations

import datetime as dt

from ledgerlake.sources.landing import (
    accepted_files,
    infer_landing_columns,
    landing_orders,
    landing_products,
    validate_landing_files,
)

GOOD_JSON = """[
  {"Row ID": 1, "Order ID": "OR-1", "Order Date": "1/2/2016", "Ship Date": "3/2/2016", "Ship Mode": "Same Day",
   "Customer ID": "CU-1", "Product ID": "P-1", "Quantity": 2, "Price": 10.5, "Discount": 0.0, "Profit": 1.25},
  {"Row ID": 2, "Order ID": "OR-1", "Order Date": "1/2/2016", "Ship Date": "3/2/2016", "Ship Mode": "Same Day",
   "Customer ID": null, "Product ID": "P-2", "Quantity": "two", "Price": "12.5", "Discount": 0.1, "Extra": 1}
]
"""
CUT_JSON = '[\n  {"Row ID": 3, "Order ID": "OR-2", "Order Da'
GOOD_CSV = (
    "Product ID,Category,Sub-Category,Product Name,State,Price per product\r\n"
    'P-1,Furniture,Chairs,"Chair, 26"" wide",Texas,12.50\r\n'
    "\r\n"
    "P-2,Technology,Phones,Phone,Ohio,$15.00\r\n"
)
SWAPPED_CSV = (
    "Product ID,Category,Sub-Category,Product Name,Price per product,State\n"
    "P-3,Office Supplies,Paper,Paper,2.10,Utah\n"
    "P-4,Office Supplies,Paper,Paper,only,five\n"
)


def landing(spark):
    when = dt.datetime(2016, 2, 4, tzinfo=dt.timezone.utc)
    rows = [
        ("landing/orders/a.json", "json", GOOD_JSON),
        ("landing/orders/b.json", "json", CUT_JSON),
        ("landing/products/a.csv", "csv", GOOD_CSV),
        ("landing/products/b.csv", "csv", SWAPPED_CSV),
    ]
    data = [(p, f, c, len(c.encode()), when) for p, f, c in rows]
    return spark.createDataFrame(data, "path string, format string, content string, size_bytes bigint, modified_at timestamp")


def test_orders_bind_by_name_and_null_bad_values(spark):
    orders = {r["Row ID"]: r for r in landing_orders(landing(spark)).collect()}
    assert set(orders) == {1, 2}
    assert orders[1]["Profit"] == 1.25 and orders[1]["Quantity"] == 2
    assert orders[2]["Quantity"] is None and orders[2]["Price"] is None and orders[2]["Customer ID"] is None


def test_products_by_position_and_by_header(spark):
    by_pos = {r["Product ID"]: r for r in landing_products(landing(spark)).collect()}
    assert by_pos["P-1"]["Product Name"] == 'Chair, 26" wide'
    assert by_pos["P-3"]["State"] == "2.10"
    by_header = {r["Product ID"]: r for r in landing_products(landing(spark), bind="header").collect()}
    assert by_header["P-3"]["State"] == "Utah" and by_header["P-3"]["Price per product"] == "2.10"
    assert len(by_pos) == 4


def test_validation_verdicts(spark):
    verdicts = {r.path: r for r in validate_landing_files(landing(spark)).collect()}
    a = verdicts["landing/orders/a.json"]
    assert (a.parses, a.records, a.status) == (True, 2, "warn")
    # Quantity "two" and Price "12.5" are mistyped; the second object lacks Profit.
    assert a.bad_values == 3
    b = verdicts["landing/orders/b.json"]
    assert (b.parses, b.records, b.status) == (False, 0, "rejected")
    c = verdicts["landing/products/a.csv"]
    assert (c.records, c.bad_values, c.header_ok, c.status) == (2, 0, True, "ok")
    d = verdicts["landing/products/b.csv"]
    assert (d.records, d.header_ok, d.status) == (2, False, "warn")
    kept = {r.path for r in accepted_files(landing(spark), validate_landing_files(landing(spark))).collect()}
    assert "landing/orders/b.json" not in kept and len(kept) == 3


def test_infer_columns(spark):
    cols = infer_landing_columns(landing(spark)).collect()
    json_a = {r.column_name for r in cols if r.path == "landing/orders/a.json"}
    assert "Extra" in json_a and "Profit" in json_a
    assert [r.column_name for r in cols if r.path == "landing/orders/b.json"] == [None]
    swapped = sorted((r.position, r.column_name) for r in cols if r.path == "landing/products/b.csv")
    assert swapped[4] == (5, "Price per product")


def test_only_one_complete_array_is_a_json_file(spark):
    from pyspark.sql import functions as F

    from ledgerlake.sources.landing import json_parses

    one = '[{"Row ID": 1}]'
    broken = [f"{one} junk", one + one, f"{one}, {one}", f'{one}, "b": []', f"{one}] [{one}", one[:-1], '{"a": 1}', "", None]
    rows = spark.createDataFrame([(t,) for t in [one, f" {one}\n", "[]", *broken]], "content string")
    assert [r[0] for r in rows.select(json_parses(F.col("content"))).collect()] == [True] * 3 + [False] * len(broken)
