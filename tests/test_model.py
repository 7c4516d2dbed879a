"""Dimension, fact and roll-up semantics on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.plans import model
from ledgerlake.sources.schemas import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS

CUSTOMER_DDL = ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)
PRODUCT_DDL = ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)
ORDER_DDL = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, product_id string, quantity bigint, price double, discount double, profit double"
)


def customers(spark, rows):
    full = [tuple(r) + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, CUSTOMER_DDL)


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_DDL)


def test_customer_split_is_disjoint_and_complete(spark):
    # Names made up for the test.
    sheet = customers(
        spark,
        [
            (" cu-1 ", "Ann Lee", "a@x", "#ERROR!", "1 Main\nSt"),
            ("CU-1", "Ann Lee", "a@x", "555-1", "1 Main St"),
            ("CU-2", None),
            ("CU-3", "   "),
            ("CU-4", "\t"),
            ("CU-5", "123"),
            (None, "Nobody"),
            (None, "Nobody Else"),
        ],
    )
    dim = model.dim_customer(sheet)
    quarantine = model.dim_customer_quarantine(sheet)
    kept = model.clean_customers(sheet)
    assert quarantine.count() + kept.count() == sheet.count()
    assert sorted(r.customer_id for r in quarantine.collect()) == ["CU-2", "CU-3"]
    by_id = {r.customer_id: r for r in dim.collect()}
    assert set(by_id) == {"CU-1", "CU-4", "CU-5", None}
    # The smaller cleaned row of the repeated id wins: its phone became NULL.
    assert by_id["CU-1"].phone is None and by_id["CU-1"].address == "1 Main St"
    assert by_id["CU-4"].customer_name == ""
    assert by_id["CU-5"].customer_name == ""
    assert dim.columns == CUSTOMER_COLUMNS


def test_clean_then_split_removes_names_emptied_by_cleaning(spark):
    sheet = customers(spark, [("CU-4", "\t"), ("CU-5", "123"), ("CU-6", "Bo")])
    dim = model.dim_customer(sheet, clean_then_split=True)
    assert [r.customer_id for r in dim.collect()] == ["CU-6"]
    q = model.dim_customer_quarantine(sheet, clean_then_split=True)
    assert sorted(r.customer_id for r in q.collect()) == ["CU-4", "CU-5"]


def test_product_winner_is_text_order_and_nulls_pass_through(spark):
    cat = products(
        spark,
        [
            ("P1", "Furniture", "Chairs", "Chair", "A", "20"),
            ("P1", "Furniture", "Chairs", "Chair", "B", "100"),
            ("P2", "Technology", "Phones", "Phone", "A", "5"),
            ("P2", "Technology", "Phones", "Phone", "B", None),
            ("P3", "Furniture ", "Tables", "Table", "A", "$9"),
            (None, "Furniture", "Tables", "Table", "A", "1"),
            (None, "Furniture", "Tables", "Table", "B", "2"),
            (" P4", "Office Supplies", "Paper", "Paper", "A", "1"),
            ("P4 ", "Office Supplies", "Paper", "Paper", "B", "1"),
        ],
    )
    dim = {(r.product_id, r.state): r for r in model.dim_product(cat).collect()}
    assert ("P1", "B") in dim  # '100' < '20' as text
    assert ("P2", "B") in dim  # NULL price is smallest
    assert dim[("P3", "A")].category == "Furniture"
    assert sum(1 for k in dim if k[0] is None) == 2
    assert sum(1 for k in dim if k[0] == "P4") == 1
    numeric = {(r.product_id, r.state) for r in model.dim_product(cat, price_order="numeric").collect()}
    assert ("P1", "A") in numeric and ("P2", "A") in numeric
    quarantine = model.dim_product_quarantine(cat)
    assert sorted(r.product_id for r in quarantine.collect()) == ["P1", "P1", "P2", "P2", "P4", "P4"]


def test_fact_keeps_every_line_and_matches_ids_exactly(spark):
    sheet = customers(spark, [("CU-1", "Ann", None, None, None, None, "US")])
    cat = products(spark, [("P1", "Furniture", "Chairs", "Chair", "A", "1"), ("P2", None, "X", "Y", "A", "1")])
    orders = spark.createDataFrame(
        [
            (1, "O-1", "1/2/2016", "3/2/2016", "Std", "CU-1", "P1", 1, 10.0, 0.0, -5.0),
            (1, "O-1", "1/2/2016", "3/2/2016", "Std", "CU-1", "P1", 1, 10.0, 0.0, -5.0),
            (2, "O-2", "31/2/2016", "3/2/2016", "Std", "cu-1", "P2", 1, 10.0, 0.0, 1.005),
            (3, "O-3", "1/2/2016", "3/2/2016", "Std", None, None, 1, 10.0, 0.0, None),
        ],
        ORDER_DDL,
    )
    fact = model.fact_order(orders, model.dim_customer(sheet), model.dim_product(cat))
    rows = sorted(fact.collect(), key=lambda r: r.row_id)
    assert fact.columns == FACT_COLUMNS
    assert len(rows) == 4
    assert rows[0].customer_name == "Ann" and rows[0].category == "Furniture" and rows[0].year == 2016
    assert rows[2].customer_name is None and rows[2].order_date is None and rows[2].year is None
    assert rows[2].profit_rounded == 1.01
    assert model.fact_order_quarantine(fact).count() == 2
    std = model.fact_order(orders, model.dim_customer(sheet), model.dim_product(cat), standardize_keys=True)
    assert std.where(F.col("customer_name").isNotNull()).count() == 3


def test_aggregate_groups_nulls_and_sums_exactly(spark):
    fact = spark.createDataFrame(
        [(2016, None, None, "C", "N", 0.004)] * 3 + [(2016, "F", "S", "C", "N", None)],
        "year int, category string, sub_category string, customer_id string, customer_name string, profit double",
    )
    got = {(r.category, r.total_profit) for r in model.aggregate_profit(fact).collect()}
    assert got == {(None, 0.01), ("F", None)}


def test_large_dimension_join_splits_hot_keys(spark):
    from ledgerlake.operators import join_dimension

    # One key holds most of the lines; NULL and unmatched keys are present.
    fact = spark.createDataFrame(
        [("HOT", i) for i in range(60)] + [(f"K{i}", i) for i in range(20)] + [(None, 1), ("NOPE", 2)],
        "k string, v int",
    )
    dim = spark.createDataFrame([("HOT", "h")] + [(f"K{i}", f"d{i}") for i in range(20)], "k string, a string")
    plain = sorted(map(tuple, fact.join(dim, "k", "left").collect()), key=repr)
    split = join_dimension(fact, dim, "k", "left", broadcast_row_limit=0, skew_share=0.1)
    assert sorted(map(tuple, split.collect()), key=repr) == plain
    assert "__salt" in split._jdf.queryExecution().optimizedPlan().toString()
    assert split.columns == ["k", "v", "a"]
    inner = join_dimension(fact, dim, "k", "inner", broadcast_row_limit=0, skew_share=0.1)
    assert inner.count() == 80


def test_hot_keys_found_on_a_sample(spark):
    from ledgerlake.operators.relational import hot_keys

    # One key holds a third of the rows; the probe samples about 2,000 rows.
    df = spark.range(30000).selectExpr("CASE WHEN id % 3 = 0 THEN 'HOT' ELSE CAST(id AS STRING) END AS k")
    found = hot_keys(df, "k", 0.05, sample_rows=2000)
    assert list(found) == ["HOT"] and abs(found["HOT"] - 1 / 3) < 0.05
    assert hot_keys(df, "k", 0.05, sample_rows=2000) == found
