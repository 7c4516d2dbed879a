"""The full refresh: stage order, gates, partitions and reruns."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake import jobs
from ledgerlake.plans.checks import check_tables_exist
from ledgerlake.plans.refresh import full_refresh, store_tables
from ledgerlake.sources.schemas import CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS, PRODUCT_COLUMNS
from ledgerlake.sources.tables import SalesSources, UnreadableTable, find_table, load_sources, read_table
from ledgerlake.streaming.source import ORDER_LINE_SCHEMA


def clean_sources(spark):
    """Small sources that pass every gate (names made up for the test)."""
    import datetime as dt

    when = dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
    lines = [
        (1, "O-1", "1/2/2016", "3/2/2016", "Same Day", "CU-1", "P-1", 1, 10.0, 0.0, -2.5, "a.json", when),
        (2, "O-2", "5/6/2017", "9/6/2017", "First Class", "CU-2", "P-2", 2, 20.0, 0.1, 4.25, "a.json", when),
        (3, "O-3", "7/7/2017", "8/7/2017", "First Class", "CU-9", "P-9", 1, 5.0, 0.0, 1.0, "a.json", when),
    ]
    customers = [("CU-1", "Ann Lee") + (None,) * 9, ("CU-2", "Bo Stone") + (None,) * 9]
    products = [("P-1", "Furniture", "Chairs", "Chair", "A", "20"), ("P-1", "Furniture", "Chairs", "Chair", "B", "100"),
                ("P-2", "Technology", "Phones", "Phone", "A", "5")]
    return SalesSources(
        order_lines=spark.createDataFrame(lines, ORDER_LINE_SCHEMA).select(*ORDER_LINE_COLUMNS),
        customer_sheet=spark.createDataFrame(customers, ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS)),
        product_catalog=spark.createDataFrame(products, ", ".join(f"{c} string" for c in PRODUCT_COLUMNS)),
    )


def test_clean_run_writes_all_ten_tables(spark, scratch):
    result = {r.table_name: r for r in full_refresh(spark, clean_sources(spark), scratch).collect()}
    assert len(result) == 10
    assert all(r.status == "passed" for r in result.values()), result
    assert result["fact_order"].row_count == 3 and result["fact_order_quarantine"].row_count == 1
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(scratch, "fact_order", "year=*"))) == [
        "year=2016",
        "year=2017",
    ]
    fact = read_table(spark, scratch, "fact_order")
    assert fact.where(F.col("year") == 2017).count() == 2
    again = {r.table_name: r for r in full_refresh(spark, clean_sources(spark), scratch).collect()}
    assert again == result


def test_failed_gate_skips_dependents(spark, scratch):
    result = {r.table_name: r for r in full_refresh(spark, load_sources(spark, scale_dir("sf0.001")), scratch).collect()}
    assert result["orders"].status == "failed"  # NULL customer ids in the raw orders
    assert result["fact_order"].status == "skipped" and result["fact_order"].row_count is None
    assert result["aggregate_profit"].status == "skipped"
    assert result["products"].status == "passed"
    assert not os.path.exists(os.path.join(scratch, "fact_order"))
    assert read_table(spark, scratch, "orders").count() == result["orders"].row_count


def test_refresh_variants(spark, scratch):
    from ledgerlake.plans.refresh import ModelOptions

    opts = ModelOptions(price_order="numeric", clean_then_split=True, standardize_keys=True)
    result = {r.table_name: r for r in full_refresh(spark, clean_sources(spark), scratch, options=opts).collect()}
    assert all(r.status == "passed" for r in result.values()), result
    winner = read_table(spark, scratch, "dim_product").where(F.col("product_id") == "P-1").first()
    assert winner.price_per_product == "20"


@pytest.mark.parametrize("column", ["customer_id", "discount"])
def test_feed_without_a_column_fails_its_gate(spark, scratch, column):
    good = clean_sources(spark)
    sources = SalesSources(good.order_lines.drop(column), good.customer_sheet, good.product_catalog)
    result = {r.table_name: r.status for r in full_refresh(spark, sources, scratch).collect()}
    assert result["orders"] == "failed"
    assert result["fact_order"] == result["aggregate_profit"] == "skipped"
    assert result["dim_customer"] == result["dim_product"] == "passed"


def test_optional_customer_columns_may_be_absent(spark, scratch):
    good = clean_sources(spark)
    sources = SalesSources(good.order_lines, good.customer_sheet.drop("phone", "address"), good.product_catalog)
    assert {r.status for r in full_refresh(spark, sources, scratch).collect()} == {"passed"}


def test_rerun_clears_what_a_stopped_run_left(spark, scratch):
    clean = {r.table_name: r for r in full_refresh(spark, clean_sources(spark), scratch).collect()}
    fact = sorted(map(str, read_table(spark, scratch, "fact_order").collect()))
    junk = spark.range(5)
    for folder in ("fact_order/year=1999", "fact_order/_temporary/0", "aggregate_profit"):
        junk.write.mode("overwrite").parquet(os.path.join(scratch, folder))
    again = {r.table_name: r for r in full_refresh(spark, clean_sources(spark), scratch).collect()}
    assert again == clean
    assert sorted(map(str, read_table(spark, scratch, "fact_order").collect())) == fact


def test_tables_are_found_by_name(spark, scratch):
    full_refresh(spark, clean_sources(spark), scratch, until="fact")
    os.makedirs(os.path.join(scratch, "aggregate_profit"))
    with open(os.path.join(scratch, "aggregate_profit", "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(UnreadableTable):
        find_table(spark, scratch, "aggregate_profit")
    assert find_table(spark, scratch, "no_such_table") is None
    found = {r.table_name: (r.rule, r.observed, r.passed) for r in check_tables_exist(spark, scratch).collect()}
    assert len(found) == 9
    assert found.pop("aggregate_profit") == ("exists", 0, False)
    assert set(found.values()) == {("exists", 1, True)}


def test_table_jobs_replace_what_they_stored(spark, scratch):
    for _ in range(2):
        built = jobs.fact_order(spark, scale_dir("sf0.001"), scratch)
        assert built.count() == read_table(spark, scratch, "fact_order").count() == load_sources(
            spark, scale_dir("sf0.001")
        ).order_lines.count()
    assert glob.glob(os.path.join(scratch, "fact_order", "year=2016"))
    assert find_table(spark, scratch, "fact_order_quarantine").count() > 0


def test_insights_read_the_stored_tables(spark, scratch):
    tables = ["dim_customer_quarantine", "dim_product_quarantine", "fact_order", "fact_order_quarantine"]
    store_tables(spark, clean_sources(spark), scratch, tables)
    found = [tuple(r) for r in jobs.insights_from_store(spark, "nowhere", scratch).collect()]
    assert [r[:2] + (r[5],) for r in found[:2]] == [("profit_by_year", 2016, -2.5), ("profit_by_year", 2017, 5.25)]
    assert [r[0] for r in found] == sorted((r[0] for r in found), key=list(dict.fromkeys(r[0] for r in found)).index)
    assert [r[6::2] for r in found[-3:]] == [
        ("dim_customer_quarantine", 0),
        ("dim_product_quarantine", 2),
        ("fact_order_quarantine", 1),
    ]
    read_table(spark, scratch, "fact_order").where("row_id = 2").drop("year").write.mode("append").parquet(
        os.path.join(scratch, "fact_order", "year=2017")
    )
    assert jobs.insights_from_store(spark, "nowhere", scratch).where("report = 'profit_by_year'").collect()[1][5] == 9.5
