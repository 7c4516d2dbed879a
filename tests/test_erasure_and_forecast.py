"""Erased customers leave no trace and no total changes; loss risks rank lines
at least as well as the discount alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake import jobs
from ledgerlake.plans import erasure, forecast, model, reports
from ledgerlake.plans.refresh import store_tables
from ledgerlake.sources.tables import load_sources, read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def test_erasure_equals_a_rebuild_without_the_customers(spark, scratch):
    sources = load_sources(spark, scale_dir("odd"))
    store_tables(spark, sources, scratch, ["dim_product", *erasure.TABLES])
    ids = erasure.inactive_customers(sources.order_lines, dt.date(2016, 1, 1))
    erased = {r[0] for r in ids.collect()} | {"CU-00000000"}
    # One id comes in another spelling, and NULL is nobody.
    asked = spark.createDataFrame([(f" {i.lower()} ",) for i in erased] + [(None,)], "customer_id string")
    by_year = rows(reports.profit_by_year(read_table(spark, scratch, "fact_order")))
    found = {r.table_name: r for r in erasure.erase_customers(spark, scratch, asked).collect()}
    assert set(found) == set(erasure.TABLES) and not any(r.traces_after for r in found.values())
    assert found["orders"].traces_before > 0 and found["orders"].rows_before == found["orders"].rows_after

    gone = F.coalesce(erasure.plain_id(F.col("customer_id")).isin(erased), F.lit(False))
    changed = type(sources)(
        sources.order_lines.withColumn("customer_id", F.when(~gone, F.col("customer_id"))),
        sources.customer_sheet.where(~gone),
        sources.product_catalog,
    )
    want = model.SalesModel(changed)
    for name in ("dim_customer", "dim_customer_quarantine", "fact_order", "fact_order_quarantine", "aggregate_profit"):
        table = getattr(want, name)
        assert rows(read_table(spark, scratch, name, table.columns)) == rows(table), name
    assert rows(reports.profit_by_year(read_table(spark, scratch, "fact_order"))) == by_year
    again = erasure.erase_customers(spark, scratch, asked).collect()
    assert all(r.rows_before == r.rows_after and r.traces_before == 0 for r in again)


def ranked_right(pairs) -> float:
    """Share of pairs of a lost and a kept line in which the lost one scores higher."""
    lost, kept = [s for s, y in pairs if y], [s for s, y in pairs if not y]
    return sum((a > b) + (a == b) / 2 for a in lost for b in kept) / (len(lost) * len(kept))


def test_loss_risk_ranks_lines_as_well_as_the_discount(spark):
    source = scale_dir("sf0.001")
    sources = load_sources(spark, source)
    found = jobs.loss_risk_by_line(spark, source).collect()
    typed = model.typed_orders(model.raw_orders(sources.order_lines)).select("year", "discount", "profit").collect()
    assert len(found) == sum(r.year == 2017 for r in typed)
    assert all(0 <= r.loss_risk <= 1 for r in found)
    known = [r for r in typed if r.year and r.year < 2017 and r.profit is not None]
    share = lambda part: sum(r.profit < 0 for r in part) / len(part)
    simple = {d: share([r for r in known if r.discount == d]) for d in {r.discount for r in known}}
    due = [r for r in typed if r.year == 2017 and r.profit is not None]
    baseline = ranked_right([(simple.get(r.discount, share(known)), r.profit < 0) for r in due])
    judged = [(r.loss_risk, r.lost) for r in found if r.lost is not None]
    assert ranked_right(judged) >= baseline - 0.01
    assert abs(sum(s for s, _ in judged) / len(judged) - share(due)) < 0.05


def test_loss_risk_never_sees_the_year_it_predicts(spark):
    sources = load_sources(spark, scale_dir("odd"))
    flipped = sources.order_lines.withColumn(
        "profit", F.when(F.col("order_date").endswith("/2016"), -F.col("profit")).otherwise(F.col("profit"))
    )
    risks = [
        rows(forecast.loss_risk_by_line(lines, sources.product_catalog, 2016).drop("lost"))
        for lines in (sources.order_lines, flipped)
    ]
    assert risks[0] == risks[1] and risks[0]
    nothing_earlier = forecast.loss_risk_by_line(sources.order_lines, sources.product_catalog, 2014)
    assert {r.loss_risk for r in nothing_earlier.collect()} == {0.5}
