"""Rules report what they see, can fail, and the gate halts on failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.quality import MUST_BE_POSITIVE, QualityGateError, Rule, count_where, evaluate, gate
from ledgerlake.plans.checks import quarantine_contained
from ledgerlake.operators.quality import uniqueness_report


def test_rules_pass_and_fail(spark):
    df = spark.createDataFrame([("a", 1), ("b", -1), (None, 2)], "k string, v int")
    report = evaluate(
        df,
        [
            Rule("t", "not_null:k", count_where(F.col("k").isNull())),
            Rule("t", "any_negative:v", count_where(F.col("v") < 0), MUST_BE_POSITIVE),
            Rule("t", "not_empty", F.count(F.lit(1)), MUST_BE_POSITIVE),
        ],
    )
    got = {r.rule: (r.observed, r.passed) for r in report.collect()}
    assert got == {"not_null:k": (1, False), "any_negative:v": (1, True), "not_empty": (3, True)}
    with pytest.raises(QualityGateError):
        gate(report)
    gate(report, non_gating=[("t", "not_null:k")])


def test_uniqueness_counts_null_as_a_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("b",)], "k string")
    row = uniqueness_report(df, "t", ["k"]).first()
    assert (row.observed, row.passed) == (2, False)


def test_quarantine_containment_is_null_safe(spark):
    q = spark.createDataFrame([("a",), (None,), ("z",)], "product_id string")
    d = spark.createDataFrame([("a",), (None,)], "product_id string")
    assert quarantine_contained(q, d).first().observed == 1


def test_missing_source_column_is_reported(spark):
    from conftest import scale_dir
    from dataclasses import replace
    from ledgerlake.jobs import model_tables
    from ledgerlake.plans import checks, model
    from ledgerlake.sources.tables import load_sources

    sources = load_sources(spark, scale_dir("sf0.001"))
    lacking = replace(sources, order_lines=sources.order_lines.drop("discount"))
    rows = checks.check_required_columns(spark, model_tables(model.SalesModel(lacking))).collect()
    found = {(r.table_name, r.rule): (r.observed, r.passed) for r in rows}
    assert found["orders", "has_columns"] == (1, False) and found["customers", "has_columns"] == (0, True)
    assert not found["fact_order", "has_columns"][1]


def test_amount_too_large_for_a_total_is_an_error(spark):
    import pytest
    from pyspark.sql import functions as F

    from ledgerlake.functions.money import cents_total

    amounts = spark.createDataFrame([(5.0,), (float("nan"),), (None,)], "v double")
    assert amounts.agg(cents_total(F.col("v"))).first()[0] == 5.0
    with pytest.raises(Exception, match="too large"):
        amounts.union(spark.createDataFrame([(2e20,)], "v double")).agg(cents_total(F.col("v"))).first()
