"""Invariants over the sf0.01 tables, and the scrubbing rules against an
independent implementation on random text."""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake.functions import clean_customer_name, clean_phone, trim_spaces
from ledgerlake.plans import model
from ledgerlake.sources.tables import load_sources


def test_model_invariants(spark):
    sources = load_sources(spark, scale_dir("sf0.01"))
    m = model.SalesModel(sources)
    assert m.fact_order.count() == sources.order_lines.count()
    kept = model.clean_customers(sources.customer_sheet).count()
    assert kept + m.dim_customer_quarantine.count() == sources.customer_sheet.count()
    assert m.fact_order_quarantine.exceptAll(m.fact_order).count() == 0
    repeated = m.dim_product_quarantine.select("product_id").distinct()
    assert repeated.join(m.dim_product, "product_id", "left_anti").count() == 0


def test_results_survive_repartitioning(spark):
    sources = load_sources(spark, scale_dir("sf0.01"))
    shuffled = type(sources)(
        order_lines=sources.order_lines.repartition(37),
        customer_sheet=sources.customer_sheet.repartition(5),
        product_catalog=sources.product_catalog.repartition(3),
    )
    a = model.SalesModel(sources).aggregate_profit
    b = model.SalesModel(shuffled).aggregate_profit
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


LETTERS = "abcXYZéÉßøŁżЖжωΩ中文"
OTHERS = "0123456789 \t\n\x0b\f\r-'’._@#!$%^&*()“”́ "


def python_clean_name(value):
    """The five scrubbing steps, written again with the ``regex`` module."""
    if value is None:
        return None
    s = value.strip(" ")
    s = regex.sub(r"[^\p{L} \t\n\x0b\f\r'\-]", "", s)
    s = regex.sub(r"\A-+", "", s)
    s = regex.sub(r"-+\Z", "", s)
    s = regex.sub(r"[ \t\n\x0b\f\r]+", " ", s)
    return s.strip(" ")


def python_clean_phone(value):
    if value is None:
        return None
    s = value.strip(" ")
    return None if s == "#ERROR!" or regex.fullmatch(r"-[0-9]+", s) else s


def test_scrubbing_matches_independent_version(spark):
    rng = random.Random(7)
    alphabet = LETTERS + OTHERS
    samples = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(600)]
    samples += ["-12", " -34 ", "#ERROR!", "- 1", "--", "-a-", "1 -Ann", None]
    df = spark.createDataFrame([(s,) for s in samples], "v string").select(
        "v",
        clean_customer_name(trim_spaces(F.col("v"))).alias("name"),
        clean_phone(trim_spaces(F.col("v"))).alias("phone"),
    )
    for row in df.collect():
        assert row.name == python_clean_name(row.v), repr(row.v)
        assert row.phone == python_clean_phone(row.v), repr(row.v)
