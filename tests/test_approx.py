"""Approximate profiles stay within their stated error of exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from conftest import scale_dir
from ledgerlake.functions import parse_day_first_date
from ledgerlake.plans import approx
from ledgerlake.plans.model import SalesModel
from ledgerlake.sources.tables import load_sources


def test_distinct_customers_within_five_percent(spark):
    lines = load_sources(spark, scale_dir("sf0.01")).order_lines
    est = {r.year: (r.line_count, r.customers_estimate) for r in approx.approx_distinct_customers_by_year(lines).collect()}
    year = F.year(parse_day_first_date(F.col("order_date"))).alias("year")
    exact = lines.groupBy(year).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("d")).collect()
    assert len(exact) == len(est)
    for r in exact:
        n, e = est[r.year]
        assert n == r.n
        assert abs(e - r.d) <= 0.05 * r.d


def test_quantiles_within_rank_error(spark):
    fact = SalesModel(load_sources(spark, scale_dir("sf0.01"))).fact_order.where(F.col("profit").isNotNull())
    got = {r.category: r for r in approx.approx_profit_quantiles_by_category(fact).collect()}
    values = {}
    for r in fact.select("category", "profit").collect():
        values.setdefault(r.category, []).append(r.profit)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_products_are_exact(spark):
    path = os.path.join(scale_dir("sf0.01"))
    lines = load_sources(spark, path).order_lines
    total = lines.count()
    counts = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect() if r.product_id is not None}
    got = {r.product_id: r.share_estimate for r in approx.frequent_products(lines).collect()}
    assert set(got) == {p for p, c in counts.items() if c / total >= 0.01}
    for p, s in got.items():
        assert abs(s - counts[p] / total) <= 0.001
