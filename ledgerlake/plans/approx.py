"""Approximate and heavy-hitter profiles of the order feed.

All three merge partial results on the map side (HyperLogLog++ sketches,
Greenwald-Khanna quantile summaries, per-key counts), so a hot key or year
costs one small partial per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parse_day_first_date

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five
# standard deviations away.
DISTINCT_RSD = 0.01

# Greenwald-Khanna accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_year(order_lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per order year (NULL a group): exact line count and an estimate of
    distinct raw customer ids."""
    year = F.year(parse_day_first_date(F.col("order_date"))).alias("year")
    return order_lines.groupBy(year).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
    )


def approx_profit_quantiles_by_category(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category (NULL a group): line count and approximate median, 90th
    and 99th percentile of line profit; each is a profit of the group."""
    q = F.percentile_approx("profit", list(QUANTILES), accuracy)
    return (
        fact.where(F.col("profit").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
        .select(
            "category",
            "n",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def frequent_products(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Product ids carrying at least ``min_share`` of all order lines (NULL
    ids count in the total only), with their share.  Counts are exact: the
    total is one row count, and the per-id counts a group-by with map-side
    combining whose threshold keeps only ids above ``min_share``."""
    total = order_lines.count()
    if total == 0:
        return order_lines.select("product_id", F.lit(None).cast("double").alias("share_estimate")).limit(0)
    counts = order_lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("product_id", (F.col("n") / F.lit(total)).alias("share_estimate")).where(
        F.col("share_estimate") >= min_share
    )
