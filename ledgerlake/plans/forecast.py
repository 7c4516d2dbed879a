"""How likely an order line is to lose money, learned from earlier years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import join_dimension
from ledgerlake.plans.model import dim_product, raw_orders, typed_orders
from ledgerlake.sources.tables import staged

# How many lines the wider share counts for in an estimate.  A discount's own
# share is nearly left as it is: drawn further, the risks of the few high
# discounts fall, and the mean risk with them.
DISCOUNT_PRIOR = 2
KIND_PRIOR = 50


def _share(lines: str, losses: str, wider: Column, weight: int) -> Column:
    return (F.col(losses) + weight * wider) / (F.col(lines) + weight)


def loss_risk_by_line(order_lines: DataFrame, product_catalog: DataFrame, year: int) -> DataFrame:
    """Each order line of ``year`` with whether it lost money and the chance of
    a loss, estimated from all lines of earlier years.

    The estimate is the share of losses among lines with the same discount and
    sub-category, drawn towards the share of that discount, and that of a rare
    discount towards the share of all lines.  Without earlier lines it is 0.5."""
    products = dim_product(product_catalog).select("product_id", "sub_category")
    typed = typed_orders(raw_orders(order_lines)).where(F.col("year") <= year)
    lines = join_dimension(typed, products, "product_id", row_bound=product_catalog).withColumns(
        {
            # Text keys, so that a missing discount or sub-category is a value too.
            "level": F.coalesce(F.col("discount").cast("string"), F.lit("none")),
            "lost": F.col("profit") < 0,
        }
    ).withColumn("kind", F.to_json(F.struct("level", "sub_category")))
    known = lines.where((F.col("year") < year) & F.col("lost").isNotNull())
    counted = [F.count(F.lit(1)).alias("lines"), F.count_if("lost").alias("losses")]
    kinds = staged(known.groupBy("level", "kind").agg(*counted), "loss_shares")
    total = kinds.agg(F.sum("losses") / F.sum("lines")).first()[0]
    overall = F.lit(0.5 if total is None else total)
    levels = kinds.groupBy("level").agg(F.sum("lines").alias("level_lines"), F.sum("losses").alias("level_losses"))
    levels = levels.select("level", _share("level_lines", "level_losses", overall, DISCOUNT_PRIOR).alias("level_risk"))
    due = lines.where(F.col("year") == year)
    rated = join_dimension(due, levels, "level", row_bound=kinds, lines=due)
    rated = join_dimension(rated, kinds.drop("level"), "kind", row_bound=kinds, lines=due)
    level_risk = F.coalesce("level_risk", overall)
    risk = F.coalesce(_share("lines", "losses", level_risk, KIND_PRIOR), level_risk)
    return rated.select("row_id", "order_id", "order_date", "lost", risk.alias("loss_risk"))
