"""Market baskets: which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import join_dimension
from ledgerlake.sources.tables import staged

# A basket of more products than this is paired in several tasks.
BLOCK = 500


def products_bought_together(order_lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order, with the number of orders
    that hold both and each, and how much more often than by chance they meet
    (``lift``).

    A basket is the set of products of an order, so repeated and corrected
    lines change nothing.  Pairs are made within baskets and counted before
    they are shuffled.  A very large basket is cut into blocks: every product
    goes to one block and meets a copy of all products there, so no task pairs
    a whole large basket and none of its pairs is left out."""
    whole = order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    items = staged(whole.select("order_id", "product_id").distinct(), "baskets")
    large = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > block)
    blocks = F.coalesce(F.ceil(F.col("products") / block), F.lit(1)).cast("int")
    dealt = items.join(large, "order_id", "left").select("order_id", "product_id", blocks.alias("blocks"))
    first = dealt.select(
        "order_id", F.pmod(F.hash("product_id"), "blocks").alias("block"), F.col("product_id").alias("product_a")
    )
    second = dealt.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.col("product_id").alias("product_b"),
    )
    pairs = first.join(second, ["order_id", "block"]).where(F.col("product_a") < F.col("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    orders = staged(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), "product_orders")
    counted = join_dimension(together, orders.toDF("product_a", "orders_a"), "product_a")
    counted = join_dimension(counted, orders.toDF("product_b", "orders_b"), "product_b")
    baskets = items.select("order_id").distinct().count()
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b") / baskets
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") / by_chance).alias("lift")
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
     orders AS (SELECT product_id, count(*) AS n FROM items GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders x ON x.product_id = a.product_id JOIN orders y ON y.product_id = b.product_id
GROUP BY ALL"""
