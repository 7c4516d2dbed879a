"""Profit reports over the order-line fact.

All totals sum raw profits exactly and round once (see
``ledgerlake.functions.money``); repeated and corrected lines count each
time; NULL is a group value.  Reports read the fact, never the stored
roll-up, so they never re-sum rounded subtotals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import cents_total, days_between, exact, parse_day_first_date, round_exact
from ledgerlake.operators import join_dimension, labelled_union
from ledgerlake.operators.ranking import with_running_total
from ledgerlake.plans.model import CENTS_TOTAL_SQL, EXACT_SQL, PARSE_DATE_SQL, with_model
from ledgerlake.sources.tables import read_table, staged


def _asc(*names: str):
    return [F.col(n).asc_nulls_first() for n in names]


# ------------------------------------------------------- the four roll-ups


def profit_by_year(fact: DataFrame) -> DataFrame:
    """Total profit per order year (unparsable dates form the NULL year)."""
    return fact.groupBy("year").agg(cents_total(F.col("profit")).alias("total_profit")).orderBy(*_asc("year"))


def profit_by_year_category(fact: DataFrame) -> DataFrame:
    """Total profit per order year and product category."""
    return (
        fact.groupBy("year", "category")
        .agg(cents_total(F.col("profit")).alias("total_profit"))
        .orderBy(*_asc("year", "category"))
    )


def profit_by_customer(fact: DataFrame) -> DataFrame:
    """Total profit per (order-side customer id, joined name), highest first."""
    return (
        fact.groupBy("customer_id", "customer_name")
        .agg(cents_total(F.col("profit")).alias("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_last())
    )


def profit_by_customer_year(fact: DataFrame) -> DataFrame:
    """Total profit per customer and order year, highest first overall."""
    return (
        fact.groupBy("customer_id", "customer_name", "year")
        .agg(cents_total(F.col("profit")).alias("total_profit"))
        .orderBy(F.col("total_profit").desc_nulls_last())
    )


def customer_profit_curve(fact: DataFrame) -> DataFrame:
    """Matched customers ranked by profit, with the running total: how few make
    the profit, and how much the loss-making ones cost.

    Customers rank by their unrounded totals, ties by id.  ``running_share`` is
    the running total's share of all profit; it can exceed 1."""
    matched = fact.where(F.col("customer_name").isNotNull())
    totals = matched.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"), F.sum(exact(F.col("profit"))).alias("total")
    )
    order = [F.desc("total"), F.asc("customer_id")]
    ranked = with_running_total(totals.where(F.col("total").isNotNull()), order, "total", "profit_rank", "running")
    ranked = staged(ranked, "profit_curve")
    customers, profit = ranked.agg(F.count(F.lit(1)), F.sum("total").cast("double")).first()
    share = F.col("running").cast("double") / F.lit(profit) if profit else F.lit(None).cast("double")
    return ranked.orderBy("profit_rank").select(
        "customer_id",
        "customer_name",
        round_exact(F.col("total")).alias("total_profit"),
        F.col("profit_rank").cast("bigint").alias("profit_rank"),
        (F.col("profit_rank") / F.lit(max(customers, 1))).alias("customer_share"),
        round_exact(F.col("running")).alias("running_profit"),
        share.alias("running_share"),
    )


QUARANTINE_LABELS = [
    # (quarantine table, reason): the summary's fixed labels.
    ("dim_customer_quarantine", "Null or empty customer name"),
    ("dim_product_quarantine", "Duplicate product ID"),
    ("fact_order_quarantine", "No matching customer or product"),
]


def quarantine_summary(
    customer_quarantine: DataFrame, product_quarantine: DataFrame, fact_quarantine: DataFrame
) -> DataFrame:
    """Row counts of the three quarantine tables: always three rows."""
    tables = [customer_quarantine, product_quarantine, fact_quarantine]
    parts = [
        ({"quarantine_table": name, "reason": reason}, df.agg(F.count(F.lit(1)).alias("row_count")))
        for (name, reason), df in zip(QUARANTINE_LABELS, tables)
    ]
    return labelled_union(parts)


INSIGHT_COLUMNS = {
    "year": "int",
    "category": "string",
    "customer_id": "string",
    "customer_name": "string",
    "total_profit": "double",
    "quarantine_table": "string",
    "reason": "string",
    "row_count": "bigint",
}


def insights_from_store(spark: SparkSession, warehouse: str) -> DataFrame:
    """The four profit reports and the quarantine summary, one under another,
    from the tables stored in ``warehouse``; nothing is rebuilt or stored.
    Columns that a report lacks are NULL."""
    fact = read_table(spark, warehouse, "fact_order").withColumn("year", F.col("year").cast("int"))
    quarantines = [read_table(spark, warehouse, name) for name, _ in QUARANTINE_LABELS]
    found = {
        "profit_by_year": profit_by_year(fact),
        "profit_by_year_category": profit_by_year_category(fact),
        "profit_by_customer": profit_by_customer(fact),
        "profit_by_customer_year": profit_by_customer_year(fact),
        "quarantine_summary": quarantine_summary(*quarantines),
    }
    parts = []
    for place, (name, report) in enumerate(found.items()):
        columns = [F.col(c) if c in report.columns else F.lit(None).cast(t).alias(c) for c, t in INSIGHT_COLUMNS.items()]
        parts.append(({"place": place, "report": name}, report.select(*columns)))
    # One sort keeps each report's own order.
    by_year = F.col("place") < 2
    order = [
        F.col("place"),
        F.when(by_year, F.col("year")).asc_nulls_first(),
        F.when(by_year, F.col("category")).asc_nulls_first(),
        F.col("total_profit").desc_nulls_last(),
        F.col("quarantine_table"),
    ]
    return labelled_union(parts).orderBy(*order).drop("place")


def grand_total_profit(order_lines: DataFrame) -> DataFrame:
    """Total profit over all order lines, with line and loss-line counts."""
    return order_lines.agg(
        cents_total(F.col("profit")).alias("total_profit"),
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("profit") < 0, 1)).alias("loss_lines"),
    )


def profit_reconciliation(fact: DataFrame, aggregate: DataFrame) -> DataFrame:
    """Compare the roll-up's grand total with the fact's.

    ``passed`` is exact equality; ``within_bound`` allows the drift that
    re-summing rounded group totals can cause (half a cent per group).  The
    two one-row totals are stacked and folded into one row, not joined."""
    money = exact(F.lit(None).cast("double"))
    fact_total = fact.agg(
        F.sum(exact(F.col("profit"))).alias("fact_sum"),
        money.alias("agg_sum"),
        F.lit(None).cast("bigint").alias("groups"),
    )
    agg_total = aggregate.agg(
        money.alias("fact_sum"),
        F.sum(exact(F.col("total_profit"))).alias("agg_sum"),
        F.count(F.lit(1)).alias("groups"),
    )
    both = fact_total.unionByName(agg_total).agg(
        round_exact(F.max("fact_sum")).alias("fact_total"),
        round_exact(F.max("agg_sum")).alias("aggregate_total"),
        F.max("groups").alias("groups"),
    )
    diff = round_exact(exact(F.col("aggregate_total")) - exact(F.col("fact_total")))
    bound = (F.col("groups") + 1) * F.lit(0.005)
    return (
        both.withColumn("difference", diff)
        .withColumn("drift_bound", bound)
        .select(
            "fact_total",
            "aggregate_total",
            "difference",
            "groups",
            "drift_bound",
            F.coalesce(F.col("difference") == 0, F.lit(False)).alias("passed"),
            F.coalesce(F.abs(F.col("difference")) <= F.col("drift_bound"), F.lit(False)).alias("within_bound"),
        )
    )


# ------------------------------------------------------ further profit views


def profit_by_country(fact: DataFrame) -> DataFrame:
    """Lines and total profit per customer country (NULL: unmatched)."""
    return fact.groupBy("country").agg(
        F.count(F.lit(1)).alias("line_count"), cents_total(F.col("profit")).alias("total_profit")
    )


def profit_by_segment_region(orders: DataFrame, dim_customer_df: DataFrame, customer_bound: DataFrame | None = None) -> DataFrame:
    """Lines, matched customers and total profit per customer segment and
    region, matched on the exact customer id."""
    lines = orders.select("customer_id", "profit")
    dims = dim_customer_df.select(
        "customer_id",
        "segment",
        "region",
        F.col("customer_id").alias("matched_id"),
    )
    joined = join_dimension(lines, dims, "customer_id", row_bound=customer_bound)
    return joined.groupBy("segment", "region").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(F.col("matched_id")).alias("customers"),
        cents_total(F.col("profit")).alias("total_profit"),
    )


def loss_lines_by_category(fact: DataFrame) -> DataFrame:
    """Per year, category and sub-category: lines, losing lines, their share
    and the total loss (0.0 when nothing lost money)."""
    loss = F.col("profit") < 0
    return (
        fact.groupBy("year", "category", "sub_category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(loss, 1)).alias("loss_lines"),
            F.coalesce(F.sum(F.when(loss, exact(F.col("profit")))), F.lit(0)).alias("__loss"),
        )
        .select(
            "year",
            "category",
            "sub_category",
            "line_count",
            "loss_lines",
            (F.col("loss_lines") / F.col("line_count")).alias("loss_share"),
            round_exact(F.col("__loss")).alias("total_loss"),
        )
    )


def top_customers_per_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most profitable (customer id, name) groups of each order year.

    Ranking uses ``row_number <= k`` over the year, which Spark plans as a
    partial per-task top-k before the shuffle, so a year's reducer sees at
    most ``k`` rows per map task, not every customer of the year."""
    totals = (
        fact.where(F.col("year").isNotNull())
        .groupBy("customer_id", "customer_name", "year")
        .agg(cents_total(F.col("profit")).alias("total_profit"))
        .where(F.col("total_profit").isNotNull())
    )
    w = Window.partitionBy("year").orderBy(
        F.col("total_profit").desc(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "customer_id", "customer_name", "total_profit")
    )


def profit_rollup_year_category(fact: DataFrame) -> DataFrame:
    """Profit at four levels: (year, category, sub_category), (year,
    category), year, and the grand total; each level summed from lines."""
    gid = F.grouping_id("year", "category", "sub_category")
    bits = F.col("__gid")
    level = F.when(bits == 0, 0).when(bits == 1, 1).when(bits == 3, 2).otherwise(3)
    return (
        fact.rollup("year", "category", "sub_category")
        .agg(
            gid.alias("__gid"),
            F.count(F.lit(1)).alias("line_count"),
            cents_total(F.col("profit")).alias("total_profit"),
        )
        .select(
            level.cast("int").alias("level"),
            "year",
            "category",
            "sub_category",
            "line_count",
            "total_profit",
        )
    )


def profit_by_discount(order_lines: DataFrame) -> DataFrame:
    """Per discount value: lines, amount, profit and the share of losing lines."""
    return order_lines.groupBy("discount").agg(
        F.count(F.lit(1)).alias("line_count"),
        cents_total(F.col("price")).alias("total_price"),
        cents_total(F.col("profit")).alias("total_profit"),
        (F.count(F.when(F.col("profit") < 0, 1)) / F.count(F.lit(1))).alias("loss_share"),
    )


def ship_delay_by_mode(order_lines: DataFrame) -> DataFrame:
    """Days from order to shipment per raw ship mode, over lines whose two
    dates both parse."""
    dated = order_lines.select(
        "ship_mode",
        days_between(parse_day_first_date(F.col("ship_date")), parse_day_first_date(F.col("order_date"))).alias(
            "delay"
        ),
    ).where(F.col("delay").isNotNull())
    return dated.groupBy("ship_mode").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.avg("delay").alias("avg_delay"),
        F.min("delay").cast("int").alias("min_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_lines"),
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per matched customer: lines, distinct orders, first and last order
    date and total profit."""
    return (
        fact.where(F.col("customer_name").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("customer_name").alias("customer_name"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            cents_total(F.col("profit")).alias("total_profit"),
        )
    )


def monthly_profit(order_lines: DataFrame) -> DataFrame:
    """Lines and total profit per order year and month (parsable dates only)."""
    dated = order_lines.select(parse_day_first_date(F.col("order_date")).alias("d"), "profit").where(
        F.col("d").isNotNull()
    )
    return dated.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"), cents_total(F.col("profit")).alias("total_profit")
    )


def category_profit_yoy(fact: DataFrame) -> DataFrame:
    """Each category's yearly profit beside the previous calendar year's."""
    yearly = (
        fact.where(F.col("year").isNotNull())
        .groupBy("category", "year")
        .agg(cents_total(F.col("profit")).alias("total_profit"))
    )
    prev = yearly.select(
        F.col("category").alias("p_category"),
        (F.col("year") + 1).alias("p_year"),
        F.col("total_profit").alias("prev_profit"),
    )
    joined = yearly.join(
        prev,
        yearly["category"].eqNullSafe(prev["p_category"]) & (yearly["year"] == prev["p_year"]),
        "left",
    )
    return joined.select(
        "category",
        "year",
        "total_profit",
        "prev_profit",
        round_exact(exact(F.col("total_profit")) - exact(F.col("prev_profit"))).alias("change"),
    )


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Per order id (NULL a group): lines, units, amount, profit and the
    number of distinct customer ids on it."""
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        cents_total(F.col("price")).alias("amount"),
        cents_total(F.col("profit")).alias("total_profit"),
        F.count_distinct("customer_id").alias("customer_ids"),
    )


def normalized_ship_mode(col):
    """Ship mode with case and spacing variants folded: runs of whitespace
    become one space, edges are trimmed, words are capitalised
    (``' standard  class'`` -> ``'Standard Class'``)."""
    return F.initcap(F.trim(F.regexp_replace(col, r"\s+", " ")))


def profit_by_ship_mode_year(order_lines: DataFrame) -> DataFrame:
    """Per normalised ship mode and order year (NULLs are groups): lines,
    total profit and the share of losing lines, to see whether faster
    shipping costs margin."""
    year = F.year(parse_day_first_date(F.col("order_date")))
    return order_lines.groupBy(normalized_ship_mode(F.col("ship_mode")).alias("ship_mode"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("line_count"),
        cents_total(F.col("profit")).alias("total_profit"),
        (F.count(F.when(F.col("profit") < 0, 1)) / F.count(F.lit(1))).alias("loss_share"),
    )


def customer_retention_by_year(fact: DataFrame) -> DataFrame:
    """Per order year: matched customers ordering that year, how many of
    them also ordered the year before, how many are new, and the share of
    the previous year's customers who came back (NULL without a previous
    year).  Works on distinct (customer, year) pairs, so a customer with many
    lines weighs one row per year."""
    active = (
        fact.where(F.col("customer_name").isNotNull() & F.col("year").isNotNull())
        .select("customer_id", "year")
        .distinct()
    )
    earlier = active.select("customer_id", (F.col("year") + 1).alias("year"), F.lit(True).alias("__before"))
    flagged = active.join(earlier, ["customer_id", "year"], "left")
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("__before").alias("returning"),
    )
    previous = per_year.select((F.col("year") + 1).alias("year"), F.col("customers").alias("__prev"))
    return per_year.join(previous, "year", "left").select(
        "year",
        "customers",
        "returning",
        (F.col("customers") - F.col("returning")).alias("new_customers"),
        (F.col("returning") / F.col("__prev")).alias("retention_rate"),
    )


def year_slice_profit_by_category(fact: DataFrame, year: int) -> DataFrame:
    """Profit by category and sub-category for one order year.  On a fact
    stored partitioned by year the filter prunes every other partition."""
    return (
        fact.where(F.col("year") == F.lit(year))
        .groupBy("category", "sub_category")
        .agg(F.count(F.lit(1)).alias("line_count"), cents_total(F.col("profit")).alias("total_profit"))
    )


# ------------------------------------------------------------- SQL oracles

CUSTOMER_PROFIT_CURVE_SQL = with_model(
    "SELECT customer_id, customer_name, CAST(round(total, 2) AS DOUBLE) AS total_profit, profit_rank,"
    " profit_rank / count(*) OVER () AS customer_share, CAST(round(running, 2) AS DOUBLE) AS running_profit,"
    " CAST(running AS DOUBLE) / nullif(CAST(sum(total) OVER () AS DOUBLE), 0) AS running_share"
    " FROM (SELECT *, row_number() OVER best AS profit_rank, sum(total) OVER best AS running FROM totals"
    " WINDOW best AS (ORDER BY total DESC, customer_id ROWS UNBOUNDED PRECEDING))",
    "totals AS (SELECT customer_id, max(customer_name) AS customer_name, sum("
    + EXACT_SQL.format("profit")
    + ") AS total FROM fact_order WHERE customer_name IS NOT NULL GROUP BY customer_id HAVING total IS NOT NULL)",
)

PROFIT_BY_YEAR_SQL = with_model(
    "SELECT year, " + CENTS_TOTAL_SQL.format("profit") + " AS total_profit FROM fact_order GROUP BY year"
)
PROFIT_BY_YEAR_CATEGORY_SQL = with_model(
    "SELECT year, category, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order GROUP BY year, category"
)
PROFIT_BY_CUSTOMER_SQL = with_model(
    "SELECT customer_id, customer_name, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order GROUP BY customer_id, customer_name"
)
PROFIT_BY_CUSTOMER_YEAR_SQL = with_model(
    "SELECT customer_id, customer_name, year, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order GROUP BY customer_id, customer_name, year"
)
QUARANTINE_SUMMARY_SQL = with_model(
    """SELECT 'dim_customer_quarantine' AS quarantine_table, 'Null or empty customer name' AS reason,
       count(*) AS row_count FROM dim_customer_quarantine
UNION ALL SELECT 'dim_product_quarantine', 'Duplicate product ID', count(*) FROM dim_product_quarantine
UNION ALL SELECT 'fact_order_quarantine', 'No matching customer or product', count(*) FROM fact_order_quarantine"""
)
GRAND_TOTAL_PROFIT_SQL = (
    "SELECT "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit, count(*) AS line_count, count(*) FILTER (WHERE profit < 0) AS loss_lines FROM order_lines"
)
PROFIT_BY_COUNTRY_SQL = with_model(
    "SELECT country, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order GROUP BY country"
)
PROFIT_BY_SEGMENT_REGION_SQL = with_model(
    "SELECT c.segment, c.region, count(*) AS line_count, count(DISTINCT c.customer_id) AS customers, "
    + CENTS_TOTAL_SQL.format("o.profit")
    + " AS total_profit FROM order_lines o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id"
    " GROUP BY c.segment, c.region"
)
LOSS_LINES_BY_CATEGORY_SQL = with_model(
    "SELECT year, category, sub_category, count(*) AS line_count,"
    " count(*) FILTER (WHERE profit < 0) AS loss_lines,"
    " (count(*) FILTER (WHERE profit < 0)) / count(*) AS loss_share,"
    " CAST(round(coalesce(sum(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38,18))) FILTER (WHERE profit < 0), 0), 2)"
    " AS DOUBLE) AS total_loss FROM fact_order GROUP BY year, category, sub_category"
)
TOP_CUSTOMERS_PER_YEAR_SQL = with_model(
    "SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, customer_name, total_profit FROM ("
    " SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_profit DESC,"
    " customer_id ASC NULLS LAST, customer_name ASC NULLS LAST) AS rank FROM ("
    " SELECT customer_id, customer_name, year, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order WHERE year IS NOT NULL"
    " GROUP BY customer_id, customer_name, year) WHERE total_profit IS NOT NULL) WHERE rank <= 10"
)
PROFIT_ROLLUP_YEAR_CATEGORY_SQL = with_model(
    "SELECT CAST(CASE grouping(year, category, sub_category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2"
    " ELSE 3 END AS INTEGER) AS level, year, category, sub_category, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order GROUP BY ROLLUP (year, category, sub_category)"
)
PROFIT_BY_DISCOUNT_SQL = (
    "SELECT discount, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("price")
    + " AS total_price, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit, (count(*) FILTER (WHERE profit < 0)) / count(*) AS loss_share"
    " FROM order_lines GROUP BY discount"
)
SHIP_DELAY_BY_MODE_SQL = (
    "SELECT ship_mode, count(*) AS line_count, avg(delay) AS avg_delay, CAST(min(delay) AS INTEGER) AS min_delay,"
    " CAST(max(delay) AS INTEGER) AS max_delay, count(*) FILTER (WHERE delay < 0) AS negative_lines FROM ("
    " SELECT ship_mode, datediff('day', "
    + PARSE_DATE_SQL.format("order_date")
    + ", "
    + PARSE_DATE_SQL.format("ship_date")
    + ") AS delay FROM order_lines) WHERE delay IS NOT NULL GROUP BY ship_mode"
)
CUSTOMER_ORDER_SUMMARY_SQL = with_model(
    "SELECT customer_id, min(customer_name) AS customer_name, count(*) AS line_count,"
    " count(DISTINCT order_id) AS order_count, min(order_date) AS first_order, max(order_date) AS last_order, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order WHERE customer_name IS NOT NULL GROUP BY customer_id"
)
MONTHLY_PROFIT_SQL = (
    "SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM (SELECT "
    + PARSE_DATE_SQL.format("order_date")
    + " AS d, profit FROM order_lines) WHERE d IS NOT NULL GROUP BY 1, 2"
)
CATEGORY_PROFIT_YOY_SQL = with_model(
    "SELECT a.category, a.year, a.total_profit, b.total_profit AS prev_profit,"
    " CAST(round(CAST(CAST(a.total_profit AS VARCHAR) AS DECIMAL(38,18))"
    " - CAST(CAST(b.total_profit AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS change FROM ("
    " SELECT category, year, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order WHERE year IS NOT NULL GROUP BY category, year) a"
    " LEFT JOIN (SELECT category, year, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order WHERE year IS NOT NULL GROUP BY category, year) b"
    " ON a.category IS NOT DISTINCT FROM b.category AND a.year = b.year + 1"
)
ORDER_TOTALS_SQL = (
    "SELECT order_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units, "
    + CENTS_TOTAL_SQL.format("price")
    + " AS amount, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit, count(DISTINCT customer_id) AS customer_ids FROM order_lines GROUP BY order_id"
)

YEAR_SLICE_PROFIT_BY_CATEGORY_SQL = with_model(
    "SELECT category, sub_category, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM fact_order WHERE year = 2016 GROUP BY category, sub_category"
)

PROFIT_BY_SHIP_MODE_YEAR_SQL = (
    "SELECT ship_mode, year, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit, (count(*) FILTER (WHERE profit < 0)) / count(*) AS loss_share FROM ("
    " SELECT CASE WHEN ship_mode IS NULL THEN NULL ELSE"
    " array_to_string(list_transform(string_split(trim(regexp_replace(ship_mode, '\\s+', ' ', 'g'), ' '), ' '),"
    " lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS ship_mode,"
    " CAST(year(" + PARSE_DATE_SQL.format("order_date") + ") AS INTEGER) AS year, profit FROM order_lines)"
    " GROUP BY ship_mode, year"
)

CUSTOMER_RETENTION_BY_YEAR_SQL = with_model(
    """SELECT a.year, a.customers, a.returning, a.customers - a.returning AS new_customers,
       a.returning / p.customers AS retention_rate
FROM (SELECT year, count(*) AS customers, count(*) FILTER (WHERE returned) AS returning
      FROM (SELECT c.year, EXISTS (SELECT 1 FROM active b WHERE b.customer_id = c.customer_id
                                   AND b.year = c.year - 1) AS returned
            FROM active c) GROUP BY year) a
LEFT JOIN (SELECT year, count(*) AS customers FROM active GROUP BY year) p ON p.year = a.year - 1""",
    extra_ctes="""active AS (
  SELECT DISTINCT customer_id, year FROM fact_order
  WHERE customer_name IS NOT NULL AND year IS NOT NULL
)""",
)
