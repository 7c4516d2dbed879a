"""Profiles and explanations of the raw feeds: column-level cleaning views,
key profiles, repeated products, orphan causes and date problems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    clean_customer_name,
    clean_phone,
    days_between,
    exact,
    parse_day_first_date,
    plain_decimal_value,
    round_cents,
    trim_spaces,
    upper_key,
    utc_day,
)
from ledgerlake.operators import join_dimension, trim_string_columns
from ledgerlake.plans.model import (
    CENTS_TOTAL_SQL,
    DIM_PRODUCT_SQL,
    PLAIN_DECIMAL_SQL,
    CLEAN_NAME_SQL,
    CLEAN_PHONE_SQL,
    NUMERIC_PRICE_ORDER,
    PARSE_DATE_SQL,
    ROUND_CENTS_SQL,
    TEXT_PRICE_ORDER,
    dim_product_quarantine,
    price_rank,
    standardize_products,
    typed_orders,
    with_model,
)
from ledgerlake.sources.schemas import PRODUCT_COLUMNS

# ------------------------------------------------------- column-level views


def trim_customer_sheet(customers: DataFrame) -> DataFrame:
    """Every text column of the sheet without edge U+0020 spaces."""
    return trim_string_columns(customers)


def clean_customer_names(customers: DataFrame) -> DataFrame:
    """Each distinct raw name (NULL included) beside its cleaned form."""
    raw = customers.select(F.col("customer_name").alias("raw_name")).distinct()
    return raw.select("raw_name", clean_customer_name(trim_spaces(F.col("raw_name"))).alias("cleaned_name"))


def clean_phones(customers: DataFrame) -> DataFrame:
    """Each distinct raw phone (NULL included) beside its cleaned form."""
    raw = customers.select(F.col("phone").alias("raw_phone")).distinct()
    return raw.select("raw_phone", clean_phone(trim_spaces(F.col("raw_phone"))).alias("clean_phone"))


def parse_order_dates(order_lines: DataFrame) -> DataFrame:
    """Each distinct order or ship date text (NULL included), parsed."""
    texts = (
        order_lines.select(F.col("order_date").alias("date_text"))
        .union(order_lines.select(F.col("ship_date").alias("date_text")))
        .distinct()
    )
    parsed = parse_day_first_date(F.col("date_text"))
    return texts.select("date_text", parsed.alias("parsed"), F.year(parsed).alias("year"))


def round_profit(order_lines: DataFrame) -> DataFrame:
    """Each distinct non-NULL profit beside its value rounded to cents."""
    # Group on the value but return an original: -0.0 stays -0.0.
    values = (
        order_lines.where(F.col("profit").isNotNull())
        .groupBy(F.col("profit").alias("__value"))
        .agg(F.min("profit").alias("profit"))
    )
    return values.select("profit", round_cents(F.col("profit")).alias("profit_rounded"))


# ------------------------------------------------------------ key profiles


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Trimmed product ids on two or more rows, with row and state counts."""
    std = standardize_products(products)
    return (
        std.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("state").alias("state_count"))
        .where(F.col("row_count") > 1)
    )


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct values (NULL one value), NULLs and the top value's
    share for one raw key column.  A group-by first, so a hot value is
    pre-aggregated on the map side."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.max(F.when(F.col(key).isNotNull(), F.col("n"))).alias("top"),
    ).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.col("distinct_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        (F.coalesce(F.col("top"), F.lit(0)) / F.col("row_count")).alias("top_share"),
    )


def key_uniqueness_profile(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    parts = [
        key_profile(order_lines, "order_lines", "row_id"),
        key_profile(order_lines, "order_lines", "order_id"),
        key_profile(order_lines, "order_lines", "customer_id"),
        key_profile(customers, "customer_sheet", "customer_id"),
        key_profile(products, "product_catalog", "product_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_price_spread(products: DataFrame) -> DataFrame:
    """Per repeated product id: rows, numeric price range, and the winners
    that text and numeric price ordering pick (one aggregation pass)."""
    q = dim_product_quarantine(products)
    others = [F.col(c) for c in PRODUCT_COLUMNS if c != "product_id"]
    text_rank = [r.alias(f"__rank{i}") for i, r in enumerate(price_rank(TEXT_PRICE_ORDER))]
    numeric_rank = [r.alias(f"__rank{i}") for i, r in enumerate(price_rank(NUMERIC_PRICE_ORDER))]
    text_pick = F.struct(*text_rank, *others)
    numeric_pick = F.struct(*numeric_rank, *others)
    value = plain_decimal_value(F.col("price_per_product"))
    spread = q.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(value).alias("min_price"),
        F.max(value).alias("max_price"),
        F.min(text_pick).getField("price_per_product").alias("text_winner_price"),
        F.min(numeric_pick).getField("price_per_product").alias("numeric_winner_price"),
    )
    return spread.withColumn(
        "winners_differ", ~F.col("text_winner_price").eqNullSafe(F.col("numeric_winner_price"))
    )


# ------------------------------------------------------ orphans and dates

ORPHAN_CAUSES = [
    "customer_id_null",
    "customer_id_unmatched_raw",
    "customer_id_unmatched_format",
    "product_id_null",
    "product_id_unmatched",
    "category_null",
]


def orphan_lines_by_cause(
    orders: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    *,
    customer_bound: DataFrame | None = None,
    product_bound: DataFrame | None = None,
) -> DataFrame:
    """Lines and profit per order year and cause of a missing attribute.

    A line counts under every cause it has; each dimension join is a checked
    broadcast, so the lines are never shuffled before the final group-by."""
    lines = typed_orders(orders).select(
        "customer_id",
        "product_id",
        "year",
        "profit",
        upper_key(trim_spaces(F.col("customer_id"))).alias("std_customer_id"),
    )
    exact_ids = dim_customer_df.select("customer_id", F.lit(True).alias("c_exact"))
    std_ids = dim_customer_df.select(F.col("customer_id").alias("std_customer_id"), F.lit(True).alias("c_std"))
    prods = dim_product_df.select("product_id", "category", F.lit(True).alias("p_match"))
    j = join_dimension(lines, exact_ids, "customer_id", row_bound=customer_bound)
    j = join_dimension(j, std_ids, "std_customer_id", row_bound=customer_bound)
    j = join_dimension(j, prods, "product_id", row_bound=product_bound)
    cid_null = F.col("customer_id").isNull()
    c_exact = F.coalesce(F.col("c_exact"), F.lit(False))
    c_std = F.coalesce(F.col("c_std"), F.lit(False))
    p_match = F.coalesce(F.col("p_match"), F.lit(False))
    pid_null = F.col("product_id").isNull()
    causes = F.array_compact(
        F.array(
            F.when(cid_null, F.lit("customer_id_null")),
            F.when(~cid_null & ~c_exact & ~c_std, F.lit("customer_id_unmatched_raw")),
            F.when(~cid_null & ~c_exact & c_std, F.lit("customer_id_unmatched_format")),
            F.when(pid_null, F.lit("product_id_null")),
            F.when(~pid_null & ~p_match, F.lit("product_id_unmatched")),
            F.when(p_match & F.col("category").isNull(), F.lit("category_null")),
        )
    )
    exploded = j.select("year", "profit", F.explode(causes).alias("cause"))
    return exploded.groupBy("year", "cause").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.round(F.sum(exact(F.col("profit"))), 2).cast("double").alias("total_profit"),
    )


def late_lines_by_year(order_lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per order year: lines, lines loaded more than ``late_after_days``
    after their order date, their share and the largest lag."""
    order_date = parse_day_first_date(F.col("order_date"))
    lagged = order_lines.select(
        order_date.alias("d"), days_between(utc_day(F.col("loaded_at")), order_date).alias("lag_days")
    ).where(F.col("d").isNotNull())
    return (
        lagged.groupBy(F.year("d").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
        .select("year", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"), "max_lag_days")
    )


def bad_date_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines whose dates would fail the fact's gate, with the problems
    listed in a fixed order."""
    order_date = parse_day_first_date(F.col("order_date"))
    ship_date = parse_day_first_date(F.col("ship_date"))
    problems = F.concat_ws(
        ",",
        F.when(order_date.isNull(), F.lit("order_date_invalid")),
        F.when(ship_date.isNull(), F.lit("ship_date_invalid")),
        F.when(ship_date < order_date, F.lit("ship_before_order")),
    )
    return order_lines.select(
        "row_id", "order_id", "order_date", "ship_date", "source_file", problems.alias("problems")
    ).where(F.col("problems") != "")


# ------------------------------------------------------------- SQL oracles

CLEAN_CUSTOMER_NAMES_SQL = (
    "SELECT raw_name, "
    + CLEAN_NAME_SQL.format("trim(raw_name, ' ')")
    + " AS cleaned_name FROM (SELECT DISTINCT customer_name AS raw_name FROM customer_sheet)"
)
CLEAN_PHONES_SQL = (
    "SELECT raw_phone, "
    + CLEAN_PHONE_SQL.format("trim(raw_phone, ' ')")
    + " AS clean_phone FROM (SELECT DISTINCT phone AS raw_phone FROM customer_sheet)"
)
PARSE_ORDER_DATES_SQL = (
    "SELECT date_text, "
    + PARSE_DATE_SQL.format("date_text")
    + " AS parsed, CAST(year("
    + PARSE_DATE_SQL.format("date_text")
    + ") AS INTEGER) AS year FROM (SELECT order_date AS date_text FROM order_lines"
    " UNION SELECT ship_date FROM order_lines)"
)
ROUND_PROFIT_SQL = (
    "SELECT profit, "
    + ROUND_CENTS_SQL.format("profit")
    + " AS profit_rounded FROM (SELECT DISTINCT profit FROM order_lines WHERE profit IS NOT NULL)"
)
DUPLICATE_PRODUCT_IDS_SQL = (
    "SELECT trim(product_id, ' ') AS product_id, count(*) AS row_count,"
    " count(DISTINCT trim(state, ' ')) AS state_count FROM product_catalog"
    " WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
)
_KEY_PROFILE_SQL = (
    "SELECT '{t}' AS table_name, '{k}' AS key_column, CAST(sum(n) AS BIGINT) AS row_count,"
    " count(*) AS distinct_count, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS BIGINT) AS null_count,"
    " coalesce(max(n) FILTER (WHERE v IS NOT NULL), 0) / sum(n) AS top_share"
    " FROM (SELECT {k} AS v, count(*) AS n FROM {t} GROUP BY {k})"
)
KEY_UNIQUENESS_PROFILE_SQL = "\nUNION ALL\n".join(
    _KEY_PROFILE_SQL.format(t=t, k=k)
    for t, k in [
        ("order_lines", "row_id"),
        ("order_lines", "order_id"),
        ("order_lines", "customer_id"),
        ("customer_sheet", "customer_id"),
        ("product_catalog", "product_id"),
    ]
)
LATE_LINES_BY_YEAR_SQL = (
    "SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS lines, count(*) FILTER (WHERE lag_days > 30) AS late_lines,"
    " (count(*) FILTER (WHERE lag_days > 30)) / count(*) AS late_share, CAST(max(lag_days) AS INTEGER) AS max_lag_days"
    " FROM (SELECT d, datediff('day', d, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days FROM ("
    " SELECT " + PARSE_DATE_SQL.format("order_date") + " AS d, loaded_at FROM order_lines) WHERE d IS NOT NULL)"
    " GROUP BY 1"
)
BAD_DATE_LINES_SQL = (
    "SELECT row_id, order_id, order_date, ship_date, source_file, problems FROM ("
    " SELECT *, concat_ws(',', CASE WHEN od IS NULL THEN 'order_date_invalid' END,"
    " CASE WHEN sd IS NULL THEN 'ship_date_invalid' END,"
    " CASE WHEN sd < od THEN 'ship_before_order' END) AS problems FROM ("
    " SELECT *, " + PARSE_DATE_SQL.format("order_date") + " AS od, "
    + PARSE_DATE_SQL.format("ship_date") + " AS sd FROM order_lines)) WHERE problems <> ''"
)
ORPHAN_LINES_BY_CAUSE_SQL = with_model(
    "SELECT year, cause, count(*) AS line_count, "
    + CENTS_TOTAL_SQL.format("profit")
    + " AS total_profit FROM causes GROUP BY year, cause",
    extra_ctes="""orders_year AS (
  SELECT customer_id, product_id, profit, CAST(year("""
    + PARSE_DATE_SQL.format("order_date")
    + """) AS INTEGER) AS year FROM order_lines
), cause_rows AS (
  SELECT o.year, o.profit,
         o.customer_id IS NULL AS cid_null,
         c1.customer_id IS NOT NULL AS c_exact,
         c2.customer_id IS NOT NULL AS c_std,
         o.product_id IS NULL AS pid_null,
         p.product_id IS NOT NULL AS p_match,
         p.category AS category
  FROM orders_year o
  LEFT JOIN dim_customer c1 ON o.customer_id = c1.customer_id
  LEFT JOIN dim_customer c2 ON upper(trim(o.customer_id, ' ')) = c2.customer_id
  LEFT JOIN dim_product p ON o.product_id = p.product_id
), causes AS (
  SELECT year, profit, 'customer_id_null' AS cause FROM cause_rows WHERE cid_null
  UNION ALL SELECT year, profit, 'customer_id_unmatched_raw' FROM cause_rows
    WHERE NOT cid_null AND NOT c_exact AND NOT c_std
  UNION ALL SELECT year, profit, 'customer_id_unmatched_format' FROM cause_rows
    WHERE NOT cid_null AND NOT c_exact AND c_std
  UNION ALL SELECT year, profit, 'product_id_null' FROM cause_rows WHERE pid_null
  UNION ALL SELECT year, profit, 'product_id_unmatched' FROM cause_rows WHERE NOT pid_null AND NOT p_match
  UNION ALL SELECT year, profit, 'category_null' FROM cause_rows WHERE p_match AND category IS NULL
)""",
)

PRODUCT_PRICE_SPREAD_SQL = (
    "WITH "
    + DIM_PRODUCT_SQL
    + """,
ranked AS (
  SELECT q.*,
         CASE WHEN """
    + PLAIN_DECIMAL_SQL.format("price_per_product")
    + """ THEN CAST(price_per_product AS DOUBLE) END AS num,
         row_number() OVER (PARTITION BY product_id ORDER BY price_per_product NULLS FIRST,
             category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST,
             state NULLS FIRST) AS text_rank,
         row_number() OVER (PARTITION BY product_id ORDER BY CASE WHEN """
    + PLAIN_DECIMAL_SQL.format("price_per_product")
    + """ THEN 0 ELSE 1 END,
             CASE WHEN """
    + PLAIN_DECIMAL_SQL.format("price_per_product")
    + """ THEN CAST(price_per_product AS DOUBLE) END NULLS FIRST,
             category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST,
             state NULLS FIRST, price_per_product NULLS FIRST) AS num_rank
  FROM dim_product_quarantine q
)
SELECT product_id, count(*) AS row_count, min(num) AS min_price, max(num) AS max_price,
       any_value(price_per_product) FILTER (WHERE text_rank = 1) AS text_winner_price,
       any_value(price_per_product) FILTER (WHERE num_rank = 1) AS numeric_winner_price,
       any_value(price_per_product) FILTER (WHERE text_rank = 1)
         IS DISTINCT FROM any_value(price_per_product) FILTER (WHERE num_rank = 1) AS winners_differ
FROM ranked GROUP BY product_id"""
)
