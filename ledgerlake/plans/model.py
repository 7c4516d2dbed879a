"""The sales model: customer and product dimensions with their quarantine
tables, the order-line fact and its quarantine, and the profit roll-up.

Every function is a lazy ``DataFrame -> DataFrame`` transformation; nothing
here reads or writes storage.  The SQL constants state the same tables for
DuckDB over views named after the source tables; they serve as test oracles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    cents_total,
    clean_customer_name,
    clean_phone,
    flatten_line_feeds,
    is_blank,
    is_plain_decimal,
    parse_day_first_date,
    plain_decimal_value,
    round_cents,
    trim_spaces,
    upper_key,
)
from ledgerlake.operators import (
    first_row_per_key,
    join_dimension,
    keys_in,
    normalize_columns,
    select_in_order,
    trim_string_columns,
)
from ledgerlake.operators.relational import duplicate_keys
from ledgerlake.sources.schemas import (
    AGGREGATE_COLUMNS,
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
)
from ledgerlake.sources.tables import SalesSources

# ---------------------------------------------------------------- customers


def standardize_customers(customers: DataFrame) -> DataFrame:
    """snake_case names, edge spaces trimmed, upper-case ids, one-line
    addresses.  Accepts the sheet with its source headers or already renamed."""
    std = trim_string_columns(normalize_columns(customers))
    return std.withColumns(
        {
            "customer_id": upper_key(F.col("customer_id")),
            "address": flatten_line_feeds(F.col("address")),
        }
    )


def customers_with_blank_flag(customers: DataFrame) -> DataFrame:
    """Standardised rows plus ``name_blank``: which side of the split each
    row goes (true: quarantine; false: name cleaning)."""
    std = standardize_customers(customers)
    return std.withColumn("name_blank", is_blank(F.col("customer_name")))


def dim_customer_quarantine(customers: DataFrame, *, clean_then_split: bool = False) -> DataFrame:
    """Standardised rows whose name is NULL or empty, uncleaned, repeats kept.

    With ``clean_then_split`` rows whose name becomes empty after cleaning
    (``'123'``, a lone tab) are quarantined too."""
    std = standardize_customers(customers)
    blank = is_blank(F.col("customer_name"))
    if clean_then_split:
        blank = blank | is_blank(clean_customer_name(F.col("customer_name")))
    return select_in_order(std.where(blank), CUSTOMER_COLUMNS)


def clean_customers(customers: DataFrame, *, clean_then_split: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Rows kept for the dimension, with names and phones cleaned; ``keep``
    names further columns to carry along."""
    std = standardize_customers(customers)
    kept = std.where(~is_blank(F.col("customer_name")))
    cleaned = kept.withColumns(
        {
            "customer_name": clean_customer_name(F.col("customer_name")),
            "phone": clean_phone(F.col("phone")),
        }
    )
    if clean_then_split:
        cleaned = cleaned.where(~is_blank(F.col("customer_name")))
    return select_in_order(cleaned, [*CUSTOMER_COLUMNS, *keep])


def dim_customer(customers: DataFrame, *, clean_then_split: bool = False) -> DataFrame:
    """One cleaned row per customer id (NULL ids form one group), type 1.

    The survivor of a repeated id is its smallest row in column order, which
    is deterministic and lets Spark pre-aggregate before the shuffle."""
    return first_row_per_key(clean_customers(customers, clean_then_split=clean_then_split), ["customer_id"])


# ----------------------------------------------------------------- products

TEXT_PRICE_ORDER = "text"
NUMERIC_PRICE_ORDER = "numeric"


def standardize_products(products: DataFrame) -> DataFrame:
    """snake_case names and edge spaces trimmed; values otherwise unchanged."""
    return select_in_order(trim_string_columns(normalize_columns(products)), PRODUCT_COLUMNS)


def price_rank(price_order: str) -> list:
    """Sort keys that pick the winning row of a repeated product id."""
    price = F.col("price_per_product")
    if price_order == TEXT_PRICE_ORDER:
        # Text order by code point, NULL first: '100' beats '20'.
        return [price]
    if price_order == NUMERIC_PRICE_ORDER:
        # Plain decimals by value first; other text and NULL after every number.
        return [F.when(is_plain_decimal(price), 0).otherwise(1), plain_decimal_value(price)]
    raise ValueError(f"unknown price order {price_order!r}")


def dim_product(products: DataFrame, *, price_order: str = TEXT_PRICE_ORDER) -> DataFrame:
    """One row per product id: a non-repeated id's row, the lowest-price row
    of a repeated id, and every row with a NULL id (never deduplicated)."""
    std = standardize_products(products)
    keyed = std.where(F.col("product_id").isNotNull())
    winners = first_row_per_key(keyed, ["product_id"], price_rank(price_order))
    return winners.unionByName(std.where(F.col("product_id").isNull()))


def dim_product_quarantine(products: DataFrame) -> DataFrame:
    """Every row of a non-NULL product id that occurs twice or more, winner
    included, identical rows kept."""
    std = standardize_products(products)
    repeated = duplicate_keys(std, "product_id")
    return keys_in(std, repeated, "product_id")


# -------------------------------------------------------------------- facts


def raw_orders(order_lines: DataFrame) -> DataFrame:
    """The raw orders table: order lines without their two landing columns,
    and without columns that the feed lacks."""
    named = normalize_columns(order_lines)
    return select_in_order(named, [c for c in ORDER_COLUMNS if c in named.columns])


def typed_orders(orders: DataFrame, *, standardize_keys: bool = False) -> DataFrame:
    """Order lines with parsed dates, order year and rounded profit."""
    orders = normalize_columns(orders)
    customer_id = F.col("customer_id")
    product_id = F.col("product_id")
    if standardize_keys:
        customer_id = upper_key(trim_spaces(customer_id))
        product_id = trim_spaces(product_id)
    order_date = parse_day_first_date(F.col("order_date"))
    return orders.select(
        product_id.alias("product_id"),
        customer_id.alias("customer_id"),
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("order_id"),
        order_date.alias("order_date"),
        parse_day_first_date(F.col("ship_date")).alias("ship_date"),
        F.col("ship_mode"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("price").cast("double").alias("price"),
        F.col("discount").cast("double").alias("discount"),
        F.col("profit").cast("double").alias("profit"),
        F.year(order_date).alias("year"),
        round_cents(F.col("profit").cast("double")).alias("profit_rounded"),
    )


def with_customers(
    lines: DataFrame, dim_customer_df: DataFrame, bound: DataFrame | None = None, hot: Mapping | None = None
) -> DataFrame:
    """Order lines with the customer's name and country where the id matches."""
    customers = dim_customer_df.select("customer_id", "customer_name", "country")
    return join_dimension(lines, customers, "customer_id", row_bound=bound, hot=hot)


def fact_order(
    orders: DataFrame,
    dim_customer_df: DataFrame,
    dim_product_df: DataFrame,
    *,
    customer_bound: DataFrame | None = None,
    product_bound: DataFrame | None = None,
    standardize_keys: bool = False,
    hot: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """One row per order line, losses included, enriched with the customer's
    name and country and the product's category and sub-category.

    Ids match exactly (a lower-case or padded order-side id stays unmatched
    unless ``standardize_keys``).  Each dimension is broadcast when its
    ``*_bound`` source proves it small, so the fact is not shuffled; a larger
    one is joined by a salted shuffle that spreads hot and NULL keys (see
    ``ledgerlake.operators.join_dimension``); ``hot`` names the hot values of
    ``customer_id`` and ``product_id`` where they are known, as a stream needs."""
    typed = typed_orders(orders, standardize_keys=standardize_keys)
    products = dim_product_df.select("product_id", "category", "sub_category")
    hot = hot or {}
    enriched = with_customers(typed, dim_customer_df, customer_bound, hot.get("customer_id"))
    enriched = join_dimension(
        enriched, products, "product_id", row_bound=product_bound, hot=hot.get("product_id"), lines=typed
    )
    return select_in_order(enriched, FACT_COLUMNS)


def fact_order_quarantine(fact: DataFrame) -> DataFrame:
    """Copy of fact lines lacking a customer name or a category."""
    return fact.where(F.col("customer_name").isNull() | F.col("category").isNull())


def aggregate_profit(fact: DataFrame) -> DataFrame:
    """Profit by year, category, sub-category and customer: raw profits
    summed exactly and rounded once; NULL is a group value."""
    keys = AGGREGATE_COLUMNS[:-1]
    return fact.groupBy(*keys).agg(cents_total(F.col("profit")).alias("total_profit"))


@dataclass
class SalesModel:
    """The model's tables derived lazily from the raw sources, each built
    once per instance so a job that needs several shares their plans."""

    sources: SalesSources
    price_order: str = TEXT_PRICE_ORDER
    clean_then_split: bool = False
    standardize_keys: bool = False
    # Write the fact once to the checkpoint folder when several results
    # read it, instead of recomputing it for each.
    materialize_fact: bool = False

    @cached_property
    def orders(self) -> DataFrame:
        return raw_orders(self.sources.order_lines)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.sources.customer_sheet, clean_then_split=self.clean_then_split)

    @cached_property
    def dim_customer_quarantine(self) -> DataFrame:
        return dim_customer_quarantine(self.sources.customer_sheet, clean_then_split=self.clean_then_split)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.sources.product_catalog, price_order=self.price_order)

    @cached_property
    def dim_product_quarantine(self) -> DataFrame:
        return dim_product_quarantine(self.sources.product_catalog)

    @cached_property
    def typed_lines(self) -> DataFrame:
        """The fact's lines without attributes, for totals that need none."""
        return typed_orders(self.orders, standardize_keys=self.standardize_keys)

    @cached_property
    def customer_lines(self) -> DataFrame:
        """The fact's lines with customers only, for reports without products."""
        return with_customers(self.typed_lines, self.dim_customer, self.sources.customer_sheet)

    @cached_property
    def fact_order(self) -> DataFrame:
        fact = fact_order(
            self.orders,
            self.dim_customer,
            self.dim_product,
            customer_bound=self.sources.customer_sheet,
            product_bound=self.sources.product_catalog,
            standardize_keys=self.standardize_keys,
        )
        return fact.checkpoint() if self.materialize_fact else fact

    @cached_property
    def fact_order_quarantine(self) -> DataFrame:
        return fact_order_quarantine(self.fact_order)

    @cached_property
    def aggregate_profit(self) -> DataFrame:
        return aggregate_profit(self.fact_order)


# ------------------------------------------------------------- SQL oracles
# The same tables in DuckDB SQL, as common table expressions over views
# named order_lines, customer_sheet and product_catalog.

CUSTOMER_STANDARDIZED_SQL = r"""
customers_std AS (
  SELECT upper(trim(customer_id, ' ')) AS customer_id,
         trim(customer_name, ' ') AS customer_name,
         trim(email, ' ') AS email,
         trim(phone, ' ') AS phone,
         replace(trim(address, ' '), chr(10), ' ') AS address,
         trim(segment, ' ') AS segment,
         trim(country, ' ') AS country,
         trim(city, ' ') AS city,
         trim(state, ' ') AS state,
         trim(postal_code, ' ') AS postal_code,
         trim(region, ' ') AS region
  FROM customer_sheet
)"""

CLEAN_NAME_SQL = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace({0}, "
    r"'[^\p{{L}} \t\n\x0B\f\r''\-]', '', 'g'), '^-+', ''), '-+$', ''), "
    r"'[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')"
)

CLEAN_PHONE_SQL = "CASE WHEN {0} = '#ERROR!' OR regexp_full_match({0}, '-[0-9]+') THEN NULL ELSE {0} END"

DIM_CUSTOMER_SQL = (
    CUSTOMER_STANDARDIZED_SQL
    + """,
customers_clean AS (
  SELECT customer_id, """
    + CLEAN_NAME_SQL.format("customer_name")
    + """ AS customer_name, email, """
    + CLEAN_PHONE_SQL.format("phone")
    + """ AS phone,
         address, segment, country, city, state, postal_code, region
  FROM customers_std
  WHERE customer_name IS NOT NULL AND customer_name <> ''
),
dim_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY customer_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST,
               address NULLS FIRST, segment NULLS FIRST, country NULLS FIRST,
               city NULLS FIRST, state NULLS FIRST, postal_code NULLS FIRST,
               region NULLS FIRST) AS rn
    FROM customers_clean)
  WHERE rn = 1
),
dim_customer_quarantine AS (
  SELECT * FROM customers_std WHERE customer_name IS NULL OR customer_name = ''
)"""
)

DIM_PRODUCT_SQL = r"""
products_std AS (
  SELECT trim(product_id, ' ') AS product_id, trim(category, ' ') AS category,
         trim(sub_category, ' ') AS sub_category, trim(product_name, ' ') AS product_name,
         trim(state, ' ') AS state, trim(price_per_product, ' ') AS price_per_product
  FROM product_catalog
),
product_counts AS (
  SELECT product_id, count(*) AS n FROM products_std
  WHERE product_id IS NOT NULL GROUP BY product_id
),
dim_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id
      ORDER BY price_per_product NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST,
               product_name NULLS FIRST, state NULLS FIRST) AS rn
    FROM products_std WHERE product_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT * FROM products_std WHERE product_id IS NULL
),
dim_product_quarantine AS (
  SELECT p.* FROM products_std p JOIN product_counts c ON p.product_id = c.product_id
  WHERE c.n > 1
)"""

PARSE_DATE_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
    "THEN CAST(try_strptime({0}, '%d/%m/%Y') AS DATE) END"
)

EXACT_SQL = "CAST(CAST({0} AS VARCHAR) AS DECIMAL(38,18))"
CENTS_TOTAL_SQL = "CAST(round(sum(" + EXACT_SQL + "), 2) AS DOUBLE)"
ROUND_CENTS_SQL = "CAST(round(" + EXACT_SQL + ", 2) AS DOUBLE)"

FACT_ORDER_SQL = (
    DIM_CUSTOMER_SQL
    + ","
    + DIM_PRODUCT_SQL
    + """,
orders_typed AS (
  SELECT product_id, customer_id, row_id, order_id,
         """
    + PARSE_DATE_SQL.format("order_date")
    + """ AS order_date,
         """
    + PARSE_DATE_SQL.format("ship_date")
    + """ AS ship_date,
         ship_mode, quantity, price, discount, profit,
         """
    + ROUND_CENTS_SQL.format("profit")
    + """ AS profit_rounded
  FROM order_lines
),
fact_order AS (
  SELECT o.product_id, o.customer_id, o.row_id, o.order_id, o.order_date, o.ship_date,
         o.ship_mode, o.quantity, o.price, o.discount, o.profit,
         CAST(year(o.order_date) AS INTEGER) AS year, o.profit_rounded,
         c.customer_name, c.country, p.category, p.sub_category
  FROM orders_typed o
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON o.product_id = p.product_id
),
fact_order_quarantine AS (
  SELECT * FROM fact_order WHERE customer_name IS NULL OR category IS NULL
),
aggregate_profit AS (
  SELECT year, category, sub_category, customer_id, customer_name,
         """
    + CENTS_TOTAL_SQL.format("profit")
    + """ AS total_profit
  FROM fact_order GROUP BY ALL
)"""
)


def with_model(select: str, extra_ctes: str = "") -> str:
    """A full DuckDB query: the model's CTEs, any ``extra_ctes`` (each
    ``name AS (...)``, comma separated), then ``select``."""
    more = ",\n" + extra_ctes if extra_ctes else ""
    return "WITH " + FACT_ORDER_SQL + more + "\n" + select


DIM_CUSTOMER_ORACLE = "WITH " + DIM_CUSTOMER_SQL + "\nSELECT * FROM dim_customer"
DIM_CUSTOMER_QUARANTINE_ORACLE = "WITH " + DIM_CUSTOMER_SQL + "\nSELECT * FROM dim_customer_quarantine"
DIM_PRODUCT_ORACLE = "WITH " + DIM_PRODUCT_SQL + "\nSELECT * FROM dim_product"
DIM_PRODUCT_QUARANTINE_ORACLE = "WITH " + DIM_PRODUCT_SQL + "\nSELECT * FROM dim_product_quarantine"
FACT_ORDER_ORACLE = with_model("SELECT * FROM fact_order")
FACT_ORDER_QUARANTINE_ORACLE = with_model("SELECT * FROM fact_order_quarantine")
AGGREGATE_PROFIT_ORACLE = with_model("SELECT * FROM aggregate_profit")

CUSTOMER_STANDARDIZED_ORACLE = (
    "WITH "
    + CUSTOMER_STANDARDIZED_SQL
    + "\nSELECT *, (customer_name IS NULL OR customer_name = '') AS name_blank FROM customers_std"
)

TRIM_STRING_COLUMNS_SQL = "SELECT " + ", ".join(
    f"trim({c}, ' ') AS {c}" for c in CUSTOMER_COLUMNS
) + " FROM customer_sheet"

DIM_CUSTOMER_CLEAN_THEN_SPLIT_SQL = with_model(
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, address NULLS FIRST,
             segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
             postal_code NULLS FIRST, region NULLS FIRST) AS rn
  FROM customers_clean WHERE customer_name <> '')
WHERE rn = 1"""
)

PLAIN_DECIMAL_SQL = "regexp_full_match(coalesce({0}, ''), '[+-]?[0-9]+(\\.[0-9]+)?')"

DIM_PRODUCT_NUMERIC_PRICE_SQL = (
    "WITH "
    + DIM_PRODUCT_SQL
    + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY product_id
    ORDER BY CASE WHEN """
    + PLAIN_DECIMAL_SQL.format("price_per_product")
    + """ THEN 0 ELSE 1 END,
             CASE WHEN """
    + PLAIN_DECIMAL_SQL.format("price_per_product")
    + """ THEN CAST(price_per_product AS DOUBLE) END NULLS FIRST,
             category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST,
             state NULLS FIRST, price_per_product NULLS FIRST) AS rn
  FROM products_std WHERE product_id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM products_std WHERE product_id IS NULL"""
)

FACT_ORDER_STANDARDIZED_KEYS_SQL = with_model(
    """SELECT o.product_id, o.customer_id, o.row_id, o.order_id, o.order_date, o.ship_date,
       o.ship_mode, o.quantity, o.price, o.discount, o.profit,
       CAST(year(o.order_date) AS INTEGER) AS year, o.profit_rounded,
       c.customer_name, c.country, p.category, p.sub_category
FROM (SELECT * REPLACE (upper(trim(customer_id, ' ')) AS customer_id, trim(product_id, ' ') AS product_id)
      FROM orders_typed) o
LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
LEFT JOIN dim_product p ON o.product_id = p.product_id"""
)
