"""The data-quality rules of every stage, and the report that unions them.

Each table's rules run as one aggregation pass over that table (see
``ledgerlake.operators.quality``); uniqueness runs as a group-by so a hot
key is pre-aggregated.  Schema rules are decided from metadata.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerlake.functions import is_blank, round_cents
from ledgerlake.functions.text import NAME_SYMBOL, NEGATIVE_INTEGER, PHONE_ERROR_MARKER, WHITESPACE
from ledgerlake.operators.quality import (
    MUST_BE_POSITIVE,
    MUST_BE_ZERO,
    Rule,
    constant_report,
    count_where,
    evaluate,
    union_reports,
    uniqueness_report,
)
from ledgerlake.sources.schemas import (
    AGGREGATE_COLUMNS,
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    PRODUCT_COLUMNS,
    REQUIRED_SOURCE_COLUMNS,
)
from ledgerlake.sources.tables import UnreadableTable, find_table

# Required columns of every table the rules look at.
REQUIRED_COLUMNS = {
    **REQUIRED_SOURCE_COLUMNS,
    "dim_customer": CUSTOMER_COLUMNS,
    "dim_product": PRODUCT_COLUMNS,
    "fact_order": FACT_COLUMNS,
    "aggregate_profit": AGGREGATE_COLUMNS,
}

SNAKE_CASE = re.compile(r"[a-z0-9_]*")

# Rules that describe the data rather than guard it: reported, never gating.
NON_GATING = [("dim_product_quarantine", "not_empty")]
NON_GATING_PREFIXES = ["any_negative:"]


# The tables the rules read, by name (``orders``, ``customers``,
# ``products``, the dimensions, quarantines, fact and roll-up), stored or
# lazily built.  A report only reads the tables it names.
ModelTables = Mapping[str, DataFrame]


# --------------------------------------------------------------- schema rules


def schema_rows(table: str, df: DataFrame) -> list[tuple[str, str, int, str]]:
    """``has_columns`` for every table; ``snake_case`` for the dimensions;
    ``date_types`` for the fact.  Decided from the schema alone."""
    names = df.columns
    rows = [(table, "has_columns", sum(c not in names for c in REQUIRED_COLUMNS[table]), MUST_BE_ZERO)]
    if table in ("dim_customer", "dim_product"):
        rows.append((table, "snake_case", sum(not SNAKE_CASE.fullmatch(c) for c in names), MUST_BE_ZERO))
    if table == "fact_order":
        types = {f.name: f.dataType for f in df.schema.fields}
        bad = sum(not isinstance(types.get(c), DateType) for c in ("order_date", "ship_date"))
        rows.append((table, "date_types", bad, MUST_BE_ZERO))
    return rows


def schema_outcomes(table: str, df: DataFrame) -> list[tuple[str, str, int, bool]]:
    """The schema rules of one table as report rows."""
    return [(t, rule, observed, observed == 0) for t, rule, observed, _ in schema_rows(table, df)]


SCHEMA_TABLES = ["orders", "customers", "products", "dim_customer", "dim_product", "fact_order", "aggregate_profit"]


SOURCE_TABLES = SCHEMA_TABLES[:3]


def check_required_columns(spark: SparkSession, t: ModelTables) -> DataFrame:
    """The schema rules of all tables.  When a source lacks a column, the
    built tables can't exist and count as lacking all of theirs."""
    rows = [r for name in SOURCE_TABLES for r in schema_rows(name, t[name])]
    built = [name for name in SCHEMA_TABLES if name not in SOURCE_TABLES]
    if any(missing for _, _, missing, _ in rows):
        rows += [(name, "has_columns", len(REQUIRED_COLUMNS[name]), MUST_BE_ZERO) for name in built]
    else:
        rows += [r for name in built for r in schema_rows(name, t[name])]
    return constant_report(spark, rows)


# ----------------------------------------------------------- aggregate rules


def not_empty(table: str) -> Rule:
    return Rule(table, "not_empty", F.count(F.lit(1)), MUST_BE_POSITIVE)


def not_null(table: str, column: str) -> Rule:
    return Rule(table, f"not_null:{column}", count_where(F.col(column).isNull()))


NOT_EMPTY_TABLES = [
    "orders",
    "customers",
    "products",
    "dim_customer",
    "dim_product",
    "dim_product_quarantine",
    "fact_order",
    "aggregate_profit",
]


def dim_customer_rules() -> list[Rule]:
    name = F.col("customer_name")
    phone = F.col("phone")
    cid = F.col("customer_id")
    return [
        Rule("dim_customer", "not_blank:customer_name", count_where(is_blank(name))),
        Rule("dim_customer", "no_digit:customer_name", count_where(name.rlike("[0-9]"))),
        Rule("dim_customer", "no_symbol:customer_name", count_where(name.rlike(NAME_SYMBOL))),
        Rule("dim_customer", "no_edge_hyphen:customer_name", count_where(name.rlike(r"^-|-\z"))),
        Rule("dim_customer", "no_double_space:customer_name", count_where(name.rlike(f"[{WHITESPACE}]{{2}}"))),
        Rule("dim_customer", "no_negative_phone:phone", count_where(phone.rlike(NEGATIVE_INTEGER))),
        Rule("dim_customer", "no_error_marker:phone", count_where(phone == F.lit(PHONE_ERROR_MARKER))),
        Rule("dim_customer", "trimmed:customer_name", count_where(name != F.trim(name))),
        Rule("dim_customer", "upper:customer_id", count_where(cid != F.upper(cid))),
    ]


def fact_rules() -> list[Rule]:
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    return [
        not_null("fact_order", "order_id"),
        not_null("fact_order", "order_date"),
        not_null("fact_order", "ship_date"),
        Rule("fact_order", "ship_not_before_order", count_where(ship_date < order_date)),
        Rule("fact_order", "derived:year", count_where(F.col("year") != F.year(order_date))),
        Rule(
            "fact_order",
            "derived:profit_rounded",
            count_where(F.col("profit_rounded") != round_cents(F.col("profit"))),
        ),
        Rule("fact_order", "any_negative:profit", count_where(F.col("profit") < 0), MUST_BE_POSITIVE),
        Rule("fact_order", "any_joined:customer_name", count_where(F.col("customer_name").isNotNull()), MUST_BE_POSITIVE),
        Rule("fact_order", "any_joined:category", count_where(F.col("category").isNotNull()), MUST_BE_POSITIVE),
    ]


# Which rule families each check query reports, by rule-name prefix.
RULE_FAMILIES = {
    "check_not_empty": ("not_empty",),
    "check_not_null": ("not_null:",),
    "check_not_blank_names": ("not_blank:",),
    "check_name_patterns": ("no_digit:", "no_symbol:", "no_edge_hyphen:", "no_double_space:", "no_negative_phone:"),
    "check_phone_values": ("no_error_marker:",),
    "check_canonical_values": ("trimmed:", "upper:"),
    "check_ship_after_order": ("ship_not_before_order",),
    "check_derived_columns": ("derived:",),
    "check_expected_presence": ("any_negative:", "any_joined:"),
}


def table_rules(table: str) -> list[Rule]:
    """Every aggregate rule of one table."""
    rules: list[Rule] = []
    if table in NOT_EMPTY_TABLES:
        rules.append(not_empty(table))
    if table == "orders":
        rules += [not_null("orders", "customer_id"), not_null("orders", "product_id")]
    if table == "dim_customer":
        rules += dim_customer_rules()
    if table == "fact_order":
        rules += fact_rules()
    if table == "aggregate_profit":
        rules.append(
            Rule("aggregate_profit", "any_negative:total_profit", count_where(F.col("total_profit") < 0), MUST_BE_POSITIVE)
        )
    return rules


UNIQUE_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "aggregate_profit": ["year", "category", "sub_category", "customer_id"],
}


def quarantine_contained(product_quarantine: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """Rule ``contained_in:dim_product``: distinct quarantined ids (NULL a
    value) absent from the dimension, matched NULL-safely."""
    q = product_quarantine.select(F.col("product_id").alias("qid")).distinct()
    d = dim_product_df.select(F.col("product_id").alias("did")).distinct()
    missing = q.join(d, q["qid"].eqNullSafe(d["did"]), "left_anti")
    obs = missing.agg(F.count(F.lit(1)).alias("observed"))
    return obs.select(
        F.lit("dim_product_quarantine").alias("table_name"),
        F.lit("contained_in:dim_product").alias("rule"),
        F.col("observed"),
        (F.col("observed") == 0).alias("passed"),
    )


def aggregate_rules_report(t: ModelTables, table: str, prefixes: tuple[str, ...] | None = None) -> DataFrame | None:
    rules = table_rules(table)
    if prefixes is not None:
        rules = [r for r in rules if r.name.startswith(prefixes)]
    return evaluate(t[table], rules) if rules else None


def family_report(t: ModelTables, family: str) -> DataFrame:
    """The report of one check query (one family of rules over all tables)."""
    prefixes = RULE_FAMILIES[family]
    tables = ["orders", "customers", "products", "dim_customer", "dim_product",
              "dim_product_quarantine", "fact_order", "aggregate_profit"]
    parts = [p for name in tables if name in t and (p := aggregate_rules_report(t, name, prefixes)) is not None]
    return union_reports(parts)


def check_unique_keys(t: ModelTables) -> DataFrame:
    return union_reports([uniqueness_report(t[name], name, keys) for name, keys in UNIQUE_KEYS.items()])


def check_quarantine_contained(t: ModelTables) -> DataFrame:
    return quarantine_contained(t["dim_product_quarantine"], t["dim_product"])


def reconciliation_rule(reconciliation: DataFrame) -> DataFrame:
    """Rule ``total_matches_fact``: absolute difference in whole cents."""
    return reconciliation.select(
        F.lit("aggregate_profit").alias("table_name"),
        F.lit("total_matches_fact").alias("rule"),
        F.coalesce(F.round(F.abs(F.col("difference")) * 100), F.lit(0)).cast("bigint").alias("observed"),
        F.col("passed"),
    )


def stage_rules_report(spark: SparkSession, t: ModelTables, tables: list[str], reconciliation: DataFrame | None = None) -> DataFrame:
    """Every rule of the given tables, as one report."""
    parts: list[DataFrame] = []
    schema = [r for name in tables if name in SCHEMA_TABLES for r in schema_rows(name, t[name])]
    if schema:
        parts.append(constant_report(spark, schema))
    for name in tables:
        rep = aggregate_rules_report(t, name)
        if rep is not None:
            parts.append(rep)
        if name in UNIQUE_KEYS:
            parts.append(uniqueness_report(t[name], name, UNIQUE_KEYS[name]))
    if "dim_product_quarantine" in tables:
        parts.append(quarantine_contained(t["dim_product_quarantine"], t["dim_product"]))
    if "aggregate_profit" in tables and reconciliation is not None:
        parts.append(reconciliation_rule(reconciliation))
    return union_reports(parts)


# The tables that a refresh leaves behind when nothing halts it.
EXPECTED_TABLES = [
    "orders",
    "customers",
    "products",
    "dim_customer",
    "dim_customer_quarantine",
    "dim_product",
    "dim_product_quarantine",
    "fact_order",
    "aggregate_profit",
]


def check_tables_exist(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rule ``exists``: each expected table is found by its name and can be
    read, even if it has no rows.  A missing one fails; it is no error."""

    def stored(name: str) -> int:
        try:
            return int(find_table(spark, warehouse, name) is not None)
        except UnreadableTable:
            return 0

    return constant_report(spark, [(name, "exists", stored(name), MUST_BE_POSITIVE) for name in EXPECTED_TABLES])


ALL_TABLES = [
    "orders",
    "customers",
    "products",
    "dim_customer_quarantine",
    "dim_customer",
    "dim_product_quarantine",
    "dim_product",
    "fact_order_quarantine",
    "fact_order",
    "aggregate_profit",
]


def stage_quality_report(spark: SparkSession, t: ModelTables, reconciliation: DataFrame) -> DataFrame:
    """All rules of every stage, evaluated without halting."""
    return stage_rules_report(spark, t, ALL_TABLES, reconciliation)


# ------------------------------------------------------------- SQL oracles
# Each rule as one DuckDB row over the model's CTEs; ``orders`` is the raw
# order lines, ``customers`` and ``products`` the raw sheets.

_SOURCES = {"orders": "order_lines", "customers": "customer_sheet", "products": "product_catalog"}

_SQL_SYMBOL = r"'[^\p{L} \t\n\x0B\f\r''\-]'"
_SQL_WS2 = r"'[ \t\n\x0B\f\r]{2}'"


def _rule_sql(table: str, rule: str, observed: str, expect: str = MUST_BE_ZERO) -> str:
    test = "= 0" if expect == MUST_BE_ZERO else "> 0"
    source = _SOURCES.get(table, table)
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST({observed} AS BIGINT) AS observed,"
        f" CAST({observed} AS BIGINT) {test} AS passed FROM {source}"
    )


def _count(cond: str) -> str:
    return f"count(*) FILTER (WHERE {cond})"


_FAMILY_SQL = {
    "check_not_empty": [_rule_sql(t, "not_empty", "count(*)", MUST_BE_POSITIVE) for t in NOT_EMPTY_TABLES],
    "check_not_null": [
        _rule_sql("orders", "not_null:customer_id", _count("customer_id IS NULL")),
        _rule_sql("orders", "not_null:product_id", _count("product_id IS NULL")),
        _rule_sql("fact_order", "not_null:order_id", _count("order_id IS NULL")),
        _rule_sql("fact_order", "not_null:order_date", _count("order_date IS NULL")),
        _rule_sql("fact_order", "not_null:ship_date", _count("ship_date IS NULL")),
    ],
    "check_not_blank_names": [
        _rule_sql("dim_customer", "not_blank:customer_name", _count("customer_name IS NULL OR customer_name = ''"))
    ],
    "check_name_patterns": [
        _rule_sql("dim_customer", "no_digit:customer_name", _count("regexp_matches(customer_name, '[0-9]')")),
        _rule_sql("dim_customer", "no_symbol:customer_name", _count(f"regexp_matches(customer_name, {_SQL_SYMBOL})")),
        _rule_sql("dim_customer", "no_edge_hyphen:customer_name", _count("regexp_matches(customer_name, '^-|-$')")),
        _rule_sql("dim_customer", "no_double_space:customer_name", _count(f"regexp_matches(customer_name, {_SQL_WS2})")),
        _rule_sql("dim_customer", "no_negative_phone:phone", _count("regexp_full_match(phone, '-[0-9]+')")),
    ],
    "check_phone_values": [_rule_sql("dim_customer", "no_error_marker:phone", _count("phone = '#ERROR!'"))],
    "check_canonical_values": [
        _rule_sql("dim_customer", "trimmed:customer_name", _count("customer_name <> trim(customer_name, ' ')")),
        _rule_sql("dim_customer", "upper:customer_id", _count("customer_id <> upper(customer_id)")),
    ],
    "check_ship_after_order": [
        _rule_sql("fact_order", "ship_not_before_order", _count("ship_date < order_date"))
    ],
    "check_derived_columns": [
        _rule_sql("fact_order", "derived:year", _count("year <> year(order_date)")),
        _rule_sql(
            "fact_order",
            "derived:profit_rounded",
            _count("profit_rounded <> CAST(round(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE)"),
        ),
    ],
    "check_expected_presence": [
        _rule_sql("fact_order", "any_negative:profit", _count("profit < 0"), MUST_BE_POSITIVE),
        _rule_sql("fact_order", "any_joined:customer_name", _count("customer_name IS NOT NULL"), MUST_BE_POSITIVE),
        _rule_sql("fact_order", "any_joined:category", _count("category IS NOT NULL"), MUST_BE_POSITIVE),
        _rule_sql("aggregate_profit", "any_negative:total_profit", _count("total_profit < 0"), MUST_BE_POSITIVE),
    ],
}

_UNIQUE_SQL = [
    f"SELECT '{t}' AS table_name, 'unique:{','.join(k)}' AS rule,"
    f" (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS observed,"
    f" (SELECT count(*) FROM {t}) = (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS passed"
    for t, k in UNIQUE_KEYS.items()
]

_CONTAINED_SQL = (
    "SELECT 'dim_product_quarantine' AS table_name, 'contained_in:dim_product' AS rule, count(*) AS observed,"
    " count(*) = 0 AS passed FROM (SELECT DISTINCT product_id FROM dim_product_quarantine) q"
    " WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id IS NOT DISTINCT FROM q.product_id)"
)

# Schema rules hold by construction of the tables: nothing missing.
_SCHEMA_SQL = [
    f"SELECT '{t}' AS table_name, '{r}' AS rule, CAST(0 AS BIGINT) AS observed, true AS passed"
    for t in SCHEMA_TABLES
    for r in (
        ["has_columns"]
        + (["snake_case"] if t in ("dim_customer", "dim_product") else [])
        + (["date_types"] if t == "fact_order" else [])
    )
]


def _model_union(parts: list[str]) -> str:
    from ledgerlake.plans.model import with_model

    return with_model("\nUNION ALL\n".join(parts))


FAMILY_SQL = {name: _model_union(parts) for name, parts in _FAMILY_SQL.items()}
CHECK_UNIQUE_KEYS_SQL = _model_union(_UNIQUE_SQL)
CHECK_QUARANTINE_CONTAINED_SQL = _model_union([_CONTAINED_SQL])
CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(_SCHEMA_SQL)

PROFIT_RECONCILIATION_SQL_BODY = """SELECT fact_total, aggregate_total,
       CAST(round(CAST(CAST(aggregate_total AS VARCHAR) AS DECIMAL(38,18))
                  - CAST(CAST(fact_total AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS difference,
       groups, (groups + 1) * 0.005 AS drift_bound
FROM (SELECT CAST(round(sum(CAST(CAST(profit AS VARCHAR) AS DECIMAL(38,18))), 2) AS DOUBLE) AS fact_total
      FROM fact_order) f,
     (SELECT CAST(round(sum(CAST(CAST(total_profit AS VARCHAR) AS DECIMAL(38,18))), 2) AS DOUBLE) AS aggregate_total,
             count(*) AS groups FROM aggregate_profit) a"""


def _reconciliation_sql() -> str:
    from ledgerlake.plans.model import with_model

    return with_model(
        "SELECT *, coalesce(difference = 0, false) AS passed,"
        " coalesce(abs(difference) <= drift_bound, false) AS within_bound FROM (" + PROFIT_RECONCILIATION_SQL_BODY + ")"
    )


PROFIT_RECONCILIATION_SQL = _reconciliation_sql()


def _stage_report_sql() -> str:
    from ledgerlake.plans.model import with_model

    parts = list(_SCHEMA_SQL)
    for family in _FAMILY_SQL.values():
        parts += family
    parts += _UNIQUE_SQL + [_CONTAINED_SQL]
    parts.append(
        "SELECT 'aggregate_profit' AS table_name, 'total_matches_fact' AS rule,"
        " CAST(coalesce(round(abs(difference) * 100), 0) AS BIGINT) AS observed,"
        " coalesce(difference = 0, false) AS passed FROM (" + PROFIT_RECONCILIATION_SQL_BODY + ")"
    )
    return with_model("\nUNION ALL\n".join(parts))


STAGE_QUALITY_REPORT_SQL = _stage_report_sql()
