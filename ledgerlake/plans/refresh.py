"""Full refresh: rebuild all ten tables in stage order, gating each stage.

Stages exchange data only through stored tables, which cuts lineage between
stages.  Most rules of a stage's gate are counted while its tables are
written; the rest read the key columns of what was stored.  Every
write fully replaces its table (a static overwrite, so the year-partitioned
fact loses every old partition), which makes a rerun after a stopped run
land on exactly the state of one clean run: partial files of the stopped
run sit in the folders the rerun replaces.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.columns import normalize_columns
from ledgerlake.operators.quality import (
    gating_failures,
    literal_rows,
    outcome,
    resolved_rules,
    union_reports,
    uniqueness_report,
)
from ledgerlake.plans import model
from ledgerlake.plans.checks import (
    NON_GATING,
    NON_GATING_PREFIXES,
    SCHEMA_TABLES,
    UNIQUE_KEYS,
    quarantine_contained,
    reconciliation_rule,
    schema_outcomes,
    table_rules,
)
from ledgerlake.plans.reports import profit_reconciliation
from ledgerlake.sources.schemas import (
    AGGREGATE_COLUMNS,
    CUSTOMER_COLUMNS,
    FACT_COLUMNS,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
)
from ledgerlake.sources.tables import SalesSources, read_table, write_measured

LOG = logging.getLogger("ledgerlake")

RESULT_SCHEMA = "stage string, table_name string, status string, row_count bigint"


@dataclass(frozen=True)
class Stage:
    name: str
    tables: tuple[str, ...]
    after: tuple[str, ...]


# Stage graph: each stage runs only when every stage it follows passed.
STAGES = (
    Stage("orders", ("orders",), ()),
    Stage("products", ("products",), ()),
    Stage("customers", ("customers",), ()),
    Stage("dim_customer", ("dim_customer_quarantine", "dim_customer"), ("customers",)),
    Stage("dim_product", ("dim_product_quarantine", "dim_product"), ("products",)),
    Stage("fact", ("fact_order_quarantine", "fact_order"), ("orders", "dim_customer", "dim_product")),
    Stage("aggregate_profit", ("aggregate_profit",), ("fact",)),
)

TABLE_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
    "dim_customer": CUSTOMER_COLUMNS,
    "dim_customer_quarantine": CUSTOMER_COLUMNS,
    "dim_product": PRODUCT_COLUMNS,
    "dim_product_quarantine": PRODUCT_COLUMNS,
    "fact_order": FACT_COLUMNS,
    "fact_order_quarantine": FACT_COLUMNS,
    "aggregate_profit": AGGREGATE_COLUMNS,
}

# One refresh at a time per warehouse within this driver.
_RUNNING: set[str] = set()
_RUNNING_LOCK = threading.Lock()


class RefreshAlreadyRunning(RuntimeError):
    pass


@dataclass(frozen=True)
class ModelOptions:
    """Variants of the model a refresh can build: the numeric product price
    winner, quarantining names blank after cleaning, and standardising the
    order side's ids before the fact's joins."""

    price_order: str = model.TEXT_PRICE_ORDER
    clean_then_split: bool = False
    standardize_keys: bool = False


PARTITIONED_BY = {"fact_order": "year"}


@dataclass
class Warehouse:
    """The model's stored tables under one folder.

    ``source`` gives a table that this run hasn't stored: a raw feed, or a
    table built on the fly for a job that stores only some of them."""

    spark: SparkSession
    root: str
    source: Callable[[str], DataFrame]
    options: ModelOptions = ModelOptions()
    rows: dict[str, int] = field(default_factory=dict)
    measured: dict[str, list[tuple[str, str, int, bool]]] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """A table in snake_case and declared column order.  Text columns that
        a feed may leave out are NULL then."""
        if name not in self.rows:
            return self.source(name)
        table = normalize_columns(read_table(self.spark, self.root, name))
        absent = [c for c in TABLE_COLUMNS[name] if c not in table.columns and name in ("customers", "products")]
        table = table.withColumns({c: F.lit(None).cast("string") for c in absent})
        return table.select(*[c for c in TABLE_COLUMNS[name] if c in table.columns])

    def write(self, name: str) -> None:
        """Build and store a table, replacing earlier contents, and count its
        rules' violations on the way."""
        df = self._built(name)
        rules = resolved_rules(normalize_columns(df), table_rules(name))
        measures = {f"rule{i}": rule.observed for i, rule in enumerate(rules)}
        found = write_measured(df, self.root, name, measures, PARTITIONED_BY.get(name))
        self.rows[name] = found["rows"]
        self.measured[name] = [outcome(rule, found[key]) for key, rule in zip(measures, rules)]

    def _built(self, name: str) -> DataFrame:
        options = self.options
        if name == "dim_customer":
            return model.dim_customer(self.read("customers"), clean_then_split=options.clean_then_split)
        if name == "dim_customer_quarantine":
            return model.dim_customer_quarantine(self.read("customers"), clean_then_split=options.clean_then_split)
        if name == "dim_product":
            return model.dim_product(self.read("products"), price_order=options.price_order)
        if name == "dim_product_quarantine":
            return model.dim_product_quarantine(self.read("products"))
        if name == "fact_order":
            return model.fact_order(
                self.read("orders"),
                self.read("dim_customer"),
                self.read("dim_product"),
                customer_bound=self.read("customers"),
                product_bound=self.read("products"),
                standardize_keys=options.standardize_keys,
            )
        if name == "fact_order_quarantine":
            return model.fact_order_quarantine(self.read("fact_order"))
        if name == "aggregate_profit":
            return model.aggregate_profit(self.read("fact_order"))
        return self.source(name)

    def rule_outcomes(self, tables: Sequence[str]) -> list[tuple[str, str, int, bool]]:
        """Report rows of every rule of the stored ``tables``."""
        rows, reports = [], []
        for name in tables:
            if name in SCHEMA_TABLES:
                rows += schema_outcomes(name, normalize_columns(read_table(self.spark, self.root, name)))
            rows += self.measured[name]
            if name in UNIQUE_KEYS:
                reports.append(uniqueness_report(self.read(name), name, UNIQUE_KEYS[name]))
        if "dim_product_quarantine" in tables:
            reports.append(quarantine_contained(self.read("dim_product_quarantine"), self.read("dim_product")))
        if "aggregate_profit" in tables:
            totals = profit_reconciliation(self.read("fact_order"), self.read("aggregate_profit"))
            reports.append(reconciliation_rule(totals))
        return rows + [tuple(row) for row in (union_reports(reports).collect() if reports else [])]

    def gate_passed(self, tables: Sequence[str]) -> bool:
        """Whether the stored ``tables`` keep all their gating rules; rules that
        fail are logged."""
        failures = gating_failures(self.rule_outcomes(tables), NON_GATING, NON_GATING_PREFIXES)
        for table, rule, observed in failures:
            LOG.warning("%s breaks the rule %s (observed %d)", table, rule, observed)
        return not failures


# Tables in the order in which a stage writes them: each after those it reads.
_WRITE_ORDER = {"fact": ("fact_order", "fact_order_quarantine")}


def feed_tables(sources: SalesSources) -> Callable[[str], DataFrame]:
    """The three raw tables by name."""
    feeds = {"orders": sources.orders, "products": sources.product_catalog, "customers": sources.customer_sheet}
    return feeds.__getitem__


def store_tables(
    spark: SparkSession, sources: SalesSources, warehouse: str, tables: Sequence[str], options: ModelOptions = ModelOptions()
) -> Warehouse:
    """Build ``tables`` from the feeds and store them in ``warehouse``, replacing
    earlier contents, then evaluate their rules.  Rules that fail are logged
    and leave the tables in place; a refresh halts on them."""
    built = model.SalesModel(sources, options.price_order, options.clean_then_split, options.standardize_keys)
    feed = feed_tables(sources)

    def source(name: str) -> DataFrame:
        return feed(name) if name in ("orders", "products", "customers") else getattr(built, name)

    stored = Warehouse(spark, warehouse, source, options)
    for name in tables:
        stored.write(name)
    stored.gate_passed(tables)
    return stored


def full_refresh(
    spark: SparkSession,
    sources: SalesSources,
    warehouse: str,
    until: str | None = None,
    parallel_stages: int = 3,
    options: ModelOptions = ModelOptions(),
) -> DataFrame:
    """Rebuild the ten tables under ``warehouse``; return one row per table
    with its stage, status (``passed``, ``failed`` or ``skipped``) and the
    rows written (NULL when skipped).

    Stages whose predecessors are done run together (up to
    ``parallel_stages`` Spark jobs at once from driver threads): the three
    raw tables first, then both dimensions, then the fact, then the roll-up.
    ``until`` names the last stage (in declared order) to run; later stages
    are reported as skipped.  ``options`` picks model variants."""
    with _RUNNING_LOCK:
        if warehouse in _RUNNING:
            raise RefreshAlreadyRunning(warehouse)
        _RUNNING.add(warehouse)
    try:
        stored = Warehouse(spark, warehouse, feed_tables(sources), options)
        names = [s.name for s in STAGES]
        allowed = set(names[: names.index(until) + 1]) if until else set(names)
        status: dict[str, str] = {}

        def run(stage: Stage) -> tuple[str, str]:
            for table in _WRITE_ORDER.get(stage.name, stage.tables):
                stored.write(table)
            return stage.name, "passed" if stored.gate_passed(stage.tables) else "failed"

        with ThreadPoolExecutor(max_workers=max(1, parallel_stages)) as pool:
            while len(status) < len(STAGES):
                wave = []
                for stage in STAGES:
                    if stage.name in status or not all(dep in status for dep in stage.after):
                        continue
                    if stage.name not in allowed or any(status[dep] != "passed" for dep in stage.after):
                        status[stage.name] = "skipped"
                    else:
                        wave.append(stage)
                for name, result in pool.map(run, wave):
                    status[name] = result
        rows = [(s.name, t, status[s.name], stored.rows.get(t)) for s in STAGES for t in s.tables]
        return literal_rows(spark, rows, RESULT_SCHEMA)
    finally:
        with _RUNNING_LOCK:
            _RUNNING.discard(warehouse)
