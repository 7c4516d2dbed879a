"""Erasing customers from the stored tables, with all profits kept.

Order lines stay and lose their customer, so totals by year and product don't
change.  Only the fact's years in which an erased customer ordered are
rewritten.  A run that was stopped is completed by repeating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import parse_day_first_date, trim_spaces, upper_key
from ledgerlake.operators import join_dimension, quoted
from ledgerlake.operators.columns import normalize_col_name
from ledgerlake.operators.quality import literal_rows
from ledgerlake.plans import model
from ledgerlake.sources.schemas import AGGREGATE_COLUMNS, FACT_COLUMNS
from ledgerlake.sources.tables import finish_replacement, read_table, replace_rows, table_path

CUSTOMER_TABLES = ("customers", "dim_customer", "dim_customer_quarantine")
YEARLY_TABLES = ("fact_order", "fact_order_quarantine", "aggregate_profit")
TABLES = ("customers", "orders", *CUSTOMER_TABLES[1:], *YEARLY_TABLES)

RESULT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, traces_before bigint, traces_after bigint"


def plain_id(customer_id: Column) -> Column:
    """A customer id as it is compared: without edge spaces, in upper case."""
    return upper_key(trim_spaces(customer_id))


def inactive_customers(order_lines: DataFrame, since: dt.date) -> DataFrame:
    """Ids of customers whose last dated order came before ``since``."""
    last = F.max(parse_day_first_date(F.col("order_date")))
    orders = order_lines.where(F.col("customer_id").isNotNull())
    return orders.groupBy(plain_id(F.col("customer_id")).alias("customer_id")).agg(last.alias("last")).where(
        F.col("last") < F.lit(since)
    ).select("customer_id")


class _Erasure:
    def __init__(self, spark: SparkSession, warehouse: str, ids: DataFrame):
        self.spark = spark
        self.warehouse = warehouse
        self.ids = ids

    def marked(self, name: str) -> tuple[DataFrame, str]:
        """A stored table with ``erased`` on rows of erased customers, and the
        name of its column of customer ids."""
        table = read_table(self.spark, self.warehouse, name)
        column = next(c for c in table.columns if normalize_col_name(c) == "customer_id")
        keyed = table.withColumn("erased_id", plain_id(quoted(column)))
        joined = join_dimension(keyed, self.ids, "erased_id", row_bound=self.ids)
        return joined.select(*[quoted(c) for c in table.columns], F.col("erased").isNotNull().alias("erased")), column

    def counts(self) -> dict[str, tuple[int, int]]:
        found = {}
        for name in TABLES:
            rows = self.marked(name)[0].agg(F.count(F.lit(1)), F.count_if("erased"))
            found[name] = tuple(rows.first())
        return found

    def replace(self, name: str, rows: DataFrame, *partitions) -> None:
        replace_rows(rows, table_path(self.warehouse, name), *partitions)

    def run(self) -> None:
        for name in CUSTOMER_TABLES:
            self.replace(name, self.marked(name)[0].where(~F.col("erased")).drop("erased"))
        orders, column = self.marked("orders")
        kept_id = F.when(~F.col("erased"), quoted(column))
        self.replace("orders", orders.withColumn(column, kept_id).drop("erased"))
        self._erase_from_years()

    def _erase_from_years(self) -> None:
        # The roll-up comes last, so a stopped run finds its years again there.
        traces = [self.marked(name)[0].where("erased").select(F.col("year").cast("int")) for name in YEARLY_TABLES]
        years = {r[0] for r in traces[0].union(traces[1]).union(traces[2]).distinct().collect()}
        if not years:
            return
        touched = F.coalesce(F.col("year").isin([y for y in years if y is not None]), F.lit(None in years))
        fact = self.marked("fact_order")[0].where(touched)
        personal = ("customer_id", "customer_name", "country")
        cleared = fact.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in personal}).select(*FACT_COLUMNS)
        self.replace("fact_order", cleared, "year", years)
        stored = read_table(self.spark, self.warehouse, "fact_order", FACT_COLUMNS).where(touched)
        for name, columns, build in (
            ("fact_order_quarantine", FACT_COLUMNS, model.fact_order_quarantine),
            ("aggregate_profit", AGGREGATE_COLUMNS, model.aggregate_profit),
        ):
            others = read_table(self.spark, self.warehouse, name, columns).where(~touched)
            self.replace(name, others.unionByName(build(stored)))


def erase_customers(spark: SparkSession, warehouse: str, customer_ids: DataFrame) -> DataFrame:
    """Erase the customers in ``customer_ids`` from every table stored in
    ``warehouse``: their customer rows go, their order lines lose the id and what
    was looked up by it.  Returns rows and rows with an erased id, before and
    after, for each table.  NULL is no customer's id.

    The ids are cached while this runs, never stored."""
    ids = customer_ids.select(plain_id(F.col("customer_id")).alias("erased_id")).where("erased_id IS NOT NULL")
    ids = ids.distinct().withColumn("erased", F.lit(True)).persist()
    for name in TABLES:
        finish_replacement(spark, table_path(warehouse, name))
    erasure = _Erasure(spark, warehouse, ids)
    before = erasure.counts()
    erasure.run()
    after = erasure.counts()
    ids.unpersist()
    rows = [(name, before[name][0], after[name][0], before[name][1], after[name][1]) for name in TABLES]
    return literal_rows(spark, rows, RESULT_SCHEMA)
