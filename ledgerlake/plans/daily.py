"""Daily run of the whole model: new order lines and customer workbooks update
the stored orders, customers, fact and profit roll-up.

A day rewrites only the order months and fact years that it touches: those of
its own lines and of their earlier versions, and the years in which a customer
ordered whose name or country is new.  The customer tables change last, so a
run that was stopped finds the same years again when its days are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.plans import model
from ledgerlake.plans.history import customer_snapshots
from ledgerlake.plans.incremental import (
    PARTITION,
    applied_days,
    arrived_on,
    day_contents,
    due_days,
    in_turn,
    log_days,
    merge_order_lines,
    read_orders,
)
from ledgerlake.sources.schemas import AGGREGATE_COLUMNS, CUSTOMER_COLUMNS, ORDER_LINE_COLUMNS
from ledgerlake.sources.tables import (
    SalesSources,
    finish_replacement,
    no_rows,
    overwrite_partitions,
    read_table,
    replace_rows,
    staged,
    stored_table,
    table_path,
    write_table,
)

# Each customer's latest row with its place among the workbooks.
ARRIVALS = "customer_arrivals"
ARRIVAL = ["modified_at", "path", "sheet_row"]


def latest_customers(rows: DataFrame) -> DataFrame:
    """The last row of each customer, by time, path and row of its workbook."""
    values = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    last = F.max(F.struct(*ARRIVAL, F.struct(*values).alias("values"))).alias("last")
    found = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(last)
    return found.select("customer_id", "last.values.*", *[f"last.{c}" for c in ARRIVAL])


def _order_year(month):
    """The year of an order month as a number; NULL for lines without a date."""
    return F.substring(month, 1, 4).try_cast("int")


class DailyModel:
    """The stored model under ``warehouse``: ``orders``, ``dim_customer``,
    ``dim_product``, ``fact_order``, ``fact_order_quarantine`` and
    ``aggregate_profit``, the last three partitioned by year."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.warehouse = warehouse

    def path(self, name: str) -> str:
        return table_path(self.warehouse, name)

    def apply(self, sources: SalesSources, workbooks: DataFrame, days_per_run: int = 1) -> DataFrame:
        """Apply the days that are due, up to ``days_per_run`` at a time, and
        return the stored profit roll-up.  The result doesn't depend on how many
        days go together, and a day that has been applied changes nothing."""
        if stored_table(self.spark, self.path("dim_product")) is None:
            write_table(model.dim_product(sources.product_catalog), self.warehouse, "dim_product")
        for name in (ARRIVALS, "aggregate_profit"):
            finish_replacement(self.spark, self.path(name))
        lines, books = sources.order_lines, workbooks
        new_lines = day_contents(lines, "loaded_at", ORDER_LINE_COLUMNS)
        new_books = day_contents(books, "modified_at", ["path", "size_bytes", "modified_at"])
        line_log, book_log = self.path("order_days"), self.path("workbook_days")
        due_lines = due_days(new_lines, applied_days(self.spark, line_log))
        due_books = due_days(new_books, applied_days(self.spark, book_log))
        for days in in_turn(due_lines | due_books, days_per_run):
            years = set()
            if due_lines.intersection(days):
                months = merge_order_lines(self.spark, self.path("orders"), lines.where(arrived_on("loaded_at", days)))
                years |= {int(month[:4]) if month[:4].isdigit() else None for month in months}
            arrivals = None
            if due_books.intersection(days):
                arrivals = self._arrivals(books.where(arrived_on("modified_at", days)))
                years |= self._years_of_changed(arrivals)
            self._rebuild(years, lines, arrivals)
            if arrivals is not None:
                write_table(arrivals.select(*CUSTOMER_COLUMNS), self.warehouse, "dim_customer")
                replace_rows(arrivals, self.path(ARRIVALS))
            log_days(self.spark, line_log, new_lines, days)
            log_days(self.spark, book_log, new_books, days)
        return self.by_year("aggregate_profit").select(*AGGREGATE_COLUMNS)

    def by_year(self, name: str) -> DataFrame:
        """A table of the store that is partitioned by year."""
        table = read_table(self.spark, self.warehouse, name)
        return table.withColumn("year", F.col("year").cast("int"))

    def _arrivals(self, workbooks: DataFrame) -> DataFrame:
        """The latest row of every customer once ``workbooks`` have arrived."""
        rows = customer_snapshots(workbooks)
        known = stored_table(self.spark, self.path(ARRIVALS))
        return staged(latest_customers(rows if known is None else rows.unionByName(known)), ARRIVALS)

    def _years_of_changed(self, arrivals: DataFrame) -> set[int | None]:
        """Years with orders of customers whose attributes in the fact change.
        The roll-up has every customer of a year, in far fewer rows than the fact."""
        if stored_table(self.spark, self.path("aggregate_profit")) is None:
            return set()
        attributes = ["customer_id", "customer_name", "country"]
        changed = arrivals.select(*attributes)
        known = stored_table(self.spark, self.path("dim_customer"))
        if known is not None:
            same = [changed[c].eqNullSafe(known[c]) for c in attributes]
            changed = changed.join(known, same[0] & same[1] & same[2], "left_anti")
        ordered = self.by_year("aggregate_profit").select("year", "customer_id").distinct()
        return {r[0] for r in ordered.join(changed, "customer_id", "left_semi").select("year").distinct().collect()}

    def _rebuild(self, years: set[int | None], lines: DataFrame, arrivals: DataFrame | None) -> None:
        """Build the given years of the fact and of what follows from it anew."""
        if not years:
            return
        customers = arrivals if arrivals is not None else stored_table(self.spark, self.path("dim_customer"))
        if customers is None:
            customers = no_rows(self.spark, StructType([StructField(c, StringType()) for c in CUSTOMER_COLUMNS]))
        products = read_table(self.spark, self.warehouse, "dim_product")
        orders = read_orders(self.spark, lines, self.path("orders")).withColumn("year", _order_year(F.col(PARTITION)))
        orders = orders.where(_among("year", years))
        fact = model.fact_order(
            model.raw_orders(orders), customers, products, customer_bound=customers, product_bound=products
        )
        overwrite_partitions(fact, self.path("fact_order"), "year", years, present=orders)
        stored = self.by_year("fact_order").where(_among("year", years))
        overwrite_partitions(model.fact_order_quarantine(stored), self.path("fact_order_quarantine"), "year", years)
        replace_rows(model.aggregate_profit(stored), self.path("aggregate_profit"), "year", years)


def _among(column: str, values: set):
    """Whether a column has one of ``values``, NULL included."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found
