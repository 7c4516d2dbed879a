"""Customer history: every version of each customer across the workbooks that
arrived over time, and order lines with the version of their order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import utc_day
from ledgerlake.operators import join_dimension
from ledgerlake.plans.model import clean_customers, raw_orders, typed_orders
from ledgerlake.sources.schemas import CUSTOMER_COLUMNS
from ledgerlake.sources.workbook import workbook_rows

PERIOD_COLUMNS = ["version", "valid_from", "valid_to", "is_current"]


def customer_snapshots(customer_workbooks: DataFrame) -> DataFrame:
    """Cleaned customer rows of every workbook, with its ``modified_at``, and
    ``path`` and ``sheet_row`` to tell the last row of a customer."""
    rows = workbook_rows(customer_workbooks)
    cleaned = clean_customers(rows, keep=("path", "sheet_row"))
    files = customer_workbooks.select("path", "modified_at")
    return join_dimension(cleaned, files, "path", "inner", row_bound=customer_workbooks)


def customer_history(snapshots: DataFrame) -> DataFrame:
    """Versions of each customer with the period in which each was valid.

    ``snapshots`` are cleaned customer rows with ``modified_at``, ``path`` and
    ``sheet_row``.  Of a customer's rows with one ``modified_at`` the last one
    counts, by path and sheet row.  A version starts wherever any value differs
    from the row before, so a return to earlier values is a new version; a
    customer's absence from a later snapshot changes nothing.  Rows without a
    customer id are left out.

    A window orders one customer's rows, after all but one for each arrival
    are gone: never more than there were arrivals."""
    values = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    last = F.max(F.struct("path", "sheet_row", F.struct(*values).alias("values"))).alias("last")
    known = snapshots.where(F.col("customer_id").isNotNull())
    arrived = known.groupBy("customer_id", "modified_at").agg(last).select("customer_id", "modified_at", "last.values")
    in_order = Window.partitionBy("customer_id").orderBy("modified_at")
    before = F.lag("values").over(in_order)
    versions = arrived.withColumn("before", before).where(~F.col("values").eqNullSafe(F.col("before")))
    return versions.select(
        "customer_id",
        "values.*",
        F.row_number().over(in_order).alias("version"),
        F.col("modified_at").alias("valid_from"),
        F.lead("modified_at").over(in_order).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


AS_ORDERED = ["version", "customer_name", "segment", "country", "state", "region"]


def lines_with_customer_versions(order_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines with the customer's details as they were on the order date.

    A line takes the last version that was valid from its order date or
    earlier (``known_then``), or the first one if the order came before all.
    Each customer's versions travel as one row, so the lines are joined once,
    with hot customers spread as in every dimension join."""
    version = F.struct(utc_day(F.col("valid_from")).alias("day"), *AS_ORDERED)
    ordered = F.array_sort(F.collect_list(version), lambda a, b: a["version"] - b["version"])
    customers = history.groupBy("customer_id").agg(ordered.alias("versions"))
    lines = typed_orders(raw_orders(order_lines)).select(
        "row_id", "order_id", "customer_id", "product_id", "order_date", "profit"
    )
    joined = join_dimension(lines, customers, "customer_id", row_bound=history)
    then = F.filter("versions", lambda v: v["day"] <= F.col("order_date"))
    chosen = F.when(F.size(then) > 0, F.element_at(then, -1)).otherwise(F.get("versions", 0))
    dated = F.col("versions").isNotNull() & F.col("order_date").isNotNull()
    picked = joined.withColumns({"chosen": F.when(dated, chosen), "known_then": F.when(dated, F.size(then) > 0)})
    return picked.select(*lines.columns, *[F.col("chosen").getField(c).alias(c) for c in AS_ORDERED], "known_then")
