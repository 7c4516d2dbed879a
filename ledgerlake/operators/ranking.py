"""Ranks and running totals over a whole table, without a window that would put
all rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import staged


def with_running_total(df: DataFrame, order: Sequence[Column], value: str, rank: str, running: str) -> DataFrame:
    """``df`` with its 1-based ``rank`` under ``order`` and the ``running``
    total of ``value`` up to each row.  ``order`` must leave no ties.

    Rows are dealt into ranges of the order and stored; each range is summed on
    its own, and starts from the total of the ranges before it.  Only the one
    row per range that this takes is ordered in a single task."""
    parts = staged(df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()), "ranges")
    sums = parts.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"), F.sum(value).alias("__sum"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "__part",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__sum"),
    )
    inside = Window.partitionBy("__part").orderBy(*order)
    so_far = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranked = parts.withColumns({"__own_rank": F.row_number().over(inside), "__own_sum": so_far})
    return ranked.join(F.broadcast(starts), "__part").select(
        *df.columns,
        (F.col("__rows") + F.col("__own_rank")).alias(rank),
        (F.col("__sum") + F.coalesce("__own_sum", F.lit(0))).alias(running),
    )
