"""Structured Streaming jobs over the order feed.

Each ``run_*`` function starts a query with a checkpoint location, so a
stopped query restarts where it left off with no lost or repeated output,
and by default processes what has arrived and stops (``availableNow``); pass
another trigger to keep it running.  Sinks are either Spark's file sink
(exactly-once through its own commit log) or ``foreachBatch`` writers that
are idempotent per batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions import exact, parse_day_first_date, round_exact, utc_day
from ledgerlake.plans import model
from ledgerlake.plans.incremental import merge_order_lines
from ledgerlake.sources.schemas import FACT_COLUMNS

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, trigger: dict | None, checkpoint: str, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


def _finish(query: StreamingQuery, trigger: dict | None) -> StreamingQuery:
    if trigger is None:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ fact build


def run_fact_enrichment(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    *,
    customer_bound: DataFrame | None = None,
    product_bound: DataFrame | None = None,
    hot: Mapping[str, Mapping] | None = None,
) -> StreamingQuery:
    """Enrich arriving order lines with the (fixed) dimensions and append
    them to a year-partitioned fact table, written by the file sink exactly
    once.  A stream-static join: with size-checked broadcast dimensions the
    lines are not shuffled.  Larger ones need the ``hot`` keys stored with them
    (see ``store_dimensions``), so that a hot customer's lines are spread."""
    fact = model.fact_order(
        model.raw_orders(lines),
        dim_customer,
        dim_product,
        customer_bound=customer_bound,
        product_bound=product_bound,
        hot=hot,
    )
    writer = fact.writeStream.format("parquet").outputMode("append").partitionBy("year")
    return _finish(_start(writer, trigger, checkpoint, target), trigger)


def read_fact(spark: SparkSession, target: str) -> DataFrame:
    """The fact the stream has committed so far, in declared column order."""
    return spark.read.parquet(target).select(*FACT_COLUMNS)


# --------------------------------------------------------- running totals


def _overwrite_table(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def run_profit_by_year(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep lines and exact profit per order year current in Spark's state
    store; each batch rewrites the small result table in full."""
    year = F.year(parse_day_first_date(F.col("order_date"))).alias("year")
    totals = lines.groupBy(year).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(exact(F.col("profit"))).alias("profit_sum"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite_table(target))
    return _finish(_start(writer, trigger, checkpoint), trigger)


def read_profit_by_year(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        "year", "line_count", round_exact(F.col("profit_sum")).alias("total_profit")
    )


def run_late_lines(
    lines: DataFrame, target: str, checkpoint: str, late_after_days: int = 30, trigger: dict | None = None
) -> StreamingQuery:
    """Keep, per order year, lines, lines loaded more than ``late_after_days``
    after their order date, and the largest lag current in the state store."""
    order_date = parse_day_first_date(F.col("order_date"))
    lag = F.date_diff(utc_day(F.col("loaded_at")), order_date)
    dated = lines.select(order_date.alias("d"), lag.alias("lag_days")).where(F.col("d").isNotNull())
    totals = dated.groupBy(F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_lines"),
        F.max("lag_days").alias("max_lag_days"),
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_overwrite_table(target))
    return _finish(_start(writer, trigger, checkpoint), trigger)


def read_late_lines(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(
        "year",
        "lines",
        "late_lines",
        (F.col("late_lines") / F.col("lines")).alias("late_share"),
        F.col("max_lag_days").cast("int").alias("max_lag_days"),
    )


# ------------------------------------------------- daily totals, watermark


class DailyProfitWithLateness:
    """Daily profit by order date with a lateness bound, as a
    ``foreachBatch`` writer.

    Rows are grouped into load days (UTC day of ``loaded_at``).  The
    watermark of load day ``d`` is the latest order date among rows of load
    days before ``d``, minus ``lateness_days``; a row whose order date is
    before its load day's watermark is late: left out of the totals and
    counted in ``late_dropped`` of its order date.  Because the watermark
    comes from load days, not from micro-batch boundaries, the result does
    not depend on how the stream is cut into batches, provided rows arrive
    in load order.

    State is two small tables, kept in two alternating slots by batch id:
    the latest order date per load day and the running totals per order
    date.  A replayed batch rebuilds its slot from the previous one, so it
    changes nothing.  Days whose totals became final are appended to an
    ``emitted`` table, one partition per batch.
    """

    def __init__(self, state_dir: str, lateness_days: int = 30):
        self.state_dir = state_dir.rstrip("/")
        self.lateness_days = lateness_days

    def _path(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _slot(self, name: str, batch_id: int) -> str:
        # Two alternating slots: batch k writes slot k % 2 and reads the
        # other, so state stays two copies however long the stream runs and
        # a replayed batch still finds its predecessor intact.
        return f"{self._path(name)}/slot={batch_id % 2}"

    def _previous(self, spark: SparkSession, name: str, batch_id: int, schema: str) -> DataFrame:
        empty = spark.createDataFrame([], schema)
        if batch_id == 0:
            return empty
        try:
            table = spark.read.parquet(self._slot(name, batch_id - 1))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            return empty
        found = table.agg(F.max("batch_id")).first()[0]
        if found != batch_id - 1:
            raise RuntimeError(f"state for batch {batch_id - 1} of {name} is missing (found {found})")
        return table.drop("batch_id")

    def _store(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(self._slot(name, batch_id))

    def _emit(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self._path("emitted"))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(
            parse_day_first_date(F.col("order_date")).alias("order_day"),
            utc_day(F.col("loaded_at")).alias("load_day"),
            exact(F.col("profit")).alias("profit"),
        ).where(F.col("order_day").isNotNull())
        prev_days = self._previous(spark, "day_max", batch_id, "load_day date, max_order_day date")
        days = (
            prev_days.unionByName(rows.groupBy("load_day").agg(F.max("order_day").alias("max_order_day")))
            .groupBy("load_day")
            .agg(F.max("max_order_day").alias("max_order_day"))
        )
        # One row per load day: a bounded table, so a global window is cheap.
        before = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
        marks = days.select(
            "load_day", F.date_sub(F.max("max_order_day").over(before), self.lateness_days).alias("watermark")
        )
        flagged = rows.join(F.broadcast(marks), "load_day", "left").withColumn(
            "late", F.coalesce(F.col("order_day") < F.col("watermark"), F.lit(False))
        )
        batch_totals = flagged.groupBy("order_day").agg(
            F.count(F.when(~F.col("late"), 1)).alias("line_count"),
            F.sum(F.when(~F.col("late"), F.col("profit"))).alias("profit_sum"),
            F.count(F.when(F.col("late"), 1)).alias("late_dropped"),
        )
        prev_totals = self._previous(
            spark, "totals", batch_id, "order_day date, line_count bigint, profit_sum decimal(38,18), late_dropped bigint"
        )
        totals = (
            prev_totals.unionByName(batch_totals)
            .groupBy("order_day")
            .agg(
                F.sum("line_count").cast("bigint").alias("line_count"),
                F.sum("profit_sum").alias("profit_sum"),
                F.sum("late_dropped").cast("bigint").alias("late_dropped"),
            )
        )
        # Days before the watermark that now holds can gain no accepted
        # line, so they are final; each is emitted by the first batch in which
        # it is final (earlier batches emitted every day below their mark).
        before_mark = self._mark(prev_days)
        now_mark = self._mark(days)
        final = totals.where(F.col("order_day") < F.lit(now_mark)) if now_mark else totals.limit(0)
        if before_mark:
            done = prev_totals.where(F.col("order_day") < F.lit(before_mark)).select("order_day")
            final = final.join(done, "order_day", "left_anti")
        self._store(days, "day_max", batch_id)
        self._store(totals, "totals", batch_id)
        self._emit(self._rounded(final), batch_id)

    def _mark(self, days: DataFrame):
        """The watermark after the given load days, as a date (or None)."""
        latest = days.agg(F.max("max_order_day")).first()[0]
        return None if latest is None else latest - dt.timedelta(days=self.lateness_days)

    @staticmethod
    def _rounded(totals: DataFrame) -> DataFrame:
        return totals.select(
            "order_day", "line_count", round_exact(F.col("profit_sum")).alias("total_profit"), "late_dropped"
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Totals per order date after the latest applied batch."""
        slots = spark.read.parquet(self._path("totals"))
        last = slots.agg(F.max("batch_id")).first()[0]
        return self._rounded(slots.where(F.col("batch_id") == last).drop("slot", "batch_id"))

    def emitted(self, spark: SparkSession) -> DataFrame:
        """The append-only output: each order day once, from the batch in
        which the watermark passed it (late rows arriving afterwards only
        raise ``late_dropped`` in :meth:`result`)."""
        return spark.read.parquet(self._path("emitted")).drop("batch_id")


def run_daily_profit_watermark(
    lines: DataFrame, state_dir: str, checkpoint: str, lateness_days: int = 30, trigger: dict | None = None
) -> tuple[StreamingQuery, DailyProfitWithLateness]:
    writer_fn = DailyProfitWithLateness(state_dir, lateness_days)
    writer = lines.writeStream.foreachBatch(writer_fn)
    return _finish(_start(writer, trigger, checkpoint), trigger), writer_fn


# ------------------------------------------------------------------ upsert


def run_merge(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch into the stored current-state orders table
    (key: order id and row id; the latest loaded version wins)."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_order_lines(batch.sparkSession, target, batch)

    writer = lines.writeStream.foreachBatch(merge)
    return _finish(_start(writer, trigger, checkpoint), trigger)
