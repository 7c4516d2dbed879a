"""Incremental loading of order lines: redelivery removal, current line
versions, keyed upserts into a stored table, and year-partition refreshes
of the fact.

The stored orders table is Parquet partitioned by order month.  An upsert
adds new lines to their months and rewrites only the months that hold older
versions of its keys, with Spark's dynamic partition overwrite; every other
file stays as it is.  The
merge keeps, per key, the version with the latest ``loaded_at`` whether it
was stored or arriving, so replaying any batch changes nothing.  A log tells
which lines of each load day are applied: a stopped run resumes at the first
day that isn't, and a day that got further lines is applied again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.functions import exact, parse_day_first_date, round_exact, utc_day
from ledgerlake.operators import distinct_with_counts, quoted
from ledgerlake.plans import model
from ledgerlake.sources.schemas import FACT_COLUMNS, ORDER_LINE_COLUMNS
from ledgerlake.sources.tables import (
    SalesSources,
    by_partition,
    finish_replacement,
    replace_rows,
    staged,
    stored_table,
    table_path,
)

MERGE_KEY = ("order_id", "row_id")
PARTITION = "order_month"


def dedup_redelivered_lines(order_lines: DataFrame) -> DataFrame:
    """One row per distinct order line (all columns, NULL equal to NULL) with
    the number of copies landed; corrections are distinct rows.

    Copies come in different files, so a task finds few among the lines it reads.
    The lines are dealt out first, and no task gathers all that one split holds."""
    lines = order_lines.select(*ORDER_LINE_COLUMNS)
    return distinct_with_counts(lines.repartition("order_id", "row_id", "source_file", "loaded_at"), "copies")


def latest_line_versions(order_lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The most recently loaded version of each row id, with the number of
    distinct versions it has.  Rows with a NULL row id are left out; pass an
    ``Observation`` to count them (the count is filled when the result runs)."""
    lines = order_lines.select(*ORDER_LINE_COLUMNS)
    if observation is not None:
        lines = lines.observe(observation, F.count(F.when(F.col("row_id").isNull(), 1)).alias("null_row_id"))
    # Hash-partition by row id once: the distinct (on all columns) and the
    # group-by on row id both reuse that partitioning, so one shuffle.
    versions = distinct_with_counts(lines.where(F.col("row_id").isNotNull()).repartition("row_id")).drop("copies")
    others = [c for c in ORDER_LINE_COLUMNS if c not in ("row_id", "loaded_at")]
    latest = F.max(F.struct("loaded_at", *others)).alias("__latest")
    best = versions.groupBy("row_id").agg(latest, F.count(F.lit(1)).alias("versions"))
    return best.select(
        *[F.col("row_id") if c == "row_id" else F.col("__latest").getField(c).alias(c) for c in ORDER_LINE_COLUMNS],
        "versions",
    )


# ------------------------------------------------------------------ upsert


def _keyed(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def order_month(order_date_text: Column) -> Column:
    """Partition value: ``yyyy-MM`` of the parsed order date, ``unknown``
    when it does not parse."""
    return F.coalesce(F.date_format(parse_day_first_date(order_date_text), "yyyy-MM"), F.lit("unknown"))


def resolve_versions(rows: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Current state of a set of order-line rows: per complete key the
    version with the latest ``loaded_at`` (ties: the largest row, so the
    choice is deterministic); rows with a NULL key part once per distinct
    full row."""
    columns = rows.columns
    keyed = rows.where(_keyed(key))
    others = [c for c in columns if c not in key and c != "loaded_at"]
    latest = keyed.groupBy(*key).agg(F.max(F.struct("loaded_at", *others)).alias("__v"))
    winners = latest.select(*[F.col(c) if c in key else F.col("__v").getField(c).alias(c) for c in columns])
    loose = distinct_with_counts(rows.where(~_keyed(key))).drop("copies")
    return winners.unionByName(loose)


def profit_restatement_by_year(order_lines: DataFrame) -> DataFrame:
    """Per order year, the profit of all lines as delivered, the profit of their
    current versions (see ``resolve_versions``), and how far they are apart.

    The lines are read once: each delivered row is counted under its line and
    year, and the year that holds a line's latest version is marked.  A line
    rarely has more than one year, so marking orders next to nothing."""
    others = [c for c in ORDER_LINE_COLUMNS if c not in (*MERGE_KEY, "loaded_at")]
    # A row that lacks part of its key is a line of its own, once per distinct row.
    loose = F.when(~_keyed(MERGE_KEY), F.struct("loaded_at", *others))
    year = F.year(parse_day_first_date(F.col("order_date")))
    profit = exact(F.col("profit"))
    lines = order_lines.select(*MERGE_KEY, loose.alias("loose"), year.alias("year"), "loaded_at", profit.alias("profit"))
    line = [*MERGE_KEY, "loose"]
    delivered = lines.groupBy(*line, "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("profit").alias("profit"),
        F.max(F.struct("loaded_at", "year", "profit")).alias("latest"),
    )
    newest = F.max("latest").over(Window.partitionBy(*line))
    marked = delivered.withColumn("current", F.col("latest").eqNullSafe(newest))
    totals = marked.groupBy("year").agg(
        F.sum("lines").alias("reported_lines"),
        F.count(F.when(F.col("current"), 1)).alias("current_lines"),
        F.sum("profit").alias("reported"),
        F.sum(F.when(F.col("current"), F.col("latest.profit"))).alias("current"),
    )
    return totals.select(
        "year",
        "reported_lines",
        "current_lines",
        round_exact(F.col("reported")).alias("reported_profit"),
        round_exact(F.col("current")).alias("current_profit"),
        round_exact(F.col("current") - F.col("reported")).alias("restatement"),
    )


# The key table is split by a hash of the key, so that a small batch reads few buckets.
KEY_BUCKETS = 32
BUCKET = "key_bucket"


def _key_table(target: str) -> str:
    return f"{target.rstrip('/')}__line_keys"


def _key_months(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each key in ``rows``, incomplete ones too, with its months and its bucket."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS)).cast("int")
    return rows.select(*key, PARTITION).distinct().withColumn(BUCKET, bucket)


def _by_key(rows: DataFrame, others: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join on ``key`` where NULL equals NULL."""
    named = others.select(*[F.col(k).alias(f"__{k}") for k in key])
    return rows.join(named, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in key], how)


def _append_keys(pairs: DataFrame, target: str) -> None:
    pairs.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(_key_table(target))


def _earlier_keys(spark: SparkSession, target: str, stored: DataFrame, arriving: DataFrame, key: Sequence[str]) -> DataFrame:
    """Those of the ``arriving`` keys that have been stored before, with every
    month they have been in.  Only the buckets of arriving keys are read."""
    known = stored_table(spark, _key_table(target))
    if known is None:
        _append_keys(_key_months(stored, key), target)
        known = spark.read.parquet(_key_table(target))
    buckets = [r[0] for r in arriving.select(BUCKET).distinct().collect()]
    near = known.where(F.col(BUCKET).isin(buckets)).select(*key, PARTITION)
    # Stored, not cached: the next keys go to the table that this is read from.
    return staged(_by_key(near, arriving, key, "left_semi"), "earlier_keys")


def compact_keys(spark: SparkSession, target: str) -> None:
    """Rewrite the key table of ``target`` as one file for each bucket.  Every
    merge adds small files to it; run this now and then."""
    path = _key_table(target)
    finish_replacement(spark, path)
    known = spark.read.parquet(path)
    replace_rows(known.distinct().repartition(BUCKET), path, BUCKET, range(KEY_BUCKETS))


def _months(rows: DataFrame) -> set[str]:
    return {r[0] for r in rows.select(PARTITION).distinct().collect()}


def merge_order_lines(
    spark: SparkSession, target: str, batch: DataFrame, key: Sequence[str] = MERGE_KEY
) -> set[str]:
    """Upsert ``batch`` into the order-lines table stored at ``target`` and
    return the months it touched.

    Lines with a new key are added to their months.  Only months that may hold an
    older version of an arriving line are read and rewritten, and only the lines
    that arrived again are compared.  A table keeps one ``key``.

    Keys are noted before the orders change and never taken out.  So when a batch
    is repeated after a stopped run, all its lines count as arriving again, and
    none is added twice."""
    finish_replacement(spark, target)
    batch = batch.select(*ORDER_LINE_COLUMNS).withColumn(PARTITION, order_month(F.col("order_date")))
    arriving = _key_months(batch, key).persist()
    touched = _months(arriving)
    stored = stored_table(spark, target)
    if stored is None:
        _append_keys(arriving, target)
        _add_lines(batch, target, key)
    else:
        earlier = _earlier_keys(spark, target, stored, arriving, key)
        rewritten = _months(earlier)
        _append_keys(arriving, target)
        if rewritten:
            again = _by_key(batch, earlier, key, "left_semi")
            rewritten |= _months(_by_key(arriving, earlier, key, "left_semi"))
            _replace_lines(stored.where(F.col(PARTITION).isin(sorted(rewritten))), again, earlier, target, key, rewritten)
            touched |= rewritten
            batch = _by_key(batch, earlier, key, "left_anti")
        _add_lines(batch, target, key)
    arriving.unpersist()
    return touched


def _add_lines(batch: DataFrame, target: str, key: Sequence[str]) -> None:
    """Add the current versions of lines that ``target`` has never held."""
    lines = resolve_versions(batch.drop(PARTITION), key).withColumn(PARTITION, order_month(F.col("order_date")))
    lines.write.mode("append").partitionBy(PARTITION).parquet(target)


def _replace_lines(
    stored: DataFrame, again: DataFrame, earlier: DataFrame, target: str, key: Sequence[str], months: set[str]
) -> None:
    """Rewrite ``months``, whose lines are ``stored``, with the current versions
    of the lines that arrived ``again``.  All other lines are copied."""
    stored = stored.select(*again.columns)
    versions = _by_key(stored, earlier, key, "left_semi").unionByName(again)
    current = resolve_versions(versions.drop(PARTITION), key).withColumn(PARTITION, order_month(F.col("order_date")))
    replace_rows(_by_key(stored, earlier, key, "left_anti").unionByName(current), target, PARTITION, months)


def batch_label(loaded_at: Column, period: str) -> Column:
    """The batch a row belongs to: its UTC load day, or the month or year
    holding that day."""
    formats = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}
    if period not in formats:
        raise ValueError(f"unknown batch period {period!r}")
    return F.date_format(utc_day(loaded_at), formats[period])


Days = dict[dt.date | None, set[tuple[int, int]]]


def day_contents(rows: DataFrame, arrived: str, columns: Sequence[str]) -> Days:
    """Number and fingerprint of the rows that arrived on each UTC day."""
    days = rows.groupBy(utc_day(F.col(arrived)).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64(*columns)).alias("fingerprint")
    )
    return {r.day: {(r.lines, r.fingerprint)} for r in days.collect()}


def applied_days(spark: SparkSession, log_path: str) -> Days:
    """What the log says has been applied of each day."""
    log = stored_table(spark, log_path)
    found: Days = {}
    for r in log.select("day", "lines", "fingerprint").distinct().collect() if log is not None else []:
        found.setdefault(r.day, set()).add((r.lines, r.fingerprint))
    return found


def log_days(spark: SparkSession, log_path: str, found: Days, days: Sequence[dt.date | None]) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(day, *contents, now) for day in days for contents in found.get(day, ())]
    log = spark.createDataFrame(rows, "day date, lines bigint, fingerprint bigint, applied_at timestamp")
    log.coalesce(1).write.mode("append").parquet(log_path)


def due_days(found: Days, done: Days) -> set[dt.date | None]:
    """Days with contents that haven't been applied."""
    return {day for day, contents in found.items() if not contents <= done.get(day, set())}


def in_turn(due: set[dt.date | None], days_per_merge: int) -> list[list[dt.date | None]]:
    """Due days in order, up to ``days_per_merge`` at a time; rows without a day come first."""
    dated = sorted(d for d in due if d is not None)
    return [[None]] * (None in due) + [dated[i : i + days_per_merge] for i in range(0, len(dated), days_per_merge)]


def arrived_on(arrived: str, days: list[dt.date | None]) -> Column:
    """Whether a row arrived between the first and the last of ``days``.  A range
    of times reaches the scan; days in it that aren't due are merged again
    without effect."""
    if days == [None]:
        return F.col(arrived).isNull()
    first = dt.datetime.combine(days[0], dt.time(), dt.timezone.utc)
    after = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return (F.col(arrived) >= F.lit(first)) & (F.col(arrived) < F.lit(after))


def apply_batches(
    spark: SparkSession,
    order_lines: DataFrame,
    warehouse: str,
    days_per_merge: int = 1,
    name: str = "orders_current",
) -> DataFrame:
    """Apply the feed to the stored table ``name`` in load order and return it.

    The batches are UTC load days.  A day is skipped when the log has exactly
    its lines, and up to ``days_per_merge`` days that are due are merged at
    once: the latest-version rule gives the same result as one by one.  Lines
    without a load time form the oldest batch: they lose to any loaded version
    of their key, and are never dropped."""
    target = table_path(warehouse, name)
    log_path = table_path(warehouse, f"{name}_days")
    lines = order_lines.select(*ORDER_LINE_COLUMNS)
    found = day_contents(lines, "loaded_at", ORDER_LINE_COLUMNS)
    for days in in_turn(due_days(found, applied_days(spark, log_path)), days_per_merge):
        merge_order_lines(spark, target, lines.where(arrived_on("loaded_at", days)))
        log_days(spark, log_path, found, days)
    return read_orders(spark, lines, target).select(*ORDER_LINE_COLUMNS)


def read_orders(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """The stored order lines with their month; ``lines`` gives the types."""
    return spark.read.schema(_stored_schema(lines.select(*ORDER_LINE_COLUMNS))).parquet(target)


def _stored_schema(lines: DataFrame) -> StructType:
    return StructType([*lines.schema.fields, StructField(PARTITION, StringType())])


# ------------------------------------------------------ fact year refresh


def _fact_for(sources: SalesSources, lines: DataFrame) -> DataFrame:
    m = model.SalesModel(sources)
    return model.fact_order(
        model.raw_orders(lines),
        m.dim_customer,
        m.dim_product,
        customer_bound=sources.customer_sheet,
        product_bound=sources.product_catalog,
    )


def refresh_fact_years(spark: SparkSession, sources: SalesSources, target: str, since: dt.datetime) -> list:
    """Rebuild only the year partitions of the stored fact that lines loaded
    at or after ``since`` fall in, from all lines of those years; other
    partitions' files stay untouched.  Returns the refreshed years."""
    lines = sources.order_lines
    year = F.year(parse_day_first_date(F.col("order_date")))
    new_years = [r[0] for r in lines.where(F.col("loaded_at") >= F.lit(since)).select(year).distinct().collect()]
    if not new_years:
        return []
    in_years = year.isin([y for y in new_years if y is not None])
    if None in new_years:
        in_years = in_years | year.isNull()
    rebuilt = _fact_for(sources, lines.where(in_years))
    (
        by_partition(rebuilt, "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(target)
    )
    return new_years


def fact_order_year_overwrite(
    spark: SparkSession, sources: SalesSources, warehouse: str, cutoff: dt.datetime
) -> DataFrame:
    """Store the fact from lines loaded before ``cutoff``, then refresh the
    years touched by later lines; return the stored fact."""
    target = table_path(warehouse, "fact_order")
    early = sources.order_lines.where(F.col("loaded_at") < F.lit(cutoff))
    by_partition(_fact_for(sources, early), "year").write.mode("overwrite").partitionBy("year").parquet(target)
    refresh_fact_years(spark, sources, target, cutoff)
    return spark.read.parquet(target).select(*[quoted(c) for c in FACT_COLUMNS])


def store_fact(spark: SparkSession, sources: SalesSources, warehouse: str) -> str:
    """Write the fact partitioned by year; return its path."""
    target = table_path(warehouse, "fact_order")
    fact = _fact_for(sources, sources.order_lines)
    by_partition(fact, "year").write.mode("overwrite").partitionBy("year").parquet(target)
    return target


# ------------------------------------------------------------- SQL oracles

_LINE_COLUMNS_SQL = ", ".join(ORDER_LINE_COLUMNS)

DEDUP_REDELIVERED_LINES_SQL = f"SELECT {_LINE_COLUMNS_SQL}, count(*) AS copies FROM order_lines GROUP BY ALL"

LATEST_LINE_VERSIONS_SQL = (
    f"SELECT {_LINE_COLUMNS_SQL}, versions FROM ("
    " SELECT d.*, count(*) OVER (PARTITION BY row_id) AS versions, row_number() OVER (PARTITION BY row_id"
    " ORDER BY loaded_at DESC, order_id DESC NULLS LAST, order_date DESC NULLS LAST, ship_date DESC NULLS LAST,"
    " ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,"
    " quantity DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST, profit DESC NULLS LAST,"
    " source_file DESC NULLS LAST) AS rn"
    " FROM (SELECT DISTINCT * FROM order_lines WHERE row_id IS NOT NULL) d) WHERE rn = 1"
)

# The stored table after every batch is applied: the latest version per
# (order_id, row_id), plus each distinct row with a NULL key part.
CURRENT_ORDER_LINES_SQL = (
    f"SELECT {_LINE_COLUMNS_SQL} FROM ("
    " SELECT *, row_number() OVER (PARTITION BY order_id, row_id ORDER BY loaded_at DESC,"
    " order_date DESC NULLS LAST, ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST,"
    " customer_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,"
    " price DESC NULLS LAST, discount DESC NULLS LAST, profit DESC NULLS LAST,"
    " source_file DESC NULLS LAST) AS rn"
    " FROM order_lines WHERE order_id IS NOT NULL AND row_id IS NOT NULL) WHERE rn = 1"
    f" UNION ALL SELECT DISTINCT {_LINE_COLUMNS_SQL} FROM order_lines WHERE order_id IS NULL OR row_id IS NULL"
)

_YEARLY_SQL = (
    "SELECT year({date}) AS year, count(*) AS lines, sum({profit}) AS profit FROM {table} GROUP BY 1"
)
PROFIT_RESTATEMENT_BY_YEAR_SQL = (
    "WITH reported AS ("
    + _YEARLY_SQL.format(
        date=model.PARSE_DATE_SQL.format("order_date"), profit=model.EXACT_SQL.format("profit"), table="order_lines"
    )
    + "), current AS ("
    + _YEARLY_SQL.format(
        date=model.PARSE_DATE_SQL.format("order_date"),
        profit=model.EXACT_SQL.format("profit"),
        table=f"({CURRENT_ORDER_LINES_SQL})",
    )
    + ") SELECT r.year, r.lines AS reported_lines, coalesce(c.lines, 0) AS current_lines,"
    " CAST(round(r.profit, 2) AS DOUBLE) AS reported_profit, CAST(round(c.profit, 2) AS DOUBLE) AS current_profit,"
    " CAST(round(c.profit - r.profit, 2) AS DOUBLE) AS restatement"
    " FROM reported r LEFT JOIN current c ON r.year IS NOT DISTINCT FROM c.year"
)

FACT_ORDER_YEAR_OVERWRITE_SQL = model.FACT_ORDER_ORACLE
