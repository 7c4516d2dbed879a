"""Reading source tables and writing the job's stored tables.

Sources are Parquet tables named ``<dir>/<name>.parquet``.  Stored tables
are Parquet directories under a warehouse folder, fully replaced on every
write (static overwrite: a partitioned table loses all old partitions).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.columns import normalize_col_name, normalize_columns, quoted
from ledgerlake.operators.quality import literal_rows
from ledgerlake.sources.schemas import ORDER_COLUMNS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table, read lazily; Catalyst prunes its columns and pushes
    filters into the Parquet scan."""
    return spark.read.parquet(source_path(source_dir, name))


@dataclass(frozen=True)
class SalesSources:
    """The job's raw inputs, as lazy DataFrames."""

    order_lines: DataFrame
    customer_sheet: DataFrame
    product_catalog: DataFrame

    @property
    def orders(self) -> DataFrame:
        """The raw orders table: order lines without their landing columns,
        under the names they came with.  A column that the feed lacks is
        lacking here too, for the schema rule to report."""
        named = {normalize_col_name(c): c for c in self.order_lines.columns}
        return self.order_lines.select(*[quoted(named[c]) for c in ORDER_COLUMNS if c in named])


def load_sources(spark: SparkSession, source_dir: str) -> SalesSources:
    return SalesSources(
        order_lines=read_source(spark, source_dir, "order_lines"),
        customer_sheet=read_source(spark, source_dir, "customer_sheet"),
        product_catalog=read_source(spark, source_dir, "product_catalog"),
    )


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


# Parts into which a task's rows of one partition are cut.
SPREAD = 16


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """``df`` dealt out for a write that is partitioned by ``column``.

    Spark sorts a task's rows by partition before it writes them, and one input
    split may hold millions of rows.  Here a task gets a bounded part of one
    partition, or several small ones.  Spark can't cut up what one task hands to
    another, so each partition is spread by a hash of its rows first."""
    spread = F.pmod(F.xxhash64(*[quoted(c) for c in df.columns]), F.lit(SPREAD)).cast("int")
    return df.withColumn("__spread", spread).hint("rebalance", column, "__spread").drop("__spread")


def write_table(df: DataFrame, warehouse: str, name: str, partition_by: str | None = None) -> int:
    """Replace table ``name`` with ``df``'s rows and schema; return the row
    count, observed during the write so the data is read once."""
    return write_measured(df, warehouse, name, {}, partition_by)["rows"]


def write_measured(
    df: DataFrame, warehouse: str, name: str, measures: Mapping[str, Column], partition_by: str | None = None
) -> dict[str, int]:
    """Replace table ``name`` and return its row count (``rows``) and the
    ``measures``: aggregates over snake_case column names, taken while the rows
    are written, so no second scan is needed."""
    obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
    counted = [F.count(F.lit(1)).alias("rows"), *[column.alias(key) for key, column in measures.items()]]
    observed = normalize_columns(df).observe(obs, *counted).toDF(*df.columns)
    path = table_path(warehouse, name)
    if partition_by:
        by_partition(observed, partition_by).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    else:
        observed.write.mode("overwrite").parquet(path)
    found = {key: int(value or 0) for key, value in obs.get.items()}
    if partition_by and not found["rows"]:
        # Without rows there are no partitions, and no file to tell the columns.
        df.limit(0).coalesce(1).write.mode("overwrite").parquet(path)
    return found


class UnreadableTable(RuntimeError):
    """A table's folder is there, but holds no readable table."""


def find_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The stored table ``name``, or None if there is none.  Every file's
    footer is read, and a table that can't be read raises UnreadableTable."""
    try:
        table = spark.read.parquet(table_path(warehouse, name))
        table.count()
    except (PySparkException, Py4JJavaError) as error:
        if isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise UnreadableTable(f"{name} in {warehouse}") from error
    return table


def read_table(spark: SparkSession, warehouse: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A stored table; a partition column comes back last, so ``columns``
    restores the declared order."""
    df = spark.read.parquet(table_path(warehouse, name))
    return df.select(*columns) if columns else df


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing is stored yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that is written as one file."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).coalesce(1)


# The folder name that Spark gives to the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _folders(values: Iterable) -> set[str]:
    return {NULL_PARTITION if value is None else str(value) for value in values}


def overwrite_partitions(df: DataFrame, path: str, column: str, values: Iterable, present: DataFrame | None = None) -> None:
    """Make ``df`` the content of the partitions ``values`` of ``column`` in the
    table at ``path``; other partitions' files stay as they are.

    ``df`` must not read that table.  A partition without new rows keeps its old
    files in Spark's dynamic overwrite, so it is replaced by an empty one.
    ``present`` is a cheaper frame to learn from which partitions have rows."""
    writer = by_partition(df, column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    filled = (df if present is None else present).select(column).distinct().collect()
    nothing = no_rows(df.sparkSession, df.drop(column).schema)
    for folder in sorted(_folders(values) - _folders(row[0] for row in filled)):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")


WHOLE_TABLE = "*"


def replace_rows(df: DataFrame, path: str, column: str | None = None, values: Iterable = ()) -> None:
    """Replace a stored table, or its partitions ``values`` of ``column``, by
    ``df``, which may read that table.

    The new rows are staged beside the table, then a note says which partitions
    they replace, and only then does the table change.  A run that is stopped in
    between loses nothing: ``finish_replacement`` carries on from the staged
    rows.  Note and staged rows are emptied at the end."""
    path = path.rstrip("/")
    df.write.mode("overwrite").parquet(f"{path}__staging")
    folders = sorted(_folders(values)) if column else [WHOLE_TABLE]
    note = literal_rows(df.sparkSession, [(column, folder) for folder in folders], "column string, folder string")
    note.coalesce(1).write.mode("overwrite").parquet(f"{path}__replacing")
    finish_replacement(df.sparkSession, path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Carry out the replacement that ``replace_rows`` has staged, if there is
    one.  Call it before reading a table that a stopped run may have left."""
    path = path.rstrip("/")
    note = stored_table(spark, f"{path}__replacing")
    planned = note.collect() if note is not None else []
    if not planned:
        return
    fresh = spark.read.parquet(f"{path}__staging")
    if planned[0].folder == WHOLE_TABLE:
        fresh.write.mode("overwrite").parquet(path)
    else:
        values = [None if row.folder == NULL_PARTITION else row.folder for row in planned]
        overwrite_partitions(fresh, path, planned[0].column, values)
    for rows, schema in (("__replacing", note.schema), ("__staging", fresh.schema)):
        no_rows(spark, schema).write.mode("overwrite").parquet(path + rows)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's stored tables, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, for
    results that several later steps read, each its own columns."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name one; only a local-mode session without it gets a
    fresh temporary folder (the local disk is then the shared one)."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root
