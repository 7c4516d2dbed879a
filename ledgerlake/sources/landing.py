"""Landed feed files: parse, profile and validate them with Spark.

A landing table has one row per uploaded file (``path``, ``format``,
``content``, ...).  JSON files hold one array of order-line objects; CSV
files hold the product export with a header row.  Everything here runs as
built-in expressions over the ``content`` column, one file per row, so files
are parsed in parallel across the cluster and nothing passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from ledgerlake.sources.schemas import ORDERS_SOURCE_SCHEMA, PRODUCTS_SOURCE_SCHEMA

# A comma outside double quotes: splits one CSV line into its fields.
CSV_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
LINE_BREAK = r"\r?\n"


def _is(fmt: str) -> Column:
    return F.lower(F.col("format")) == F.lit(fmt)


def unquote_csv_field(field: Column) -> Column:
    """``"a ""b"", c"`` -> ``a "b", c``; unquoted fields unchanged."""
    quoted = field.rlike(r'^".*"\z')
    inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"\z', 1), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, quote-aware, unquoted."""
    return F.transform(F.split(line, CSV_FIELD_SEPARATOR), unquote_csv_field)


def csv_lines(landing: DataFrame) -> DataFrame:
    """One row per physical line of each CSV file: ``path``, ``format``, the
    file's ``header_line``, ``line_no`` (0 is the header) and ``line``; empty
    lines are kept.  Each line carries its file's header, so binding by
    header needs no join."""
    csv = landing.where(_is("csv")).select("path", "format", F.split(F.col("content"), LINE_BREAK).alias("lines"))
    return csv.select(
        "path",
        "format",
        F.get(F.col("lines"), 0).alias("header_line"),
        F.posexplode("lines").alias("line_no", "line"),
    )


# ------------------------------------------------------------------- JSON


def json_elements(content: Column) -> Column:
    """The raw text of each element of a top-level JSON array, or NULL when
    the content is not one complete array with nothing but space around it.

    The parser stops after the first value, so text behind the array would go
    unseen.  Inside an outer array and an outer object it breaks the parse."""
    listed = F.from_json(F.concat(F.lit("["), content, F.lit("]")), ArrayType(ArrayType(StringType())))
    named = F.from_json(F.concat(F.lit('{"a":'), content, F.lit("}")), "struct<a:array<string>>").getField("a")
    whole = content.rlike(r"^\s*\[") & (F.size(listed) == 1) & named.isNotNull()
    return F.when(whole, F.get(listed, 0))


def json_parses(content: Column) -> Column:
    """True when the content is one complete array of objects."""
    elements = json_elements(content)
    objects = F.forall(elements, lambda e: F.ltrim(e).startswith("{"))
    return F.coalesce(elements.isNotNull() & objects, F.lit(False))


def landing_orders(landing: DataFrame, schema: StructType = ORDERS_SOURCE_SCHEMA) -> DataFrame:
    """The raw orders table from the JSON files: fields bound by name to the
    declared schema; a missing or mistyped field is NULL; a file that does
    not parse yields no rows.  Columns keep the feed's names, plus ``path``."""
    files = landing.where(_is("json")).where(json_parses(F.col("content")))
    parsed = files.select("path", F.explode(F.from_json(F.col("content"), ArrayType(schema))).alias("o"))
    return parsed.select(*[F.col("o").getField(f.name).alias(f.name) for f in schema.fields], "path")


def _token_kind(element: Column, key: str) -> Column:
    """First character of ``key``'s value in one JSON object text: ``"`` for
    a string, a digit or ``-`` for a number, ``n`` for null; empty if absent."""
    pattern = '"' + key.replace("\\", "\\\\").replace(".", r"\.") + r'"\s*:\s*(.)'
    return F.regexp_extract(element, pattern, 1)


def _bad_field(element: Column, typed: Column, field) -> Column:
    """1 when the object carries ``field`` with a value of the wrong JSON type."""
    kind = _token_kind(element, field.name)
    present = kind != F.lit("")
    is_null = kind == F.lit("n")
    if isinstance(field.dataType, (LongType, DoubleType)):
        numeric = kind.rlike(r"^[-0-9]\z")
        ok = is_null | (numeric & typed.getField(field.name).isNotNull())
    else:
        ok = is_null | (kind == F.lit('"'))
    return F.when(present & ~ok, 1).otherwise(0)


def json_bad_values(element: Column, schema: StructType = ORDERS_SOURCE_SCHEMA) -> Column:
    """Wrong-typed fields in one object, plus 1 if it lacks any declared key."""
    typed = F.from_json(element, schema)
    keys = F.map_keys(F.from_json(element, "map<string,string>"))
    missing = F.when(
        F.exists(F.array(*[F.lit(f.name) for f in schema.fields]), lambda k: ~F.array_contains(keys, k)), 1
    ).otherwise(0)
    bad = sum((_bad_field(element, typed, f) for f in schema.fields), F.lit(0))
    return bad + missing


# -------------------------------------------------------------------- CSV


def landing_products(
    landing: DataFrame, schema: StructType = PRODUCTS_SOURCE_SCHEMA, bind: str = "position"
) -> DataFrame:
    """The raw products table from the CSV files, all text, with ``path``.

    ``bind="position"`` maps the i-th field to the i-th declared column, as a
    plain header-skipping CSV read does; ``bind="header"`` maps fields by the
    file's own header names, so files that swap columns still load right.
    Empty lines are skipped; doubled quotes escape a quote."""
    lines = csv_lines(landing)
    data = lines.where((F.col("line_no") > 0) & (F.col("line") != ""))
    fields = csv_fields(F.col("line"))
    names = [f.name for f in schema.fields]
    if bind == "position":
        return data.select(*[F.try_element_at(fields, F.lit(i + 1)).alias(n) for i, n in enumerate(names)], "path")
    if bind != "header":
        raise ValueError(f"unknown binding {bind!r}")
    with_header = data.withColumn("header", csv_fields(F.col("header_line")))
    return with_header.select(
        *[_field_named(fields, F.col("header"), n).alias(n) for n in names],
        "path",
    )


def _field_named(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``; NULL if the header lacks it."""
    pos = F.array_position(header, name).cast("int")
    return F.when(pos > 0, F.try_element_at(fields, pos))


# ------------------------------------------------------------ profiling


def infer_landing_columns(landing: DataFrame) -> DataFrame:
    """Which columns each file really has, without a declared schema.

    CSV: one row per header field with its 1-based position.  JSON: one row
    per distinct key of any object, position NULL; a file that does not parse
    gives one row with a NULL column name."""
    header = csv_lines(landing).where(F.col("line_no") == 0)
    csv_cols = header.select(
        "path",
        "format",
        F.posexplode(csv_fields(F.col("line"))).alias("pos", "column_name"),
    ).select("path", "format", "column_name", (F.col("pos") + 1).cast("int").alias("position"))
    json = landing.where(_is("json")).select("path", "format", json_parses(F.col("content")).alias("ok"), "content")
    objects = json.where("ok").select(
        "path", "format", F.explode(F.from_json(F.col("content"), "array<map<string,string>>")).alias("o")
    )
    # Explode, then distinct: keys are combined map-side, never gathered
    # into one array per file.
    keys = objects.select("path", "format", F.explode(F.map_keys("o")).alias("column_name")).distinct()
    broken = json.where(~F.col("ok")).select("path", "format", F.lit(None).cast("string").alias("column_name"))
    keys = keys.unionByName(broken).withColumn("position", F.lit(None).cast("int"))
    return csv_cols.unionByName(keys)


PRODUCT_HEADER = [f.name for f in PRODUCTS_SOURCE_SCHEMA.fields]


def validate_landing_files(landing: DataFrame) -> DataFrame:
    """One verdict per landed file: whether it parses, how many records it
    holds, how many bad values, whether a CSV header has the declared
    layout, and a status (``rejected``, ``warn`` or ``ok``)."""
    content = F.col("content")
    elements = json_elements(content)
    parses = json_parses(content)
    json = landing.where(_is("json")).select(
        "path",
        "format",
        parses.alias("parses"),
        F.when(parses, F.size(elements)).otherwise(0).cast("bigint").alias("records"),
        F.when(parses, F.aggregate(elements, F.lit(0), lambda acc, e: acc + json_bad_values(e)))
        .otherwise(0)
        .cast("bigint")
        .alias("bad_values"),
        F.lit(None).cast("boolean").alias("header_ok"),
    )
    lines = csv_lines(landing)
    width = len(PRODUCT_HEADER)
    per_file = lines.groupBy("path").agg(
        F.count(F.when((F.col("line_no") > 0) & (F.col("line") != ""), 1)).alias("records"),
        F.count(
            F.when((F.col("line_no") > 0) & (F.col("line") != "") & (F.size(csv_fields(F.col("line"))) != width), 1)
        ).alias("bad_values"),
        F.max(F.when(F.col("line_no") == 0, csv_fields(F.col("line")))).alias("header"),
    )
    csv = landing.where(_is("csv")).select("path", "format").join(per_file, "path", "left").select(
        "path",
        "format",
        F.lit(True).alias("parses"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("bad_values"), F.lit(0)).cast("bigint").alias("bad_values"),
        F.coalesce(F.col("header") == F.array(*[F.lit(n) for n in PRODUCT_HEADER]), F.lit(False)).alias("header_ok"),
    )
    verdicts = json.unionByName(csv)
    status = (
        F.when(~F.col("parses"), "rejected")
        .when((F.col("bad_values") > 0) | F.coalesce(~F.col("header_ok"), F.lit(False)), "warn")
        .otherwise("ok")
    )
    return verdicts.withColumn("status", status)


def accepted_files(landing: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Files that may feed ingestion (status ``ok`` or ``warn``)."""
    ok = verdicts.where(F.col("status") != "rejected").select("path")
    return landing.join(ok, "path", "left_semi")


def rejected_files(landing: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Files held back from ingestion, with their verdicts."""
    bad = verdicts.where(F.col("status") == "rejected")
    return landing.join(bad.select("path", "records", "bad_values"), "path", "inner")


def route_landing_files(landing: DataFrame, verdicts: DataFrame, warehouse: str) -> dict[str, int]:
    """Store accepted files as ``landing_accepted`` and rejected ones as
    ``landing_quarantine`` under ``warehouse``; return rows written."""
    from ledgerlake.sources.tables import write_table

    return {
        "landing_accepted": write_table(accepted_files(landing, verdicts), warehouse, "landing_accepted"),
        "landing_quarantine": write_table(rejected_files(landing, verdicts), warehouse, "landing_quarantine"),
    }
