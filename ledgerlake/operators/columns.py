"""Whole-table column operators: renaming and trimming every column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normalize_col_name(name: str) -> str:
    """``' Sub-Category '`` -> ``'sub_category'``: strip edge whitespace,
    lower-case, then each space and each hyphen becomes ``_``.  Runs are not
    collapsed and other characters stay."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form in one projection."""
    return df.toDF(*[normalize_col_name(c) for c in df.columns])


def column_name_collisions(names: list[str]) -> list[bool]:
    """For each name, whether another name normalises to the same text."""
    normalized = [normalize_col_name(n) for n in names]
    return [normalized.count(n) > 1 for n in normalized]


def quoted(name: str):
    """A column reference that tolerates spaces and dots in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_string_columns(df: DataFrame) -> DataFrame:
    """Remove edge U+0020 spaces from every top-level string column in one
    projection; other types pass through unchanged."""
    trimmed = {
        f.name: F.trim(quoted(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, StringType)
    }
    return df.withColumns(trimmed) if trimmed else df


def select_in_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project ``columns`` in the given order (fixes an output schema)."""
    return df.select(*[quoted(c) for c in columns])
