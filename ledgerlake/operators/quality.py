"""Data-quality rules as Spark aggregations, and the gate that halts a stage.

A rule is an aggregate expression that counts something about a table
(violations, or rows that must exist).  All rules of one table are evaluated
in a single ``agg`` pass and unpivoted into report rows
``(table_name, rule, observed, passed)``.  Only these small reports are
collected, never table rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.relational import labelled_union, surplus_count

REPORT_SCHEMA = "table_name string, rule string, observed bigint, passed boolean"

# How a rule's observed count decides the outcome.
MUST_BE_ZERO = "zero"
MUST_BE_POSITIVE = "positive"


@dataclass(frozen=True)
class Rule:
    """One check on one table.  ``observed`` is an aggregate Column (or a
    literal for schema rules); ``expect`` says which counts pass."""

    table: str
    name: str
    observed: Column
    expect: str = MUST_BE_ZERO


class QualityGateError(RuntimeError):
    """Raised when a stage's gate finds a failing rule."""

    def __init__(self, failures: Sequence[tuple[str, str, int]]):
        self.failures = list(failures)
        listed = ", ".join(f"{t}.{r} (observed {o})" for t, r, o in self.failures)
        super().__init__(f"quality gate failed: {listed}")


def count_where(predicate: Column) -> Column:
    """Aggregate: rows where ``predicate`` is true (NULL counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))


def _passed(observed: Column, expect: str) -> Column:
    return observed == 0 if expect == MUST_BE_ZERO else observed > 0


def outcome(rule: Rule, observed: int) -> tuple[str, str, int, bool]:
    """The report row of a rule whose count is known."""
    return rule.table, rule.name, observed, observed == 0 if rule.expect == MUST_BE_ZERO else observed > 0


def resolved_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """The rules that can be evaluated on ``df``.  One about a column that the
    table lacks can't be; the schema rule reports the column."""
    found = []
    for rule in rules:
        try:
            df.agg(rule.observed)
        except AnalysisException:
            continue
        found.append(rule)
    return found


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All ``rules`` over ``df`` in one aggregation pass, as report rows."""
    cells = []
    for rule in rules:
        obs = rule.observed.cast("bigint")
        cells.append(
            F.struct(
                F.lit(rule.table).alias("table_name"),
                F.lit(rule.name).alias("rule"),
                obs.alias("observed"),
                _passed(obs, rule.expect).alias("passed"),
            )
        )
    return df.agg(F.array(*cells).alias("__rules")).select(F.inline("__rules"))


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small DataFrame of literal rows, built inside the plan (no Python
    data is shipped to the JVM)."""
    fields = [f.strip().split(" ") for f in schema.split(",")]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    cells = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*cells)))


def constant_report(spark: SparkSession, rows: Iterable[tuple[str, str, int, str]]) -> DataFrame:
    """Report rows for rules decided from metadata alone (schemas)."""
    data = [
        (t, r, int(o), (o == 0) if e == MUST_BE_ZERO else (o > 0)) for t, r, o, e in rows
    ]
    return literal_rows(spark, data, REPORT_SCHEMA)


def uniqueness_report(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rule ``unique:<keys>``: rows minus distinct key tuples (NULL a value)."""
    surplus = surplus_count(df, keys)
    return surplus.select(
        F.lit(table).alias("table_name"),
        F.lit("unique:" + ",".join(keys)).alias("rule"),
        F.col("surplus").alias("observed"),
        (F.col("surplus") == 0).alias("passed"),
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def gating_failures(
    rows: Iterable[tuple[str, str, int, bool]],
    non_gating: Iterable[tuple[str, str]] = (),
    non_gating_prefixes: Iterable[str] = (),
) -> list[tuple[str, str, int]]:
    """The failed rules among report rows, except those in ``non_gating``
    (exact ``(table, rule)``) or whose name starts with a prefix in
    ``non_gating_prefixes``: these are reported only."""
    exempt, prefixes = set(non_gating), tuple(non_gating_prefixes)
    return [(t, r, o) for t, r, o, p in rows if not p and (t, r) not in exempt and not r.startswith(prefixes)]


def gate(
    report: DataFrame, non_gating: Iterable[tuple[str, str]] = (), non_gating_prefixes: Iterable[str] = ()
) -> list[tuple[str, str, int, bool]]:
    """Collect a (small) report and raise ``QualityGateError`` if a gating
    rule failed (see ``gating_failures``)."""
    rows = [(r.table_name, r.rule, r.observed, r.passed) for r in report.collect()]
    failures = gating_failures(rows, non_gating, non_gating_prefixes)
    if failures:
        raise QualityGateError(failures)
    return rows


__all__ = [
    "MUST_BE_POSITIVE",
    "MUST_BE_ZERO",
    "QualityGateError",
    "REPORT_SCHEMA",
    "Rule",
    "constant_report",
    "count_where",
    "evaluate",
    "gate",
    "gating_failures",
    "labelled_union",
    "outcome",
    "resolved_rules",
    "union_reports",
    "uniqueness_report",
]
