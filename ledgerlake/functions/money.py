"""Exact money arithmetic over double columns.

Amounts arrive as doubles.  Summing doubles depends on row order, so every
total here first turns each value into its shortest decimal form (Spark's
double-to-decimal cast goes through ``Double.toString``), sums exactly as a
decimal, rounds once to cents half away from zero and hands back a double.
Single values are rounded with ``round`` on the double, which also rounds
the shortest decimal form half up: ``1.005`` gives ``1.01``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A double's shortest decimal form has at most 17 significant digits, so 18
# decimal places hold any amount from 0.1 up exactly (smaller ones to within
# 1e-18), and 20 integer digits remain for totals.  Amounts such as
# 1.7349999999999999 need all of them: rounded to fewer places first they
# would round to cents the other way.
MONEY_SCALE = 18
MONEY = DecimalType(38, MONEY_SCALE)


LARGEST = 1e20


def exact(col: Column) -> Column:
    """The value's shortest decimal form as a decimal; NULL for NULL, NaN or
    infinity (which have no decimal form).  An amount of 1e20 or more does not
    fit and is an error, so that it can't go missing from a total."""
    size = F.abs(col.cast("double"))
    too_large = (size >= LARGEST) & (size < float("inf"))
    return F.when(too_large, F.raise_error(F.lit("amount too large for an exact total")).cast(MONEY)).otherwise(
        col.try_cast(MONEY)
    )


def round_cents(col: Column) -> Column:
    """Round one double to 2 places, halves away from zero."""
    return F.round(col, 2)


def cents_total(col: Column) -> Column:
    """Aggregate: exact sum of the shortest decimal forms, NULLs skipped,
    rounded once to cents; NULL when every value is NULL."""
    return F.round(F.sum(exact(col)), 2).cast("double")


def round_exact(col: Column) -> Column:
    """Round an exact decimal expression to cents and return a double."""
    return F.round(col, 2).cast("double")
