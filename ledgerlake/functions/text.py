"""Column expressions that standardise and scrub text fields.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters Java's ``\s`` matches: space, tab, LF, VT, FF, CR.
WHITESPACE = r" \t\n\x0B\f\r"

# A character that a clean person's name may not hold: anything other than a
# Unicode letter, whitespace, an apostrophe or a hyphen.
NAME_SYMBOL = rf"[^\p{{L}}{WHITESPACE}'\-]"

# The spreadsheet error marker that corrupt phone cells carry.
PHONE_ERROR_MARKER = "#ERROR!"

# A phone value that is a negative integer: a minus sign, ASCII digits, nothing else.
NEGATIVE_INTEGER = r"^-[0-9]+\z"


def trim_spaces(col: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs, line feeds and NBSP stay."""
    return F.trim(col)


def upper_key(col: Column) -> Column:
    """Full Unicode upper case, used for customer ids."""
    return F.upper(col)


def flatten_line_feeds(col: Column) -> Column:
    """Replace each line feed by one space; carriage returns stay."""
    return F.translate(col, "\n", " ")


def is_blank(col: Column) -> Column:
    """True when the value is NULL or the empty string; never NULL itself."""
    return F.coalesce(col == F.lit(""), F.lit(True))


def clean_customer_name(col: Column) -> Column:
    """Scrub a person's name in five ordered steps; NULL stays NULL.

    1. delete every character that is not a letter, whitespace, ``'`` or ``-``;
    2. delete leading hyphens; 3. delete trailing hyphens;
    4. collapse each whitespace run to one space; 5. trim spaces.
    Case never changes.  Step order matters: ``'1 -Ann'`` becomes ``'-Ann'``.
    """
    kept = F.regexp_replace(col, NAME_SYMBOL, "")
    no_lead = F.regexp_replace(kept, r"^-+", "")
    no_trail = F.regexp_replace(no_lead, r"-+\z", "")
    single = F.regexp_replace(no_trail, f"[{WHITESPACE}]+", " ")
    return F.trim(single)


def clean_phone(col: Column) -> Column:
    """NULL for the error marker or a negative integer; otherwise unchanged."""
    corrupt = (col == F.lit(PHONE_ERROR_MARKER)) | col.rlike(NEGATIVE_INTEGER)
    return F.when(corrupt, F.lit(None).cast("string")).otherwise(col)


def is_plain_decimal(col: Column) -> Column:
    """True when the whole text is an optional sign, digits, and optional
    point plus digits (``12``, ``-3.50``); ``$15.00``, ``1,299.00``, ``N/A``,
    the empty string and NULL are not."""
    return F.coalesce(col.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), F.lit(False))


def plain_decimal_value(col: Column) -> Column:
    """The number a plain decimal text names, as a double; NULL otherwise."""
    return F.when(is_plain_decimal(col), col.try_cast("double"))
