"""Scalar column functions: text scrubbing, day-first dates, exact money."""

from ledgerlake.functions.dates import days_between, parse_day_first_date, utc_day
from ledgerlake.functions.money import cents_total, exact, round_cents, round_exact
from ledgerlake.functions.text import (
    clean_customer_name,
    clean_phone,
    flatten_line_feeds,
    is_blank,
    is_plain_decimal,
    plain_decimal_value,
    trim_spaces,
    upper_key,
)

__all__ = [
    "cents_total",
    "clean_customer_name",
    "clean_phone",
    "days_between",
    "exact",
    "flatten_line_feeds",
    "is_blank",
    "is_plain_decimal",
    "parse_day_first_date",
    "plain_decimal_value",
    "round_cents",
    "round_exact",
    "trim_spaces",
    "upper_key",
    "utc_day",
]
