"""Table-level operators: column renaming and trimming, keyed deduplication,
checked dimension joins, labelled unions and data-quality rules."""

from ledgerlake.operators.columns import (
    column_name_collisions,
    normalize_col_name,
    normalize_columns,
    quoted,
    select_in_order,
    trim_string_columns,
)
from ledgerlake.operators.relational import (
    BROADCAST_ROW_LIMIT,
    distinct_with_counts,
    duplicate_keys,
    first_row_per_key,
    has_at_most,
    join_dimension,
    keys_in,
    keys_not_in,
    labelled_union,
    split_rows,
    surplus_count,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "column_name_collisions",
    "distinct_with_counts",
    "duplicate_keys",
    "first_row_per_key",
    "has_at_most",
    "join_dimension",
    "keys_in",
    "keys_not_in",
    "labelled_union",
    "normalize_col_name",
    "normalize_columns",
    "quoted",
    "select_in_order",
    "split_rows",
    "surplus_count",
    "trim_string_columns",
]
