"""Structured Streaming jobs: fact enrichment, running totals, daily totals
with a lateness bound, and streaming upserts."""

from ledgerlake.streaming.dimensions import FixedDimensions, read_dimensions, store_dimensions
from ledgerlake.streaming.queries import (
    DailyProfitWithLateness,
    read_fact,
    read_late_lines,
    read_profit_by_year,
    run_daily_profit_watermark,
    run_fact_enrichment,
    run_late_lines,
    run_merge,
    run_profit_by_year,
)
from ledgerlake.streaming.source import ORDER_LINE_SCHEMA, order_line_stream

__all__ = [
    "DailyProfitWithLateness",
    "FixedDimensions",
    "ORDER_LINE_SCHEMA",
    "order_line_stream",
    "read_dimensions",
    "read_fact",
    "read_late_lines",
    "read_profit_by_year",
    "run_daily_profit_watermark",
    "run_fact_enrichment",
    "run_late_lines",
    "run_merge",
    "run_profit_by_year",
    "store_dimensions",
]
