"""Column expressions shared by every query."""

from trendscope.functions.dates import (
    epoch_day,
    format_report_date,
    month_start,
    parse_trending_date,
    utc_date,
    week_start,
)

__all__ = [
    "epoch_day",
    "format_report_date",
    "month_start",
    "parse_trending_date",
    "utc_date",
    "week_start",
]
