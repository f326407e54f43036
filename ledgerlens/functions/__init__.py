"""Column expressions shared by the ledger operators."""

from ledgerlens.functions.columns import (
    add_days,
    days_in_month,
    file_order,
    format_delta,
    format_money,
    format_pct,
    format_report_date,
    grade,
    is_na,
    join_ordered,
    month_name,
    ne,
    null_if_missing,
    parse_date,
    parse_date_or_null,
    pct,
    total,
)

__all__ = [
    "add_days",
    "days_in_month",
    "file_order",
    "format_delta",
    "format_money",
    "format_pct",
    "format_report_date",
    "grade",
    "is_na",
    "join_ordered",
    "month_name",
    "ne",
    "null_if_missing",
    "parse_date",
    "parse_date_or_null",
    "pct",
    "total",
]
