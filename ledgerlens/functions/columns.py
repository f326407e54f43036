"""Built-in Spark expressions for scopes, rates, dates and display text.

Everything here returns a ``Column`` so that it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import DATE_PATTERN, MISSING_TOKENS, MONTH_NAMES, NA


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na(c: str | Column) -> Column:
    """True only when the text is exactly ``Not Applicable``; null stays false."""
    return _col(c).eqNullSafe(F.lit(NA))


def ne(c: str | Column, value: str) -> Column:
    """Null-safe inequality: a null value is *not equal*, so it stays in scope."""
    return ~_col(c).eqNullSafe(F.lit(value))


def total(c: str | Column, result_type: str = "decimal(28,2)") -> Column:
    """Sum that reads an empty or all-null group as zero.

    Money columns are decimal(18,2) and sum to decimal(28,2); the zero is cast
    to that type so the result type does not widen.
    """
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(result_type))


def pct(predicate: Column, scope: Column | None = None) -> Column:
    """Percent of rows (within ``scope``) for which ``predicate`` is exactly true.

    Rows where the predicate is null count in the divisor but not the
    numerator; an empty scope gives null rather than NaN.
    """
    if scope is None:
        hits = F.count_if(F.coalesce(predicate, F.lit(False)))
        rows = F.count(F.lit(1))
    else:
        hits = F.count_if(scope & F.coalesce(predicate, F.lit(False)))
        rows = F.count_if(scope)
    return F.try_divide(hits.cast("double"), rows.cast("double")) * F.lit(100.0)


def null_if_missing(c: str | Column, also_na: bool = False) -> Column:
    """Turn missing-value tokens (and optionally ``Not Applicable``) into null."""
    tokens = list(MISSING_TOKENS) + ([NA] if also_na else [])
    col = _col(c)
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def parse_date(c: str | Column) -> Column:
    """Strict month/day/year; unreadable text fails the job (ANSI ``to_date``)."""
    return F.to_date(_col(c), DATE_PATTERN)


def parse_date_or_null(c: str | Column) -> Column:
    """Month/day/year, with unreadable text (``TBD``, ``2/30/2024``) as null."""
    return F.try_to_date(_col(c), DATE_PATTERN)


def add_days(d: str | Column, n: int | Column) -> Column:
    """Date offset by whole days."""
    return F.date_add(_col(d), n)


def days_in_month(year: str | Column, month: str | Column) -> Column:
    """Length of the month, leap years counted."""
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))


def month_name(month: str | Column) -> Column:
    """Full English month name for a month number; null outside 1-12."""
    # Position 0 would be an error, not null.
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.nullif(_col(month), F.lit(0)))


def format_money(x: str | Column, digits: int = 2) -> Column:
    """``$1,234.50``: dollar sign, thousands commas, fixed decimals."""
    return F.concat(F.lit("$"), F.format_number(_col(x), digits))


def format_delta(x: str | Column, digits: int = 2) -> Column:
    """Signed change with the sign after the dollar: ``$+1,234.50``, ``$-3.00``."""
    col = _col(x)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(
            F.lit("$"),
            F.when(col >= 0, F.lit("+")).otherwise(F.lit("")),
            F.format_number(col, digits),
        )
    )


def format_pct(x: str | Column, digits: int = 1) -> Column:
    """Percentage text such as ``82.4%`` or ``1234.5%``; halves round to even, as displays do."""
    return F.concat(F.replace(F.format_number(_col(x), digits), F.lit(","), F.lit("")), F.lit("%"))


def grade(value: Column, pass_at: Column, review_at: Column) -> Column:
    """``PASS`` at or above the pass floor, ``REVIEW`` at or above the review
    floor, else ``FAIL``; a null value (empty scope) fails."""
    return (
        F.when(value.isNull(), F.lit("FAIL"))
        .when(value >= pass_at, F.lit("PASS"))
        .when(value >= review_at, F.lit("REVIEW"))
        .otherwise(F.lit("FAIL"))
    )


def file_order() -> Column:
    """Position of a row in its export: file name (binary order), then line.

    Ranks exactly like ``row_seq``; rows that tie are copies of one record, so
    ``min_by`` / ``max_by`` over this key pick the same values as they would
    over ``row_seq`` without numbering the ledger first.
    """
    return F.struct(F.col("src_file"), F.col("line_no"))


def join_ordered(value: str, *order: str, sep: str = ", ") -> Column:
    """Aggregate: ``value`` texts joined by ``sep`` in the order of the
    ``order`` columns (SQL ``listagg ... WITHIN GROUP``); nulls are skipped and
    an empty group gives null. Names are SQL column names or expressions."""
    keys = ", ".join(order)
    return F.expr(f"listagg({value}, '{sep}') WITHIN GROUP (ORDER BY {keys})")


def format_report_date(d: str | Column) -> Column:
    """``February 05, 2024``: full month name, two-digit day, four-digit year."""
    return F.date_format(_col(d), "MMMM dd, yyyy")
