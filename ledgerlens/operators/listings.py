"""Row listings: invoices, receipts, approvals, reviews and month slices.

Each takes the typed ledger and returns the qualifying rows with their
``row_seq`` and the listing's columns. A ledger that carries ``row_seq`` already
is only filtered; otherwise its rows are numbered first, so positions count every
ledger row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import NA
from ledgerlens.operators.calendar import as_of_value, is_current_period
from ledgerlens.operators.scopes import is_expense, is_payment
from ledgerlens.sources.ledger import first_rows_numbered, number_matching

INVOICE_COLUMNS = ("txn_id", "vendor_name", "due_date", "amount_spent")


def listed(ledger: DataFrame, condition: Column, *columns: str, whole: DataFrame | None = None) -> DataFrame:
    """``row_seq`` and ``columns`` of the rows that meet ``condition``. Where other
    tables were joined to the ledger, ``whole`` is the ledger without them."""
    if "row_seq" in ledger.columns:
        return ledger.where(condition).select("row_seq", *columns)
    return number_matching(ledger, condition, columns, whole=whole)


def overdue_invoices(ledger: DataFrame, as_of: Column | None = None) -> DataFrame:
    """``Pending`` invoices due strictly before the as-of date."""
    as_of = as_of if as_of is not None else as_of_value(ledger)
    return listed(ledger, (F.col("payment_status") == "Pending") & (F.col("due_date") < as_of), *INVOICE_COLUMNS)


def upcoming_payments(
    ledger: DataFrame, as_of: Column | None = None, days: int = 7
) -> DataFrame:
    """``Pending`` invoices due from the as-of date to ``days`` later, inclusive."""
    as_of = as_of if as_of is not None else as_of_value(ledger)
    # Days from as-of to due, tested against 0..days in one expression, so the
    # as-of subquery is referenced (and run) once.
    ahead = F.datediff(F.col("due_date"), as_of)
    return listed(ledger, (F.col("payment_status") == "Pending") & ahead.isin(list(range(days + 1))), *INVOICE_COLUMNS)


def missing_receipts(ledger: DataFrame) -> DataFrame:
    """Expenses whose receipt field is exactly ``No``."""
    return listed(ledger, is_expense() & (F.col("receipt_attached") == "No"), "txn_id", "vendor_name", "amount_spent")


def pending_approvals(ledger: DataFrame) -> DataFrame:
    """Expenses in ``Pending Review`` with who must approve them."""
    return listed(ledger, is_expense() & (F.col("approval_status") == "Pending Review"), "txn_id", "approver", "amount_spent")


def late_payments(ledger: DataFrame) -> DataFrame:
    """Payment rows whose on-time answer is exactly ``No``."""
    return listed(ledger, is_payment() & (F.col("on_time") == "No"), "txn_id", "vendor_name", "days_to_pay")


def review_queue(ledger: DataFrame) -> DataFrame:
    """Every row flagged for review, in file order, with flags and note."""
    return (
        listed(
            ledger,
            F.col("review_required") == "Yes",
            "txn_id",
            "txn_date",
            "vendor_name",
            "amount_spent",
            "anomaly_flag",
            "large_expense_flag",
            "budget_alert",
            "ops_note",
        )
        .orderBy("row_seq")
    )


def flagged_sample(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` review rows in file order, numbered 1..k.

    Takes the typed ledger (numbered or not): only the few line blocks that
    hold the first ``k`` review rows are numbered, so listing twenty rows
    never shuffles the whole ledger. The window adding ``position`` sees k rows.
    """
    source = ledger.drop("row_seq") if "row_seq" in ledger.columns else ledger
    first = first_rows_numbered(source, "review_required = 'Yes'", k).select(
        "row_seq", "txn_id", "txn_date", "vendor_name", "amount_spent"
    )
    return first.select(
        F.row_number().over(Window.orderBy("row_seq")).cast("int").alias("position"),
        "row_seq",
        "txn_id",
        "txn_date",
        "vendor_name",
        "amount_spent",
    )


def compliance_gaps(ledger: DataFrame) -> DataFrame:
    """Expenses with no receipt or flagged as duplicates, in file order."""
    gap = (F.col("receipt_attached") == "No") | (F.col("duplicate_flag") == "Yes")
    return (
        listed(
            ledger,
            is_expense() & F.coalesce(gap, F.lit(False)),
            "txn_id",
            "txn_date",
            "vendor_name",
            "amount_spent",
            "receipt_attached",
            "duplicate_flag",
            "approval_status",
        )
        .orderBy("row_seq")
    )


SLICE_COLUMNS = ("txn_id", "txn_date", "day", "revenue", "amount_spent")


def month_slice(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Rows stored under one (year, month); ``txn_date`` is not consulted."""
    return listed(ledger, (F.col("year") == year) & (F.col("month") == month), *SLICE_COLUMNS)


def current_month_slice(ledger: DataFrame) -> DataFrame:
    """``month_slice`` of the ledger's current period."""
    return listed(ledger, is_current_period(ledger), *SLICE_COLUMNS)


def current_month_rows(ledger: DataFrame) -> DataFrame:
    """The current period's rows as budget pacing reads them."""
    return listed(ledger, is_current_period(ledger), "year", "month", "day", "amount_spent", "monthly_budget")


def duplicate_candidates(ledger: DataFrame) -> DataFrame:
    """Expense rows that share vendor, amount and date with another expense row,
    whatever their exported duplicate flag says: with the size of their group
    (``group_n``) and its first row. Names compare exactly."""
    keys = ["vendor_name", "amount_spent", "txn_date"]
    complete = F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys)) & (F.col("vendor_name") != NA)
    rows = listed(ledger, is_expense() & complete, "txn_id", "txn_date", "vendor_name", "amount_spent", "duplicate_flag")
    groups = rows.groupBy(*keys).agg(F.count("*").alias("group_n"), F.min("row_seq").alias("first_row_seq")).where("group_n > 1")
    return rows.join(groups, keys).select(
        "row_seq", "txn_id", "txn_date", "vendor_name", "amount_spent", "duplicate_flag", "group_n", "first_row_seq"
    )
