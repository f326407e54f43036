"""The sub-populations the rates are computed over.

A row is out of a scope only when the deciding column is exactly
``Not Applicable``; a null is never NA, so it stays in scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scope predicates as Spark SQL: ``a <=> b`` is null-safe equality, so a null
# is never Not Applicable and stays in scope. They are also used inside larger
# SQL expressions (see the alert rules).
EXPENSE_SQL = "NOT (categorization_status <=> 'Not Applicable')"
PAYMENT_SQL = "NOT (payment_status <=> 'Not Applicable')"
VENDOR_SQL = "NOT (vendor_name <=> 'Not Applicable')"
OWNERSHIP_SQL = "NOT (ownership <=> 'Not Applicable')"
# Vendor rows whose ownership is a class other than NA or Not Disclosed; null
# and unknown labels count as diverse.
DIVERSE_SQL = (
    f"({VENDOR_SQL} AND NOT (ownership <=> 'Not Applicable') "
    "AND NOT (ownership <=> 'Not Disclosed'))"
)
# Expense rows for which a receipt is expected.
RECEIPT_SQL = f"({EXPENSE_SQL} AND NOT (receipt_attached <=> 'Not Applicable'))"


def is_expense() -> Column:
    return F.expr(EXPENSE_SQL)


def is_payment() -> Column:
    return F.expr(PAYMENT_SQL)


def is_vendor() -> Column:
    return F.expr(VENDOR_SQL)


def is_ownership() -> Column:
    return F.expr(OWNERSHIP_SQL)


def is_diverse() -> Column:
    return F.expr(DIVERSE_SQL)


def is_receipt() -> Column:
    return F.expr(RECEIPT_SQL)


def is_named_vendor() -> Column:
    """Vendor rows that also carry a name (grouping drops null keys)."""
    return F.expr(f"vendor_name IS NOT NULL AND {VENDOR_SQL}")


def expense_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_expense())


def payment_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_payment())


def vendor_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_vendor())


def ownership_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_ownership())


def diverse_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_diverse())


def receipt_scope(ledger: DataFrame) -> DataFrame:
    return ledger.where(is_receipt())


def scope_membership(ledger: DataFrame) -> DataFrame:
    """Each numbered ledger row with six never-null scope booleans."""
    return ledger.select(
        "row_seq",
        is_expense().alias("is_expense"),
        is_payment().alias("is_payment"),
        is_vendor().alias("is_vendor"),
        is_ownership().alias("is_ownership"),
        is_diverse().alias("is_diverse"),
        is_receipt().alias("is_receipt"),
    )
