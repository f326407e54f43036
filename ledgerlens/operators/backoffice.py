"""Back-office automation and integrity figures over expense rows.

The flags (duplicate, anomaly, review, budget alert) are inputs exported by
the bookkeeping system; these jobs measure them, they do not re-detect them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ne, pct, total
from ledgerlens.operators.scopes import is_expense, is_receipt
from ledgerlens.operators.vendors import with_share


def review_count(ledger: DataFrame) -> DataFrame:
    return ledger.agg(review_n_expr().alias("n"))


def review_n_expr():
    return F.count_if(F.coalesce(F.col("review_required") == "Yes", F.lit(False)))


def duplicate_count(ledger: DataFrame) -> DataFrame:
    return ledger.agg(duplicate_n_expr().alias("n"))


def duplicate_n_expr():
    return F.count_if(F.coalesce(F.col("duplicate_flag") == "Yes", F.lit(False)))


def auto_approval_rate(ledger: DataFrame) -> DataFrame:
    return ledger.agg(auto_approved_pct_expr().alias("auto_approved_pct"))


def auto_approved_pct_expr():
    return pct(F.col("approval_status") == "Auto-Approved", is_expense())


def straight_through_rate(ledger: DataFrame) -> DataFrame:
    return ledger.agg(straight_through_pct_expr().alias("straight_through_pct"))


def straight_through_pct_expr():
    clean = (
        (F.col("anomaly_flag") == "No")
        & (F.col("budget_alert") == "No")
        & (F.col("duplicate_flag") == "No")
        & ne("approval_status", "Pending Review")
    )
    return pct(clean, is_expense())


def receipt_compliance_rate(ledger: DataFrame) -> DataFrame:
    return ledger.agg(receipt_pct_expr().alias("receipt_pct"))


def receipt_pct_expr():
    return pct(F.col("receipt_attached") == "Yes", is_receipt())


def _frequencies(ledger: DataFrame, column: str) -> DataFrame:
    return (
        ledger.where(is_expense() & F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def approval_breakdown(ledger: DataFrame) -> DataFrame:
    """Expense count and share per approval status, most frequent first."""
    counts = _frequencies(ledger, "approval_status")
    return with_share(counts, "n").orderBy(F.desc("n"), F.asc("approval_status"))


def workflow_paths(ledger: DataFrame) -> DataFrame:
    """Expense count per automation path, most frequent first."""
    return _frequencies(ledger, "automation_status").orderBy(F.desc("n"), F.asc("automation_status"))


# What keeps an expense from being processed without a person. A flag that isn't
# plainly No is an obstacle, a missing one too.
OBSTACLES = {
    "anomaly": "NOT (anomaly_flag <=> 'No')",
    "budget": "NOT (budget_alert <=> 'No')",
    "duplicate": "NOT (duplicate_flag <=> 'No')",
    "approval": "approval_status <=> 'Pending Review'",
}


def automation_breaks(ledger: DataFrame) -> DataFrame:
    """Expenses per category and obstacle, those with no other obstacle
    (``sole_n``), and how many percent points the category's straight-through
    rate would gain without it (``gain_pct``).

    Expenses are counted per category and set of obstacles first; only these few
    counts are spread over the single obstacles.
    """
    held = F.expr("filter(array(" + ", ".join(f"IF({sql}, '{name}', NULL)" for name, sql in OBSTACLES.items()) + "), o -> o IS NOT NULL)")
    sets = (
        ledger.where(is_expense())
        .groupBy("spending_category", held.alias("held"))
        .agg(F.count(F.lit(1)).alias("n"), total("amount_spent").alias("spent"))
    )
    whole = F.sum("n").over(Window.partitionBy("spending_category"))
    return (
        sets.withColumn("expenses", whole)
        .withColumn("obstacle", F.explode("held"))
        .groupBy("spending_category", "obstacle")
        .agg(
            F.sum("n").alias("n"),
            F.sum("spent").cast("decimal(28,2)").alias("amount_spent"),
            F.sum(F.when(F.size("held") == 1, F.col("n")).otherwise(0)).alias("sole_n"),
            F.max("expenses").alias("expenses"),
        )
        .select("*", (F.col("sole_n") / F.col("expenses") * 100.0).alias("gain_pct"))
        .drop("expenses")
    )
