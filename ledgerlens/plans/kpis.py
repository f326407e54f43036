"""Every headline figure of the dashboard, from one pass over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.backoffice import (
    auto_approved_pct_expr,
    duplicate_n_expr,
    receipt_pct_expr,
    review_n_expr,
    straight_through_pct_expr,
)
from ledgerlens.operators.vendors import (
    avg_days_late_expr,
    diverse_pct_expr,
    local_pct_expr,
    on_time_pct_expr,
    unique_vendors_expr,
)


def dashboard_kpis(ledger: DataFrame) -> DataFrame:
    """One row. The single distinct count is planned by Catalyst as a second
    aggregation level over (vendor, partial sums), still one ledger scan."""
    return ledger.agg(
        F.max("txn_date").alias("as_of"),
        diverse_pct_expr().alias("diverse_pct"),
        local_pct_expr().alias("local_pct"),
        on_time_pct_expr().alias("on_time_pct"),
        avg_days_late_expr().alias("avg_days_late"),
        review_n_expr().cast("bigint").alias("review_n"),
        unique_vendors_expr().cast("bigint").alias("vendors_n"),
        auto_approved_pct_expr().alias("auto_approved_pct"),
        straight_through_pct_expr().alias("straight_through_pct"),
        receipt_pct_expr().alias("receipt_pct"),
        duplicate_n_expr().cast("bigint").alias("duplicate_n"),
    )
