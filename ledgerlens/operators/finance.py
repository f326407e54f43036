"""Revenue, spend and budget over time.

Daily and monthly roll-ups are ordinary grouped aggregates (partial
aggregation before the shuffle). Day-over-day changes look up day - 1 of the
same month with a range window over the *aggregated* daily table, whose
partitions hold at most 31 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    days_in_month,
    file_order,
    format_delta,
    format_money,
    month_name,
    total,
)
from ledgerlens.operators.calendar import anchors_value, in_current_period

PERIOD = ("year", "month")


def _periods(ledger: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return ledger.where(cond)


def daily_summary(ledger: DataFrame) -> DataFrame:
    """Per stored day: revenue and spend sums and the closing balance.

    The closing balance is the non-null ``budget_remaining`` of the day's last
    row in file order; balances are never summed. Two aggregation levels keep
    the large one hash-based: per (day, export file) the balance at the
    largest line number (a numeric ordering), then per day the balance of the
    last file (by name) that has one, over one small row per day and file.
    """
    bal = F.col("budget_remaining")
    per_file = (
        _periods(ledger, ("year", "month", "day"))
        .groupBy("year", "month", "day", "src_file")
        .agg(
            total("revenue").alias("revenue"),
            total("amount_spent").alias("amount_spent"),
            F.max_by(bal, F.when(bal.isNotNull(), F.col("line_no"))).alias("_bal"),
        )
    )
    file_bal = F.col("_bal")
    return per_file.groupBy("year", "month", "day").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("amount_spent").cast("decimal(28,2)").alias("amount_spent"),
        F.max_by(file_bal, F.when(file_bal.isNotNull(), F.col("src_file"))).alias(
            "budget_remaining"
        ),
    )


def _with_deltas(daily: DataFrame) -> DataFrame:
    prev = Window.partitionBy("year", "month").orderBy("day").rangeBetween(-1, -1)
    return daily.select(
        "*",
        (F.col("revenue") - F.max("revenue").over(prev)).cast("decimal(28,2)").alias("revenue_delta"),
        (F.col("amount_spent") - F.max("amount_spent").over(prev))
        .cast("decimal(28,2)")
        .alias("spent_delta"),
        (F.col("budget_remaining") - F.max("budget_remaining").over(prev))
        .cast("decimal(18,2)")
        .alias("budget_delta"),
    )


def day_over_day(ledger: DataFrame) -> DataFrame:
    """Daily summary with changes against day - 1 of the same stored month
    (null when that day has no rows; day 1 never looks at the prior month)."""
    return _with_deltas(daily_summary(ledger))


def month_overview(ledger: DataFrame, year: int | Column, month: int | Column) -> DataFrame:
    """Day-over-day rows of one stored (year, month); other months are left out
    before aggregating."""
    return day_over_day(ledger.where((F.col("year") == year) & (F.col("month") == month)))


def current_month_overview(ledger: DataFrame) -> DataFrame:
    """``month_overview`` of the ledger's current period."""
    return day_over_day(in_current_period(ledger, ledger))


def day_snapshot(
    ledger: DataFrame, year: int | Column, month: int | Column, day: int | Column = 1
) -> DataFrame:
    """One day's figures and changes, plus display texts; no row if absent."""
    return _snapshot_texts(month_overview(ledger, year, month).where(F.col("day") == day))


def _snapshot_texts(row: DataFrame) -> DataFrame:
    return row.select(
        "*",
        format_money("revenue").alias("revenue_text"),
        format_money("amount_spent").alias("spent_text"),
        format_money("budget_remaining").alias("balance_text"),
        format_delta("revenue_delta").alias("revenue_delta_text"),
        format_delta("spent_delta").alias("spent_delta_text"),
        format_delta("budget_delta").alias("budget_delta_text"),
    )


def current_day_snapshot(ledger: DataFrame, day: int = 1) -> DataFrame:
    """``day_snapshot`` for a day of the ledger's current period."""
    return _snapshot_texts(current_month_overview(ledger).where(F.col("day") == day))


def daily_series(ledger: DataFrame) -> DataFrame:
    """Daily revenue and spend in long form, for charting."""
    daily = daily_summary(ledger).select("year", "month", "day", "revenue", "amount_spent")
    return daily.unpivot(
        ["year", "month", "day"], ["revenue", "amount_spent"], "series", "amount"
    )


def monthly_totals(ledger: DataFrame, column: str, pool_years: bool = False) -> DataFrame:
    """Sum of ``column`` per stored (year, month), or per month number with
    every year pooled."""
    keys = ("month",) if pool_years else PERIOD
    return (
        _periods(ledger, keys)
        .groupBy(*keys)
        .agg(total(column).alias(column))
        .select(*keys, month_name("month").alias("month_name"), column)
    )


def monthly_spend(ledger: DataFrame, pool_years: bool = False) -> DataFrame:
    return monthly_totals(ledger, "amount_spent", pool_years)


def monthly_revenue(ledger: DataFrame, pool_years: bool = False) -> DataFrame:
    return monthly_totals(ledger, "revenue", pool_years)


def budget_pace(ledger: DataFrame, pool_years: bool = False) -> DataFrame:
    """Project the current month's spend to month end at its pace so far.

    Over the current period's rows (or, pooled, every row with that month
    number): days elapsed is the largest stored day, the budget is the first
    row's (file order, null stays null), and projected = spent / days elapsed
    * days in month, 0 when no day has passed. One row; none for an empty
    ledger. Conditional aggregates over one pass; the as-of anchors enter the
    plan once, as a column.
    """
    anchored = ledger.withColumn("_anchor", anchors_value(ledger))
    y, m = F.col("_anchor.year"), F.col("_anchor.month")
    current = F.col("month") == m
    if not pool_years:
        current = current & (F.col("year") == y)
    flagged = anchored.select(
        "day",
        "monthly_budget",
        "amount_spent",
        "src_file",
        "line_no",
        "_anchor",
        F.coalesce(current, F.lit(False)).alias("_current"),
    )
    agg = flagged.agg(
        F.max(F.when(F.col("_current"), F.col("day"))).alias("days_elapsed"),
        F.min_by("monthly_budget", F.when(F.col("_current"), file_order())).alias("budget"),
        total(F.when(F.col("_current"), F.col("amount_spent"))).alias("spent"),
        F.max("_anchor").alias("_anchor"),
    )
    elapsed = F.col("days_elapsed")
    dim = days_in_month(y, m)
    projected = F.when(
        elapsed.isNotNull() & (elapsed != 0),
        F.col("spent").cast("double") / elapsed * dim,
    ).otherwise(F.lit(0.0))
    return agg.where(m.isNotNull()).select(
        y.cast("int").alias("year"),
        m.cast("int").alias("month"),
        elapsed.cast("int").alias("days_elapsed"),
        dim.cast("int").alias("days_in_month"),
        F.col("budget").cast("decimal(18,2)").alias("budget"),
        F.col("spent").cast("decimal(28,2)").alias("spent"),
        projected.cast("double").alias("projected"),
    )


def budget_variance_by_month(ledger: DataFrame) -> DataFrame:
    """Budget against actual spend per stored (year, month).

    ``budget`` is the month's first non-null figure in file order (exports
    sometimes leave the first row's budget blank), ``spent`` sums spend,
    ``variance`` is
    budget - spent (positive: under budget), ``variance_pct`` its share of
    the budget, and ``closing_balance`` the month's last non-null supplied
    balance in file order. Per (month, file) first, hash-based, then per
    month over that small table.
    """
    bal = F.col("budget_remaining")
    per_file = (
        _periods(ledger, PERIOD)
        .groupBy("year", "month", "src_file")
        .agg(
            total("amount_spent").alias("spent"),
            F.min_by(
                "monthly_budget", F.when(F.col("monthly_budget").isNotNull(), F.col("line_no"))
            ).alias("_first_budget"),
            F.max_by(bal, F.when(bal.isNotNull(), F.col("line_no"))).alias("_last_bal"),
        )
    )
    last = F.col("_last_bal")
    monthly = per_file.groupBy("year", "month").agg(
        F.min_by(
            "_first_budget", F.when(F.col("_first_budget").isNotNull(), F.col("src_file"))
        ).alias("budget"),
        F.sum("spent").cast("decimal(28,2)").alias("spent"),
        F.max_by(last, F.when(last.isNotNull(), F.col("src_file"))).alias("closing_balance"),
    )
    variance = (F.col("budget") - F.col("spent")).cast("decimal(28,2)")
    return monthly.select(
        "year",
        "month",
        month_name("month").alias("month_name"),
        F.col("budget").cast("decimal(18,2)").alias("budget"),
        "spent",
        variance.alias("variance"),
        (
            F.try_divide(variance.cast("double"), F.nullif(F.col("budget").cast("double"), F.lit(0.0)))
            * 100.0
        ).alias("variance_pct"),
        F.col("closing_balance").cast("decimal(18,2)").alias("closing_balance"),
    )
