"""The ledger's notion of time: its as-of date, current period and months.

"Today" is the latest transaction date in the ledger, never the wall clock.
Scalar results are uncorrelated scalar subqueries, so no ledger row is joined
or broadcast for them. A subquery runs once per place it appears in a plan, so
callers attach it once as a column and read that column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import file_order, month_name


def as_of_value(ledger: DataFrame) -> Column:
    """The largest ``txn_date`` over every row, revenue rows included."""
    return ledger.select(F.max("txn_date")).scalar()


def with_as_of(ledger: DataFrame) -> DataFrame:
    """The ledger with an ``as_of`` column: its latest transaction date,
    attached once as a scalar subquery rather than joined."""
    return ledger.withColumn("as_of", as_of_value(ledger))


def as_of_date(ledger: DataFrame) -> DataFrame:
    """One row: ``as_of``, null for an empty ledger."""
    return ledger.agg(F.max("txn_date").alias("as_of"))


def _latest_first() -> Column:
    # Orders rows latest date first, then file order: min_by over this key
    # picks the first row (file order) carrying the latest date.
    return F.when(
        F.col("txn_date").isNotNull(),
        F.struct((-F.unix_date("txn_date")).alias("d"), F.col("src_file"), F.col("line_no")),
    )


def anchors(ledger: DataFrame) -> DataFrame:
    """One row: ``as_of`` and the current period (``year``, ``month``), the
    stored period of the first row (file order) dated as-of; one pass."""
    agg = ledger.agg(
        F.max("txn_date").alias("as_of"),
        F.min_by(F.struct("year", "month"), _latest_first()).alias("period"),
    )
    return agg.select("as_of", F.col("period.year").alias("year"), F.col("period.month").alias("month"))


def anchors_value(ledger: DataFrame) -> Column:
    """``anchors`` as a scalar ``struct(as_of, year, month)``. Attach it to a
    frame once (``withColumn``) and read its fields from that column, so the
    subquery runs once."""
    return anchors(ledger).select(F.struct("as_of", "year", "month")).scalar()


def current_period(ledger: DataFrame) -> DataFrame:
    """One row (``year``, ``month``); none for an empty ledger."""
    return anchors(ledger).where(F.col("month").isNotNull()).select("year", "month")


def in_current_period(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of ``df`` stored in the ledger's current period (a semi join on a
    one-row table, which adaptive execution broadcasts)."""
    return df.join(current_period(ledger), ["year", "month"], "left_semi")


def is_current_period(ledger: DataFrame) -> Column:
    """Whether a row is stored in the ledger's current period; never null."""
    period = current_period(ledger).select(F.struct("year", "month")).scalar()
    return F.coalesce(F.struct("year", "month") == period, F.lit(False))


def latest_day(ledger: DataFrame) -> DataFrame:
    """Stored month name, day and year of the last row in file order."""
    last = ledger.agg(F.max_by(F.struct("month", "day", "year"), file_order()).alias("r"))
    return last.where(F.col("r").isNotNull()).select(
        month_name("r.month").alias("month_name"),
        F.col("r.day").alias("day"),
        F.col("r.year").alias("year"),
    )


def available_months(ledger: DataFrame) -> DataFrame:
    """Distinct stored (year, month) pairs, ascending, with month names."""
    return (
        ledger.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .select("year", "month")
        .distinct()
        .select("year", "month", month_name("month").alias("month_name"))
        .orderBy("year", "month")
    )


def last_active_day(ledger: DataFrame) -> DataFrame:
    """Largest stored day number per stored (year, month)."""
    return (
        ledger.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.max("day").alias("max_day"))
    )
