"""Vendor fairness: payment reliability, concentration, diversity, locality.

Per-vendor statistics are grouped aggregates; partial aggregation combines a
dominant vendor's rows inside each map task, so a vendor holding a large share
of the ledger costs one small partial row per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import pct, total
from ledgerlens.operators.scopes import (
    is_diverse,
    is_named_vendor,
    is_payment,
    is_vendor,
)

LATE_RATE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def vendor_late_stats(ledger: DataFrame) -> DataFrame:
    """Per named vendor over payment rows: share with on-time ``No`` (0-1, all
    payment rows in the divisor) and ``n``, the non-null on-time answers."""
    return (
        ledger.where(is_payment() & F.col("vendor_name").isNotNull())
        .groupBy("vendor_name")
        .agg(
            (
                F.count_if(F.coalesce(F.col("on_time") == "No", F.lit(False))).cast("double")
                / F.count(F.lit(1)).cast("double")
            ).alias("late_rate"),
            F.count("on_time").alias("n"),
        )
    )


def chronic_late_vendors(ledger: DataFrame, min_n: int = 3, min_rate: float = 0.5) -> DataFrame:
    """Vendors late on at least ``min_rate`` of at least ``min_n`` answers."""
    return (
        vendor_late_stats(ledger)
        .where((F.col("n") >= min_n) & (F.col("late_rate") >= min_rate))
        .orderBy(F.desc("late_rate"), F.asc("vendor_name"))
    )


def vendor_totals(ledger: DataFrame) -> DataFrame:
    """Spend per named vendor (null and NA names excluded)."""
    return (
        ledger.where(is_named_vendor())
        .groupBy("vendor_name")
        .agg(total("amount_spent").alias("amount_spent"))
    )


def vendor_concentration(ledger: DataFrame) -> DataFrame:
    """The vendor with the most spend (ties: smallest name) and its share of
    all named-vendor spend; no row without named vendors."""
    per = vendor_totals(ledger)
    top = per.agg(
        F.min_by(
            F.struct("vendor_name", "amount_spent"),
            F.struct((-F.col("amount_spent")).alias("k"), F.col("vendor_name")),
        ).alias("top"),
        F.sum("amount_spent").alias("all_spend"),
    )
    return top.where(F.col("top").isNotNull()).select(
        F.col("top.vendor_name").alias("vendor_name"),
        F.col("top.amount_spent").cast("decimal(28,2)").alias("amount_spent"),
        (
            F.try_divide(
                F.col("top.amount_spent").cast("double"), F.col("all_spend").cast("double")
            )
            * 100.0
        ).alias("share_pct"),
    )


def diverse_spend_share(ledger: DataFrame) -> DataFrame:
    """Percent of vendor-row dollars going to diverse-owned vendors."""
    return ledger.agg(diverse_pct_expr().alias("diverse_pct"))


def diverse_pct_expr():
    amt = F.coalesce(F.col("amount_spent"), F.lit(0))
    diverse = F.sum(F.when(is_diverse(), amt).otherwise(0))
    allv = F.sum(F.when(is_vendor(), amt).otherwise(0))
    return F.try_divide(diverse.cast("double"), F.nullif(allv.cast("double"), F.lit(0.0))) * 100.0


def local_vendor_rate(ledger: DataFrame) -> DataFrame:
    """Percent of vendor rows, by count, whose vendor is local."""
    return ledger.agg(local_pct_expr().alias("local_pct"))


def local_pct_expr():
    return pct(F.col("local_vendor") == "Yes", is_vendor())


def on_time_rate(ledger: DataFrame) -> DataFrame:
    """Percent of payment rows paid on time; pending rows stay in the divisor."""
    return ledger.agg(on_time_pct_expr().alias("on_time_pct"))


def on_time_pct_expr():
    return pct(F.col("on_time") == "Yes", is_payment())


def avg_days_when_late(ledger: DataFrame) -> DataFrame:
    """Mean days to pay over late payments (nothing subtracted for due dates)."""
    return ledger.agg(avg_days_late_expr().alias("avg_days"))


def avg_days_late_expr():
    return F.avg(F.when(is_payment() & (F.col("on_time") == "No"), F.col("days_to_pay")))


def with_share(breakdown: DataFrame, value: str) -> DataFrame:
    """Add ``share_pct``: each group's ``value`` as a percent of the total over
    all groups, null when that total is 0. Meant for aggregated breakdowns
    (a handful of rows); the window never runs over ledger rows."""
    everything = Window.partitionBy()
    total_value = F.sum(value).over(everything).cast("double")
    return breakdown.withColumn(
        "share_pct",
        F.try_divide(F.col(value).cast("double"), F.nullif(total_value, F.lit(0.0))) * 100.0,
    )


def payment_status_breakdown(ledger: DataFrame) -> DataFrame:
    """Row count and share per payment status, most frequent first."""
    counts = (
        ledger.where(is_payment() & F.col("payment_status").isNotNull())
        .groupBy("payment_status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return with_share(counts, "n").orderBy(F.desc("n"), F.asc("payment_status"))


def spend_by_ownership(ledger: DataFrame) -> DataFrame:
    """Spend and share per ownership class (NA and null excluded)."""
    sums = (
        ledger.where(F.col("ownership").isNotNull() & (F.col("ownership") != "Not Applicable"))
        .groupBy("ownership")
        .agg(total("amount_spent").alias("amount_spent"))
    )
    return with_share(sums, "amount_spent")


def vendor_spend(ledger: DataFrame) -> DataFrame:
    """Spend and transaction count per (vendor, locality), largest first."""
    return (
        ledger.where(is_named_vendor() & F.col("local_vendor").isNotNull())
        .groupBy("vendor_name", "local_vendor")
        .agg(total("amount_spent").alias("amount_spent"), F.count("txn_id").alias("transactions"))
        .orderBy(F.desc("amount_spent"), F.asc("vendor_name"), F.asc("local_vendor"))
    )


def top_vendors(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest vendor-and-locality rows, ranked 1..k (top-k, then a
    window over just those k rows)."""
    top = vendor_spend(ledger).limit(k)
    order = Window.orderBy(F.desc("amount_spent"), F.asc("vendor_name"), F.asc("local_vendor"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "vendor_name",
        "local_vendor",
        "amount_spent",
        "transactions",
    )


def unique_vendors(ledger: DataFrame) -> DataFrame:
    """Exact count of distinct vendor names (null and NA excluded)."""
    return ledger.agg(unique_vendors_expr().alias("n"))


def unique_vendors_expr():
    return F.count_distinct(F.when(is_vendor(), F.col("vendor_name")))


def approx_unique_vendors(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of ``unique_vendors``; ``rsd`` is the relative
    standard deviation (0.01 keeps a 5 % error bound at five sigma)."""
    est = F.approx_count_distinct(F.when(is_vendor(), F.col("vendor_name")), rsd=rsd)
    return ledger.agg(est.cast("double").alias("n_estimate"))


def late_rate_quantiles(
    ledger: DataFrame, qs: tuple[float, ...] = LATE_RATE_QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Quantiles of per-vendor late rates (a value some vendor takes), with
    the vendor count; no rows without vendors."""
    stats = vendor_late_stats(ledger)
    agg = stats.agg(
        F.percentile_approx("late_rate", list(qs), accuracy).alias("vals"),
        F.count(F.lit(1)).alias("vendors_n"),
    )
    return agg.where(F.col("vendors_n") > 0).select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("vals").alias("late_rate"))
        ),
        "vendors_n",
    )


def ownership_payment_fairness(ledger: DataFrame) -> DataFrame:
    """Payment reliability per ownership class: are diverse-owned vendors paid
    as promptly as others? Over payment rows with a non-null ownership text
    (exact), per class: payments ``n``, ``on_time_pct`` (on-time ``Yes``, all
    payment rows in the divisor, as the headline rate), ``late_pct`` (on-time
    ``No``), ``avg_days_to_pay`` over non-null answers and ``amount_spent``.
    Largest class first."""
    rows = ledger.where(is_payment() & F.col("ownership").isNotNull())
    return (
        rows.groupBy("ownership")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pct(F.col("on_time") == "Yes").alias("on_time_pct"),
            pct(F.col("on_time") == "No").alias("late_pct"),
            F.avg("days_to_pay").alias("avg_days_to_pay"),
            total("amount_spent").alias("amount_spent"),
        )
        .orderBy(F.desc("n"), F.asc("ownership"))
    )


def vendor_payment_timeline(ledger: DataFrame) -> DataFrame:
    """Per vendor and stored month, how its payments went: payments ``n``,
    on-time answers ``on_time_n`` (``Yes``), late ones ``late_n`` (``No``),
    ``pending_n`` still pending, and ``late_pct`` (late over all payments).
    Shows whether a vendor's payment reliability is improving."""
    rows = ledger.where(
        is_payment()
        & F.col("vendor_name").isNotNull()
        & F.col("year").isNotNull()
        & F.col("month").isNotNull()
    )
    return rows.groupBy("vendor_name", "year", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("on_time") == "Yes", F.lit(False))).alias("on_time_n"),
        F.count_if(F.coalesce(F.col("on_time") == "No", F.lit(False))).alias("late_n"),
        F.count_if(F.coalesce(F.col("payment_status") == "Pending", F.lit(False))).alias("pending_n"),
        pct(F.col("on_time") == "No").alias("late_pct"),
    )
