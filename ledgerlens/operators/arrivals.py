"""What each export file brought: revisions of the months, and control figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import null_if_missing, total
from ledgerlens.sources.ledger import type_ledger


def month_revisions(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """How each stored month's revenue and spend grew as files arrived: one row per
    month and file, numbered by arrival, with running totals.

    The ledger is summed per month and file first; the running totals see one row
    per file of a month.
    """
    brought = (
        ledger.where("year IS NOT NULL AND month IS NOT NULL")
        .groupBy("year", "month", "src_file")
        .agg(F.count(F.lit(1)).alias("rows_added"), total("revenue").alias("revenue_added"), total("amount_spent").alias("spent_added"))
    )
    order = Window.partitionBy("year", "month").orderBy("arrived_at", "src_file")
    so_far = lambda c: F.sum(c).over(order).cast("decimal(28,2)")
    return brought.join(files.select("src_file", "arrived_at"), "src_file").select(
        "year",
        "month",
        F.row_number().over(order).cast("bigint").alias("revision"),
        "src_file",
        "arrived_at",
        "rows_added",
        "revenue_added",
        "spent_added",
        so_far("revenue_added").alias("revenue_to_date"),
        so_far("spent_added").alias("spent_to_date"),
    )


def reconcile_exports(rows: DataFrame, files: DataFrame, trailers: DataFrame) -> DataFrame:
    """Every export by the control figures of the system that sent it: records and
    sums declared and received, and a ``status``. Records of rejected files count
    too. A file may be known from its records, its arrival or its trailer alone."""
    received = (
        type_ledger(rows)
        .groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n"), total("revenue").alias("revenue"), total("amount_spent").alias("spent"))
    )
    money = lambda c: null_if_missing(c, also_na=True).cast("decimal(28,2)")
    declared = trailers.select(
        "src_file",
        F.col("record_count").alias("declared_n"),
        money("revenue_total").alias("declared_revenue"),
        money("spent_total").alias("declared_spent"),
    )
    arrived = files.select("src_file", F.lit(True).alias("arrived")).distinct()
    known = received.join(arrived, "src_file", "full").join(declared, "src_file", "full")
    none = F.lit(0).cast("decimal(28,2)")
    figures = known.select(
        "src_file",
        "declared_n",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("received_n"),
        "declared_revenue",
        F.coalesce("revenue", none).alias("received_revenue"),
        "declared_spent",
        F.coalesce("spent", none).alias("received_spent"),
        (F.col("n").isNull() & F.col("arrived").isNull()).alias("missing"),
    )
    status = F.expr("""CASE
        WHEN declared_n IS NULL THEN 'no trailer'
        WHEN missing THEN 'not received'
        WHEN received_n < declared_n THEN 'records lost'
        WHEN received_n > declared_n THEN 'records added'
        WHEN declared_revenue != received_revenue OR declared_spent != received_spent THEN 'amounts differ'
        ELSE 'complete' END""")
    return figures.withColumn("status", status).drop("missing")
