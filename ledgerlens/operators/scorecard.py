"""The four-metric compliance scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_FLOORS
from ledgerlens.functions.columns import format_pct, grade
from ledgerlens.operators.backoffice import receipt_pct_expr
from ledgerlens.operators.vendors import diverse_pct_expr, local_pct_expr, on_time_pct_expr


def compliance_rates(ledger: DataFrame) -> DataFrame:
    """One row: the four graded rates, from one pass over the ledger."""
    return ledger.agg(
        on_time_pct_expr().alias("on_time_pct"),
        receipt_pct_expr().alias("receipt_pct"),
        local_pct_expr().alias("local_pct"),
        diverse_pct_expr().alias("diverse_pct"),
    )


def default_floors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(DEFAULT_FLOORS),
        "metric_order int, metric string, pass_at double, review_at double",
    )


def compliance_scorecard(ledger: DataFrame, floors: DataFrame) -> DataFrame:
    """Grade each floors row's metric: 1 on-time, 2 receipts, 3 local vendors,
    4 diverse spend. The rates are one scalar subquery, so the floors table
    is never joined to ledger rows."""
    rates: Column = compliance_rates(ledger).select(F.struct("*")).scalar()
    order = F.col("metric_order")
    value = (
        F.when(order == 1, F.col("_rates.on_time_pct"))
        .when(order == 2, F.col("_rates.receipt_pct"))
        .when(order == 3, F.col("_rates.local_pct"))
        .when(order == 4, F.col("_rates.diverse_pct"))
    )
    # The rates enter the plan once, as a column, so their pass runs once.
    graded = floors.withColumn("_rates", rates).select(
        order.cast("int").alias("metric_order"),
        "metric",
        value.cast("double").alias("value"),
        F.col("pass_at").cast("double").alias("pass_at"),
        F.col("review_at").cast("double").alias("review_at"),
    )
    return graded.select(
        "metric_order",
        "metric",
        "value",
        F.when(F.col("value").isNull(), F.lit(None).cast("string"))
        .otherwise(format_pct("value", 1))
        .alias("display"),
        "pass_at",
        "review_at",
        grade(F.col("value"), F.col("pass_at"), F.col("review_at")).alias("status"),
    ).orderBy("metric_order")
