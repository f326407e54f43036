"""What the ledger's own figures say about single expenses.

``unusual_expenses`` finds amounts far above what is usual in their category, by
medians, which a few extreme amounts don't move. ``flag_audit`` sets the exported
flags against such findings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import NA
from ledgerlens.functions.columns import total
from ledgerlens.operators.listings import listed
from ledgerlens.operators.scopes import is_expense
from ledgerlens.plans.storage import intermediate

# Turns a median absolute deviation into a standard deviation, if values are normal.
SPREAD = 1.4826
DUPLICATE_KEYS = ("vendor_name", "amount_spent", "txn_date")


def _with(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Join on ``keys``, a null being equal to a null."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def grouped_medians(values: DataFrame, group: str, value: str, n: str, slot: float = 1e-3) -> DataFrame:
    """``group`` and the exact median of ``value``, each value counting ``n``
    times; of an even number, the mean of the middle two. Null is a group too.

    No task gathers a group. Values are counted in slots of width ``slot``; the
    slots are few, and their running counts tell which one or two hold the middle.
    Only the different values of these slots are then put in order.
    """
    counted = values.groupBy(group, value).agg(F.sum(n).alias("_n")).withColumn("_slot", F.floor(F.col(value) / slot))
    whole = Window.partitionBy(group)
    slots = (
        counted.groupBy(group, "_slot")
        .agg(F.sum("_n").alias("_in"))
        .select(group, "_slot", "_in", F.sum("_in").over(whole.orderBy("_slot")).alias("_to"), F.sum("_in").over(whole).alias("_all"))
    )
    lower, upper = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = slots.where((F.col("_to") >= lower) & (F.col("_to") - F.col("_in") < upper))
    inside = _with(counted, middle, (group, "_slot"))
    to = F.col("_to") - F.col("_in") + F.sum("_n").over(Window.partitionBy(group, "_slot").orderBy(value))
    holds = lambda rank: ((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_n") < rank)).cast("int")
    return (
        inside.withColumn("_upto", to)
        .groupBy(group)
        .agg((F.sum(F.col(value) * (holds(lower) + holds(upper))) / 2).alias(value))
    )


def unusual_amounts(ledger: DataFrame, limit: float = 3.0) -> DataFrame:
    """Every different ``amount_spent`` of a ``spending_category`` whose logarithm
    lies more than ``limit`` robust deviations above the category's median, with
    that ``score`` and the category's ``usual_amount``. Categories of which over
    half have the same amount have no deviation and no rows.

    The ledger is read once, for a table of the different amounts."""
    category = ("spending_category",)
    amounts = intermediate(
        ledger.where(is_expense() & (F.col("amount_spent") > 0))
        .groupBy(*category, "amount_spent")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("x", F.ln(F.col("amount_spent").cast("double"))),
        "expense-amounts",
    )
    centre = grouped_medians(amounts, *category, "x", "n").withColumnRenamed("x", "centre")
    apart = intermediate(
        _with(amounts, centre, category).withColumn("apart", F.abs(F.col("x") - F.col("centre"))), "expense-deviations"
    )
    usual = grouped_medians(apart, *category, "apart", "n").where("apart > 0").withColumnRenamed("apart", "usual")
    scored = _with(apart, usual, category).withColumn("score", (F.col("x") - F.col("centre")) / (SPREAD * F.col("usual")))
    return scored.where(F.col("score") > limit).select(*category, "amount_spent", F.exp("centre").alias("usual_amount"), "score")


def unusual_expenses(ledger: DataFrame, limit: float = 3.0) -> DataFrame:
    """Expense rows with an unusually large amount for their category (see
    ``unusual_amounts``), whatever their exported anomaly flag says."""
    found = _with(ledger, unusual_amounts(ledger, limit), ("spending_category", "amount_spent"), "left")
    return listed(
        found,
        is_expense() & F.col("score").isNotNull(),
        "txn_id",
        "txn_date",
        "vendor_name",
        "spending_category",
        "amount_spent",
        "usual_amount",
        "score",
        "anomaly_flag",
        whole=ledger,
    )


def _counted(ledger: DataFrame, *columns: str | Column) -> DataFrame:
    return ledger.where(is_expense()).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), total("amount_spent").alias("spent"))


def flag_audit(ledger: DataFrame, limit: float = 3.0) -> DataFrame:
    """Exported flags against the ledger's own figures: expense rows and their
    spend for each ``flag``, its ``exported`` text, and what was ``found``.

    * ``duplicate_flag``: another expense has the same vendor, amount and date;
    * ``anomaly_flag``: the amount is unusual for its category;
    * ``budget_alert``: the month's remaining budget is below zero (null: unknown);
    * ``on_time``: the payment status says so (null: not paid yet).

    Rows are counted per combination of the deciding values first, so that copies
    and frequent values meet as counts.
    """
    finding = lambda flag, found: F.struct(F.lit(flag).alias("flag"), F.col(flag).alias("exported"), found.alias("found"))
    complete = " AND ".join(f"{k} IS NOT NULL" for k in DUPLICATE_KEYS) + f" AND vendor_name != '{NA}'"
    repeated = F.sum("n").over(Window.partitionBy(*DUPLICATE_KEYS)) > 1
    copies = _counted(ledger, *DUPLICATE_KEYS, "duplicate_flag").withColumn("found", F.expr(complete) & repeated)

    by_amount = _counted(ledger, "spending_category", "amount_spent", "anomaly_flag")
    unusual = _with(by_amount, unusual_amounts(ledger, limit), ("spending_category", "amount_spent"), "left")

    over = (F.col("budget_remaining") < 0).alias("over")
    paid = F.expr("CASE payment_status WHEN 'Paid On Time' THEN true WHEN 'Paid Late' THEN false END").alias("paid")
    states = _counted(ledger, "budget_alert", over, "on_time", paid)

    rows = (
        copies.select(finding("duplicate_flag", F.col("found")).alias("f"), "n", "spent")
        .unionByName(unusual.select(finding("anomaly_flag", F.col("score").isNotNull()).alias("f"), "n", "spent"))
        .unionByName(
            states.select(F.explode(F.array(finding("budget_alert", F.col("over")), finding("on_time", F.col("paid")))).alias("f"), "n", "spent")
        )
        .select("f.*", "n", "spent")
    )
    return rows.groupBy("flag", "exported", "found").agg(
        F.sum("n").alias("n"), F.sum("spent").cast("decimal(28,2)").alias("amount_spent")
    )
