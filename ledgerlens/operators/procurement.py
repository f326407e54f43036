"""Vendors as a buyer sees them: who they are, what they are owed, and how much
of each year's spend goes to which kind of vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import NA
from ledgerlens.functions.columns import total
from ledgerlens.operators.calendar import with_as_of
from ledgerlens.operators.scopes import RECEIPT_SQL, is_vendor

# Open invoices by days since they were due.
AGES = {
    "not_due": "age <= 0",
    "due_1_30": "age BETWEEN 1 AND 30",
    "due_31_60": "age BETWEEN 31 AND 60",
    "due_61_90": "age BETWEEN 61 AND 90",
    "due_over_90": "age > 90",
    "no_due_date": "age IS NULL",
}


def payables_aging(ledger: DataFrame) -> DataFrame:
    """What each vendor is owed on ``Pending`` invoices, by how long it has been
    due on the as-of date. Invoices without a vendor name form one row."""
    invoices = (
        with_as_of(ledger.select("txn_date", "payment_status", "vendor_name", "due_date", "amount_spent"))
        .where("payment_status = 'Pending'")
        .withColumn("age", F.datediff("as_of", "due_date"))
    )
    return invoices.groupBy("vendor_name").agg(
        *[total(F.when(F.expr(held), F.col("amount_spent"))).alias(name) for name, held in AGES.items()],
        total("amount_spent").alias("owed"),
        F.count(F.lit(1)).alias("invoices_n"),
        F.min("due_date").alias("oldest_due"),
    )


def _spelling_key(name: str):
    # (?U): any Unicode white space, no-break spaces included.
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def vendor_master(ledger: DataFrame) -> DataFrame:
    """One record per vendor, spellings merged that differ in case or spacing.

    Name, ownership and locality are the vendor's most frequent texts (of equally
    frequent ones the smallest); ``spellings_n``, ``ownerships_n`` and
    ``localities_n`` count the different ones. Rows are counted per combination
    first, so a vendor with very many rows arrives as a few counts.
    """
    texts = ["vendor_name", "ownership", "local_vendor"]
    combinations = (
        ledger.where("vendor_name IS NOT NULL")
        .groupBy(*texts)
        .agg(F.count(F.lit(1)).alias("n"), total("amount_spent").alias("spent"))
        .withColumn("vendor_key", _spelling_key("vendor_name"))
        .where((F.col("vendor_key") != "") & (F.col("vendor_key") != NA.lower()))
    )
    counted = (
        combinations.unpivot(["vendor_key", "n", "spent"], texts, "kind", "text")
        .groupBy("vendor_key", "kind", "text")
        .agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"))
    )
    stated = F.col("text").isNotNull() & (F.col("text") != NA)
    one = lambda kind: (F.col("kind") == kind) & stated
    usual = lambda kind: F.min(F.when(one(kind), F.struct(-F.col("n"), "text")))["text"]
    named = F.when(F.col("kind") == "vendor_name", True)
    return counted.groupBy("vendor_key").agg(
        usual("vendor_name").alias("vendor_name"),
        F.count_if(one("vendor_name")).alias("spellings_n"),
        usual("ownership").alias("ownership"),
        F.count_if(one("ownership")).alias("ownerships_n"),
        usual("local_vendor").alias("local_vendor"),
        F.count_if(one("local_vendor")).alias("localities_n"),
        F.sum(F.when(named, F.col("n"))).alias("transactions"),
        F.sum(F.when(named, F.col("spent"))).cast("decimal(28,2)").alias("amount_spent"),
    )


# Columns that each level of the set-aside statement is totalled by.
LEVELS = {"year": (), "ownership": ("ownership",), "local": ("local_vendor",), "detail": ("ownership", "local_vendor")}


def set_aside_statement(ledger: DataFrame) -> DataFrame:
    """Yearly vendor spend at four levels: the whole year, by ownership, by
    locality, and by both. Columns that a level doesn't use are null; a missing
    ownership or locality is a group of its own, told apart by ``level``.

    ``share_pct`` is the share of the year's spend, ``documented_pct`` the share of
    the spend for which a receipt is expected that has one; both are null if there
    is nothing to divide by. The rows are totalled per vendor first; grouping sets
    then run over these totals.
    """
    sides = ["ownership", "local_vendor"]
    receipt = F.when(F.expr(RECEIPT_SQL), F.col("amount_spent"))
    vendors = (
        ledger.where(is_vendor())
        .groupBy("year", *sides, "vendor_name")
        .agg(
            total("amount_spent").alias("spent"),
            total(receipt).alias("expected"),
            total(F.when(F.col("receipt_attached") == "Yes", receipt)).alias("documented"),
        )
    )
    # The grouping id has a bit for each column left out.
    bits = {name: sum(1 << i for i, c in enumerate(reversed(["year", *sides])) if c != "year" and c not in used) for name, used in LEVELS.items()}
    level = F.coalesce(*[F.when(F.grouping_id() == b, F.lit(name)) for name, b in bits.items()])
    totals = vendors.groupingSets([["year", *used] for used in LEVELS.values()], "year", *sides).agg(
        level.alias("level"),
        F.sum("spent").cast("decimal(28,2)").alias("amount_spent"),
        F.sum("expected").cast("double").alias("expected"),
        F.sum("documented").cast("double").alias("documented"),
        F.count_distinct("vendor_name").alias("vendors_n"),
    )
    year = F.max(F.when(F.col("level") == "year", F.col("amount_spent").cast("double"))).over(Window.partitionBy("year"))
    share = lambda part, whole: F.try_divide(part, F.nullif(whole, F.lit(0.0))) * 100.0
    return totals.select(
        "level",
        "year",
        *sides,
        "amount_spent",
        share(F.col("amount_spent").cast("double"), year).alias("share_pct"),
        share(F.col("documented"), F.col("expected")).alias("documented_pct"),
        "vendors_n",
    )
