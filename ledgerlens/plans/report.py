"""The compliance report: header, graded scorecard, active alerts and the
first flagged transactions, exported together to one folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerlens.functions.columns import format_report_date
from ledgerlens.operators.alerts import active_alerts, alert_feed
from ledgerlens.operators.backoffice import review_count
from ledgerlens.operators.listings import flagged_sample
from ledgerlens.operators.scorecard import compliance_scorecard

SECTIONS = ("header", "scorecard", "alerts", "flagged")


def report_header(
    spark: SparkSession,
    ledger: DataFrame,
    alerts: DataFrame,
    report_date: dt.date | None = None,
) -> DataFrame:
    """One row: report date and title, as-of date, flagged and alert counts."""
    date_col = F.lit(report_date) if report_date is not None else F.current_date()
    as_of = ledger.select(F.max("txn_date")).scalar()
    flagged_n = review_count(ledger).select("n").scalar()
    alerts_n = alerts.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        date_col.cast("date").alias("report_date"),
        F.concat(F.lit("Compliance Report · "), format_report_date(date_col)).alias(
            "report_title"
        ),
        as_of.alias("as_of"),
        flagged_n.cast("bigint").alias("flagged_n"),
        alerts_n.cast("bigint").alias("alerts_n"),
    )


def compliance_report(
    spark: SparkSession,
    ledger: DataFrame,
    alert_tiers: DataFrame,
    floors: DataFrame,
    report_date: dt.date | None = None,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, DataFrame]:
    """The four report sections as lazy DataFrames."""
    alerts = active_alerts(alert_feed(ledger, alert_tiers, th))
    return {
        "header": report_header(spark, ledger, alerts, report_date),
        "scorecard": compliance_scorecard(ledger, floors),
        "alerts": alerts,
        "flagged": flagged_sample(ledger, th.flagged_sample_k),
    }


def write_report(report: dict[str, DataFrame], path: str, fmt: str = "parquet") -> None:
    """Write every section (empty ones included) under ``path``; rerunning
    into the same folder replaces each section."""
    _check_format(fmt)
    _write_sections({name: report[name] for name in SECTIONS}, path, fmt)


def _check_format(fmt: str) -> None:
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported report format: {fmt}")


def _write_sections(sections: dict[str, DataFrame], path: str, fmt: str) -> None:
    _check_format(fmt)
    # Sections are small by construction (one header row, four metrics, at
    # most nine alerts, the first k flagged rows): one file each.
    for name, df in sections.items():
        writer = df.coalesce(1).write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True).option("escape", '"')
        writer.save(f"{path.rstrip('/')}/{name}")


def export_report(
    spark: SparkSession,
    ledger: DataFrame,
    alert_tiers: DataFrame,
    floors: DataFrame,
    path: str,
    fmt: str = "parquet",
    report_date: dt.date | None = None,
    th: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build and write the report under ``path`` (a rerun replaces each
    section) and return the written header.

    The alert feed is computed once: the alerts section is written first and
    the header counts the written rows instead of evaluating the rules again.
    """
    sections = compliance_report(spark, ledger, alert_tiers, floors, report_date, th)
    body = {k: v for k, v in sections.items() if k != "header"}
    _write_sections(body, path, fmt)
    written_alerts = _read_section(spark, path, "alerts", fmt, sections["alerts"].schema)
    header = report_header(spark, ledger, written_alerts, report_date)
    _write_sections({"header": header}, path, fmt)
    return _read_section(spark, path, "header", fmt, header.schema)


def _read_section(spark: SparkSession, path: str, name: str, fmt: str, schema) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    return reader.format(fmt).load(f"{path.rstrip('/')}/{name}")


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Write a small result to the new folder ``path``: as one CSV file with a header
    (``csv``) and as Parquet (``table``), from which it is returned."""
    df.coalesce(1).write.parquet(f"{path}/table")
    table = df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    table.write.option("header", True).option("escape", '"').csv(f"{path}/csv")
    return table
