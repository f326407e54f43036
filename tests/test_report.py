"""Report export and ledger ingestion round trips through files."""

import datetime as dt

import pytest

from ledgerlens.plans import report
from ledgerlens.sources.ledger import load_ledger
from tests.golden import ledger_frames


@pytest.fixture(scope="module")
def golden(spark):
    rows, files = ledger_frames(spark)
    tiers = spark.createDataFrame(
        [("critical", 0, "Critical"), ("warning", 1, "Warnings"),
         ("recommendation", 2, "Recommendations"), ("strength", 3, "Strengths")],
        "tier string, tier_rank int, tier_label string",
    )
    floors = spark.createDataFrame(
        [(1, "On-Time Payment Rate", 90.0, 75.0), (2, "Receipt Compliance", 95.0, 80.0),
         (3, "Local Vendor Rate", 35.0, 20.0), (4, "Diverse Vendor Spend", 30.0, 15.0)],
        "metric_order int, metric string, pass_at double, review_at double",
    )
    return rows, files, tiers, floors


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_report_sections_round_trip(spark, golden, scratch_dir, fmt):
    rows, files, tiers, floors = golden
    ledger = load_ledger(rows, files)
    sections = report.compliance_report(
        spark, ledger, tiers, floors, report_date=dt.date(2024, 2, 5)
    )
    out = str(scratch_dir / f"report-{fmt}")
    report.write_report(sections, out, fmt)
    report.write_report(sections, out, fmt)  # a rerun replaces, never appends
    reader = spark.read.option("header", True) if fmt == "csv" else spark.read
    header = getattr(reader, fmt)(f"{out}/header").collect()
    assert len(header) == 1
    assert header[0].report_title == "Compliance Report · February 05, 2024"
    assert int(header[0].flagged_n) == 3 and int(header[0].alerts_n) == 6
    assert getattr(reader, fmt)(f"{out}/scorecard").count() == 4
    assert getattr(reader, fmt)(f"{out}/alerts").count() == 6
    assert getattr(reader, fmt)(f"{out}/flagged").count() == 3


def test_unsupported_report_format(spark, golden, scratch_dir):
    with pytest.raises(ValueError):
        report.write_report({}, str(scratch_dir / "x"), "xml")


def test_export_report_counts_written_alerts(spark, golden, scratch_dir):
    rows, files, tiers, floors = golden
    out = str(scratch_dir / "exported")
    header = report.export_report(
        spark, load_ledger(rows, files), tiers, floors, out, report_date=dt.date(2024, 2, 5)
    ).collect()[0]
    assert (header.flagged_n, header.alerts_n) == (3, 6)
    assert header.as_of == dt.date(2024, 2, 10)
    assert spark.read.parquet(f"{out}/alerts").count() == 6
