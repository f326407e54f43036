"""Hand-checked figures of the golden ledger: audits, vendors, arrivals and digest."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import LEDGER_HEADERS
from ledgerlens.operators import arrivals, backoffice, procurement, unusual
from ledgerlens.sources.ledger import load_ledger
from tests.golden import FILE_SCHEMA, HEADER, ROW_SCHEMA, golden_records, ledger_frames, with_changes

D = Decimal


@pytest.fixture(scope="module")
def ledger(spark):
    return load_ledger(*ledger_frames(spark))


def _rows(df, *keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]


def test_medians_with_one_large_group(spark):
    # 1 to 3000 in one group, once more 3000 times its smallest value; pairs elsewhere.
    values = [("big", float(v), 1) for v in range(1, 3001)] + [("big", 1.0, 3001), ("even", 2.0, 1), ("even", 3.0, 1), (None, 7.0, 2)]
    frame = spark.createDataFrame(values, "g string, v double, n long")
    assert {r.g: r.v for r in unusual.grouped_medians(frame, "g", "v", "n").collect()} == {"big": 1.0, "even": 2.5, None: 7.0}
    frame = spark.createDataFrame(values[:3000], "g string, v double, n long")
    assert unusual.grouped_medians(frame, "g", "v", "n").first().v == 1500.5


def test_unusual_expenses_and_flag_audit(spark):
    # Amounts are e^1 to e^5 in cents, and one far above: median 3.5, deviations 0.5 to 6.5 with median 1.5.
    amounts = {f"T{i:02d}": v for i, v in zip((2, 3, 4, 5, 7, 8), ("2.72", "7.39", "20.09", "54.60", "148.41", "22026.47"))}
    changes = {(t, "amount_spent"): v for t, v in amounts.items()}
    keep = [r for r in with_changes(changes) if r[0] in amounts]
    ledger = load_ledger(*ledger_frames(spark, keep))
    assert unusual.unusual_expenses(ledger, 3.0).count() == 0
    found = unusual.unusual_expenses(ledger, 2.9).first()
    assert (found.row_seq, found.txn_id) == (6, "T08")
    assert found.score == pytest.approx(6.5 / (1.4826 * 1.5), rel=1e-3) and found.usual_amount == pytest.approx(33.115, rel=1e-3)

    audit = unusual.flag_audit(ledger, 2.9)
    assert _rows(audit.where("flag = 'anomaly_flag'"), "found") == [
        ("anomaly_flag", "No", False, 5, D("233.21")), ("anomaly_flag", "No", True, 1, D("22026.47"))]


def test_flag_audit_counts_every_expense(ledger):
    audit = unusual.flag_audit(ledger)
    assert {r.flag: r.n for r in audit.groupBy("flag").agg(F.sum("n").alias("n")).collect()} == dict.fromkeys(
        ("duplicate_flag", "anomaly_flag", "budget_alert", "on_time"), 9)
    # T08 and T09 share vendor, amount and date; only T09 is flagged.
    assert _rows(audit.where("flag = 'duplicate_flag' AND found"), "exported") == [
        ("duplicate_flag", "No", True, 1, D("1000.00")), ("duplicate_flag", "Yes", True, 1, D("1000.00"))]


def test_automation_breaks(ledger):
    # T04 waits for approval alone, T09 is a duplicate too, T11 an anomaly too; six of nine go through.
    assert _rows(backoffice.automation_breaks(ledger), "obstacle") == [
        (None, "anomaly", 1, D("3500.00"), 0, 0.0),
        (None, "approval", 3, D("13500.00"), 1, pytest.approx(100 / 9)),
        (None, "duplicate", 1, D("1000.00"), 0, 0.0),
    ]


def test_payables_aging(ledger):
    # As of February 10: Birch's invoice was due the day before.
    none, rows = D("0.00"), _rows(procurement.payables_aging(ledger), "vendor_name")
    assert rows[1] == ("Birch", none, D("9000.00"), none, none, none, none, D("9000.00"), 1, dt.date(2024, 2, 9))
    assert rows[2] == ("Cedar", D("1000.00"), none, none, none, none, none, D("1000.00"), 2, dt.date(2024, 2, 10))


def test_vendor_master_merges_spellings(spark):
    names = {"T02": "Alder", "T03": "alder ", "T07": "ALDER ", "T11": "Alder", "T04": "B  irch", "T08": "b irch"}
    changes = {(t, "vendor_name"): v for t, v in names.items()} | {("T03", "ownership"): "Not Disclosed", ("T07", "ownership"): "Not Disclosed", ("T04", "local_vendor"): "Not Applicable"}
    rows = _rows(procurement.vendor_master(load_ledger(*ledger_frames(spark, with_changes(changes)))), "vendor_key")
    # Two rows each: the smaller text wins.
    assert rows[0] == ("alder", "Alder", 3, "Not Disclosed", 2, "Yes", 1, 4, D("8000.00"))
    assert rows[1] == ("b irch", "B  irch", 2, "Not Disclosed", 1, "No", 1, 2, D("10000.00"))


def test_set_aside_levels_add_up(spark):
    ledger = load_ledger(*ledger_frames(spark, with_changes({("T05", "ownership"): None})))
    rows = procurement.set_aside_statement(ledger).collect()
    assert {r.level: r.s for r in procurement.set_aside_statement(ledger).groupBy("level").agg(F.sum("amount_spent").alias("s")).collect()} == dict.fromkeys(
        ("year", "ownership", "local", "detail"), D("20000.00"))
    got = {(r.level, r.ownership, r.local_vendor): (r.amount_spent, r.share_pct, r.documented_pct, r.vendors_n) for r in rows}
    assert got["year", None, None] == (D("20000.00"), 100.0, pytest.approx(9500 / 19500 * 100), 3)
    assert got["ownership", None, None] == (D("500.00"), 2.5, None, 1)
    assert got["local", None, "No"] == (D("11000.00"), pytest.approx(55.0), pytest.approx(100 / 11), 1)


def _two_files(spark):
    """January's rows arrive in March, February's in February with one January row."""
    recs = golden_records()
    files = {"jan": recs[1:5], "feb": recs[:1] + recs[5:]}
    arrived = {"jan": dt.datetime(2024, 3, 2), "feb": dt.datetime(2024, 2, 11), "bad": dt.datetime(2024, 1, 5)}
    rows = [(f, i + 1, *r, None) for f, rs in files.items() for i, r in enumerate(rs)]
    return spark.createDataFrame(rows, ROW_SCHEMA), spark.createDataFrame(
        [(f, t, HEADER if f != "bad" else "Date", "upload") for f, t in arrived.items()], FILE_SCHEMA)


def test_month_revisions(spark):
    rows, files = _two_files(spark)
    got = [(*r[:4], *r[5:]) for r in _rows(arrivals.month_revisions(load_ledger(rows, files), files), "year", "month", "revision")]
    none = D("0.00")
    assert got == [
        (2024, 1, 1, "feb", 1, D("5000.00"), none, D("5000.00"), none),
        (2024, 1, 2, "jan", 4, none, D("12500.00"), D("5000.00"), D("12500.00")),
        (2024, 2, 1, "feb", 7, D("10500.00"), D("7500.00"), D("10500.00"), D("7500.00")),
    ]


def test_reconcile_exports_has_every_status(spark):
    columns = [c for _, c in LEDGER_HEADERS]
    row = lambda f, n: (f, n, *["5" if c == "revenue" else "Not Applicable" if c == "amount_spent" else None for c in columns])
    rows = spark.createDataFrame([row(f, 1) for f in ("ok", "lost", "added", "differs", "free")] + [row("added", 2)], ROW_SCHEMA)
    files = spark.createDataFrame([(f, dt.datetime(2024, 1, 1), "", "") for f in ("ok", "empty")], FILE_SCHEMA)
    trailers = [("ok", 1, "5.00", None), ("lost", 2, "5", "0"), ("added", 1, "10", "0"), ("differs", 1, "5", "0.01"), ("empty", 0, "N/A", "0"), ("gone", 0, "0", "0")]
    frame = spark.createDataFrame(trailers, "src_file string, record_count long, revenue_total string, spent_total string")
    got = {r.src_file: r.status for r in arrivals.reconcile_exports(rows, files, frame).collect()}
    assert got == {"ok": "complete", "lost": "records lost", "added": "records added", "differs": "amounts differ",
                   "empty": "complete", "gone": "not received", "free": "no trailer"}
