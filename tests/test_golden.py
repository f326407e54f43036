"""Hand-checked figures of the golden ledger, rule by rule."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.operators import alerts, backoffice, calendar, finance, listings, vendors
from ledgerlens.operators.scorecard import compliance_scorecard, default_floors
from ledgerlens.plans.kpis import dashboard_kpis
from ledgerlens.sources.ledger import load_ledger, number_rows
from tests.golden import ledger_frames, with_changes


@pytest.fixture(scope="module")
def ledger(spark):
    rows, files = ledger_frames(spark)
    return load_ledger(rows, files).cache()


@pytest.fixture(scope="module")
def numbered(ledger):
    return number_rows(ledger).cache()


@pytest.fixture(scope="module")
def tiers(spark):
    return spark.createDataFrame(
        [("critical", 0, "Critical"), ("warning", 1, "Warnings"),
         ("recommendation", 2, "Recommendations"), ("strength", 3, "Strengths")],
        "tier string, tier_rank int, tier_label string",
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_as_of_and_latest_day(ledger):
    assert one(calendar.as_of_date(ledger)).as_of == dt.date(2024, 2, 10)
    assert tuple(one(calendar.latest_day(ledger))) == ("February", 10, 2024)


def test_overdue_and_upcoming(ledger, numbered):
    as_of = calendar.as_of_value(ledger)
    assert [r.txn_id for r in listings.overdue_invoices(numbered, as_of).collect()] == ["T04"]
    up = listings.upcoming_payments(numbered, as_of).orderBy("row_seq").collect()
    assert [r.txn_id for r in up] == ["T05", "T10"]
    a = one(alerts.alert_overdue(ledger))
    assert (a.tier, a.n, a.amount) == ("critical", 1, Decimal("9000.00"))
    a = one(alerts.alert_upcoming(ledger))
    assert (a.tier, a.n, a.amount, a.subjects) == ("warning", 2, Decimal("1000.00"), "Cedar, Cedar")


def test_receipts_exactly_ten_thousand_is_a_warning(ledger):
    a = one(alerts.alert_missing_receipts(ledger))
    assert (a.tier, a.tier_rank, a.n, a.amount) == ("warning", 1, 2, Decimal("10000.00"))


def test_approval_backlog_first_seen_order(ledger):
    a = one(alerts.alert_approval_backlog(ledger))
    assert (a.n, a.amount, a.subjects) == (3, Decimal("13500.00"), "Lee, Kim")


def test_budget_pace_leap_february(ledger):
    p = one(finance.budget_pace(ledger))
    assert (p.year, p.month, p.days_elapsed, p.days_in_month) == (2024, 2, 10, 29)
    assert p.budget == Decimal("20000.00") and p.spent == Decimal("7500.00")
    assert p.projected == pytest.approx(21750.0)
    a = one(alerts.alert_budget_pace(ledger))
    assert (a.tier, a.subjects) == ("critical", "February")


def test_vendor_late_stats_and_chronic(ledger):
    stats = {r.vendor_name: (r.late_rate, r.n) for r in vendors.vendor_late_stats(ledger).collect()}
    assert stats == {"Alder": (0.5, 3), "Birch": (0.0, 2), "Cedar": (0.0, 0)}
    assert one(alerts.alert_chronic_late(ledger)).subjects == "Alder (50% late)"


def test_concentration_diversity_locality(ledger):
    c = one(vendors.vendor_concentration(ledger))
    assert (c.vendor_name, c.share_pct) == ("Birch", pytest.approx(55.0))
    assert one(alerts.alert_concentration(ledger)).subjects == "Birch"
    assert one(vendors.diverse_spend_share(ledger)).diverse_pct == pytest.approx(45.0)
    assert one(vendors.local_vendor_rate(ledger)).local_pct == pytest.approx(600 / 9)
    assert alerts.alert_diversity_strength(ledger).count() == 0
    assert alerts.alert_diversity_gap(ledger).count() == 0


def test_feed_order_and_tier_counts(ledger, tiers):
    feed = alerts.alert_feed(ledger, tiers).orderBy("position").collect()
    assert [r.rule_id for r in feed] == [
        "overdue", "budget_pace", "upcoming", "missing_receipts",
        "approval_backlog", "chronic_late", "concentration",
    ]
    assert [r.position for r in feed] == list(range(1, 8))
    counts = {r.tier: r.n for r in alerts.alert_tier_counts(alerts.alert_feed(ledger, tiers), tiers).collect()}
    assert counts == {"critical": 2, "warning": 4, "recommendation": 1, "strength": 0}


def test_payment_and_backoffice_rates(ledger):
    assert one(vendors.on_time_rate(ledger)).on_time_pct == pytest.approx(100 / 3)
    assert one(vendors.avg_days_when_late(ledger)).avg_days == pytest.approx(16.5)
    assert one(backoffice.auto_approval_rate(ledger)).auto_approved_pct == pytest.approx(500 / 9)
    assert one(backoffice.straight_through_rate(ledger)).straight_through_pct == pytest.approx(600 / 9)
    assert one(backoffice.receipt_compliance_rate(ledger)).receipt_pct == pytest.approx(75.0)
    assert one(backoffice.duplicate_count(ledger)).n == 1
    assert one(backoffice.review_count(ledger)).n == 3


def test_breakdowns(ledger):
    assert [(r.payment_status, r.n) for r in vendors.payment_status_breakdown(ledger).collect()] == [
        ("Pending", 4), ("Paid On Time", 3), ("Paid Late", 2)]
    assert {r.ownership: r.amount_spent for r in vendors.spend_by_ownership(ledger).collect()} == {
        "Not Disclosed": Decimal("11000.00"), "Women-Owned": Decimal("8000.00"),
        "Veteran-Owned": Decimal("1000.00")}
    assert [(r.vendor_name, r.amount_spent, r.transactions) for r in vendors.vendor_spend(ledger).collect()] == [
        ("Birch", Decimal("11000.00"), 3), ("Alder", Decimal("8000.00"), 4), ("Cedar", Decimal("1000.00"), 2)]
    assert one(vendors.unique_vendors(ledger)).n == 3
    assert [(r.approval_status, r.n) for r in backoffice.approval_breakdown(ledger).collect()] == [
        ("Auto-Approved", 5), ("Pending Review", 3), ("Approved", 1)]
    assert [(r.automation_status, r.n) for r in backoffice.workflow_paths(ledger).collect()] == [
        ("Automated", 5), ("Escalated", 2), ("Held", 1), ("Manual", 1)]


def test_monthly_and_daily(ledger):
    spend = {(r.year, r.month): r.amount_spent for r in finance.monthly_spend(ledger).collect()}
    assert spend == {(2024, 1): Decimal("12500.00"), (2024, 2): Decimal("7500.00")}
    rev = {(r.year, r.month): r.revenue for r in finance.monthly_revenue(ledger).collect()}
    assert rev == {(2024, 1): Decimal("5000.00"), (2024, 2): Decimal("10500.00")}
    day = one(finance.daily_summary(ledger).where("month = 2 AND day = 2"))
    assert (day.revenue, day.amount_spent, day.budget_remaining) == (
        Decimal("0.00"), Decimal("2000.00"), Decimal("17500.00"))


def test_day_over_day_uses_the_previous_day_number(ledger):
    d = {(r.month, r.day): (r.revenue_delta, r.spent_delta, r.budget_delta)
         for r in finance.day_over_day(ledger).collect()}
    assert d[(1, 3)] == (Decimal("-5000.00"), Decimal("1000.00"), Decimal("-2000.00"))
    assert d[(2, 2)] == (Decimal("-8000.00"), Decimal("500.00"), Decimal("-1000.00"))
    assert d[(2, 8)] == (Decimal("0.00"), Decimal("3000.00"), Decimal("-3500.00"))
    others = [k for k, v in d.items() if k not in {(1, 3), (2, 2), (2, 8)}]
    assert len(others) == 6 and all(d[k] == (None, None, None) for k in others)


def test_day_snapshot_texts(ledger):
    s = one(finance.day_snapshot(ledger, 2024, 2, 2))
    assert (s.revenue_text, s.spent_text, s.balance_text) == ("$0.00", "$2,000.00", "$17,500.00")
    assert (s.revenue_delta_text, s.spent_delta_text, s.budget_delta_text) == (
        "$-8,000.00", "$+500.00", "$-1,000.00")


def test_review_queue_and_gaps(numbered):
    q = listings.review_queue(numbered).collect()
    assert [r.txn_id for r in q] == ["T04", "T09", "T11"]
    assert q[0].ops_note == 'Large — check, then "pay"'
    assert [r.txn_id for r in listings.compliance_gaps(numbered).collect()] == ["T04", "T08", "T09"]


def test_scorecard(spark, ledger):
    card = compliance_scorecard(ledger, default_floors(spark)).collect()
    assert [r.status for r in card] == ["FAIL", "FAIL", "PASS", "PASS"]
    assert card[2].display == "66.7%"


def test_kpis_agree_with_single_figures(ledger):
    k = one(dashboard_kpis(ledger))
    assert k.as_of == dt.date(2024, 2, 10)
    assert (k.review_n, k.vendors_n, k.duplicate_n) == (3, 3, 1)
    assert k.diverse_pct == pytest.approx(45.0)


def _ledger_with(spark, changes):
    rows, files = ledger_frames(spark, with_changes(changes))
    return load_ledger(rows, files)


def test_spend_just_over_ten_thousand_turns_receipts_critical(spark, tiers):
    ledger = _ledger_with(spark, {("T04", "amount_spent"): "9000.01"})
    feed = alerts.alert_feed(ledger, tiers).orderBy("position").collect()
    assert [r.rule_id for r in feed][:3] == ["overdue", "missing_receipts", "budget_pace"]


def test_blank_first_budget_silences_pace(spark):
    ledger = _ledger_with(spark, {("T06", "monthly_budget"): ""})
    assert one(finance.budget_pace(ledger)).budget is None
    assert alerts.alert_budget_pace(ledger).count() == 0


def test_blank_days_to_pay_is_skipped(spark):
    ledger = _ledger_with(spark, {("T02", "days_to_pay"): "N/A"})
    assert one(vendors.avg_days_when_late(ledger)).avg_days == pytest.approx(18.0)


def test_tie_on_spend_picks_smallest_name(spark):
    ledger = _ledger_with(spark, {("T04", "amount_spent"): "6000"})
    c = one(vendors.vendor_concentration(ledger))
    assert (c.vendor_name, c.amount_spent) == ("Alder", Decimal("8000.00"))


def test_revenue_only_ledger(spark, tiers):
    from tests.golden import golden_records
    recs = [r for r in golden_records() if r[0] in ("T01", "T06", "T12")]
    rows, files = ledger_frames(spark, recs)
    ledger = load_ledger(rows, files)
    assert alerts.alert_feed(ledger, tiers).count() == 0
    card = compliance_scorecard(ledger, default_floors(spark)).collect()
    assert [r.status for r in card] == ["FAIL"] * 4
    assert all(r.value is None and r.display is None for r in card)


def test_empty_ledger(spark, tiers):
    rows, files = ledger_frames(spark, [])
    ledger = load_ledger(rows, files)
    assert alerts.alert_feed(ledger, tiers).count() == 0
    assert finance.budget_pace(ledger).count() == 0
    assert calendar.latest_day(ledger).count() == 0
    assert vendors.vendor_concentration(ledger).count() == 0
    assert one(calendar.as_of_date(ledger)).as_of is None


def test_unreadable_transaction_date_fails(spark):
    ledger = _ledger_with(spark, {("T03", "txn_date"): "2/30/2024"})
    with pytest.raises(Exception):
        ledger.collect()


def test_with_as_of_and_current_period(ledger):
    rows = calendar.with_as_of(ledger).select("as_of").distinct().collect()
    assert [r.as_of for r in rows] == [dt.date(2024, 2, 10)]
    assert [tuple(r) for r in calendar.current_period(ledger).collect()] == [(2024, 2)]
    assert [tuple(r) for r in calendar.anchors(ledger).collect()] == [(dt.date(2024, 2, 10), 2024, 2)]


def test_first_rows_numbered_on_golden(ledger, numbered):
    from ledgerlens.sources.ledger import first_rows_numbered

    fast = first_rows_numbered(ledger, "review_required = 'Yes'", 2).collect()
    assert [(r.row_seq, r.txn_id) for r in fast] == [(4, "T04"), (9, "T09")]
    assert [r.position for r in listings.flagged_sample(numbered, 2).collect()] == [1, 2]
