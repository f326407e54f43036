"""Hand-checked rows and figures of the golden ledger: listings, months, days and shares."""

import pytest

from ledgerlens.operators import alerts, calendar, finance, listings, scopes, vendors
from ledgerlens.plans import jobs
from ledgerlens.sources.ledger import load_ledger, number_rows, unparsed_due_dates
from tests.conftest import data_root
from tests.golden import ledger_frames, with_changes


@pytest.fixture(scope="module")
def ledger(spark):
    return load_ledger(*ledger_frames(spark)).cache()


@pytest.fixture(scope="module")
def two_years(spark):
    """One of January's expenses stored under February of the year before."""
    changes = {("T05", "year"): "2023", ("T05", "month"): "2"}
    return load_ledger(*ledger_frames(spark, with_changes(changes))).cache()


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_month_slices(ledger):
    columns = ("row_seq", "txn_id", "day", "revenue", "amount_spent")
    assert rows(listings.month_slice(ledger, 2024, 1), *columns) == [
        (1, "T01", 2, 5000, 0), (2, "T02", 2, 0, 1000), (3, "T03", 3, 0, 2000), (4, "T04", 5, 0, 9000), (5, "T05", 31, 0, 500)]
    current = [f"T{i:02}" for i in range(6, 13)]
    assert rows(listings.current_month_slice(ledger), "row_seq", "txn_id") == list(zip(range(6, 13), current))
    assert rows(listings.month_slice(ledger, 2023, 1), "row_seq") == []


def test_current_month_rows(ledger):
    assert rows(listings.current_month_rows(ledger), "row_seq", "day", "amount_spent", "monthly_budget") == [
        (6, 1, 0, 20000), (7, 1, 1500, 20000), (8, 2, 1000, 20000), (9, 2, 1000, 20000),
        (10, 7, 500, 20000), (11, 8, 3500, 20000), (12, 10, 0, 20000)]


def test_pending_approvals_and_late_payments(ledger):
    assert rows(listings.pending_approvals(ledger), "row_seq", "txn_id", "approver", "amount_spent") == [
        (4, "T04", "Lee", 9000), (9, "T09", "Kim", 1000), (11, "T11", "Lee", 3500)]
    assert rows(listings.late_payments(ledger), "row_seq", "txn_id", "vendor_name", "days_to_pay") == [
        (2, "T02", "Alder", 15), (3, "T03", "Alder", 18)]


def test_scope_membership(ledger):
    of = {r.row_seq: tuple(r)[1:] for r in scopes.scope_membership(number_rows(ledger)).collect()}
    everything, nothing = (True,) * 6, (False,) * 6
    assert [of[i] for i in (1, 6, 12)] == [nothing] * 3
    assert [of[i] for i in (2, 3, 7, 10, 11)] == [everything] * 5
    # Birch discloses no ownership; Cedar's receipt of January is not applicable.
    assert [of[i] for i in (4, 8, 9)] == [(True, True, True, True, False, True)] * 3
    assert of[5] == (True, True, True, True, True, False)


def test_months_and_last_days(ledger, two_years):
    assert rows(calendar.available_months(ledger), "year", "month", "month_name") == [(2024, 1, "January"), (2024, 2, "February")]
    assert rows(calendar.last_active_day(ledger), "year", "month", "max_day") == [(2024, 1, 31), (2024, 2, 10)]
    assert rows(calendar.last_active_day(two_years), "year", "month", "max_day") == [(2023, 2, 31), (2024, 1, 5), (2024, 2, 10)]


def test_shares_of_breakdowns(ledger):
    status = {r.payment_status: r.share_pct for r in vendors.payment_status_breakdown(ledger).collect()}
    assert status == pytest.approx({"Pending": 400 / 9, "Paid On Time": 300 / 9, "Paid Late": 200 / 9})
    ownership = {r.ownership: r.share_pct for r in vendors.spend_by_ownership(ledger).collect()}
    assert ownership == pytest.approx({"Not Disclosed": 55.0, "Women-Owned": 40.0, "Veteran-Owned": 5.0})


def test_top_vendors(ledger):
    assert rows(vendors.top_vendors(ledger, 2), "rank", "vendor_name", "local_vendor", "amount_spent", "transactions") == [
        (1, "Birch", "No", 11000, 3), (2, "Alder", "Yes", 8000, 4)]


def test_daily_series_and_month_overview(ledger):
    series = {(r.month, r.day, r.series): r.amount for r in finance.daily_series(ledger).collect()}
    assert len(series) == 18
    assert (series[2, 1, "revenue"], series[2, 1, "amount_spent"], series[2, 2, "amount_spent"]) == (8000, 1500, 2000)
    want = [(1, 8000, 1500, None), (2, 0, 2000, 500), (7, 0, 500, None), (8, 0, 3500, 3000), (10, 2500, 0, None)]
    columns = ("day", "revenue", "amount_spent", "spent_delta")
    assert rows(finance.month_overview(ledger, 2024, 2), *columns) == want
    assert rows(finance.current_month_overview(ledger), *columns) == want


def test_months_pooled_over_years(two_years):
    assert rows(finance.monthly_spend(two_years), "year", "month", "amount_spent") == [(2023, 2, 500), (2024, 1, 12000), (2024, 2, 7500)]
    assert rows(finance.monthly_spend(two_years, pool_years=True), "month", "amount_spent") == [(1, 12000), (2, 8000)]
    assert rows(finance.monthly_revenue(two_years, pool_years=True), "month", "revenue") == [(1, 5000), (2, 10500)]
    pace = finance.budget_pace(two_years, pool_years=True).first()
    assert (pace.year, pace.month, pace.days_elapsed, pace.days_in_month, pace.spent) == (2024, 2, 31, 29, 8000)
    assert pace.projected == pytest.approx(8000 / 31 * 29)


def test_budget_variance_by_month(ledger):
    columns = ("month", "budget", "spent", "variance", "variance_pct", "closing_balance")
    assert rows(finance.budget_variance_by_month(ledger), *columns) == [
        (1, 20000, 12500, 7500, 37.5, 7500), (2, 20000, 7500, 12500, 62.5, 12500)]


def test_payment_fairness_and_timeline(ledger):
    got = {r.ownership: r for r in vendors.ownership_payment_fairness(ledger).collect()}
    women, undisclosed, veteran = got["Women-Owned"], got["Not Disclosed"], got["Veteran-Owned"]
    assert (women.n, women.on_time_pct, women.late_pct, women.amount_spent) == (4, 25.0, 50.0, 8000)
    assert women.avg_days_to_pay == pytest.approx(38 / 3)
    assert (undisclosed.n, undisclosed.late_pct, undisclosed.avg_days_to_pay) == (3, 0.0, 3.0)
    assert (veteran.n, veteran.on_time_pct, veteran.avg_days_to_pay) == (2, 0.0, None)
    timeline = rows(vendors.vendor_payment_timeline(ledger), "vendor_name", "month", "n", "on_time_n", "late_n", "pending_n", "late_pct")
    assert timeline == [
        ("Alder", 1, 2, 0, 2, 0, 100.0), ("Alder", 2, 2, 1, 0, 1, 0.0), ("Birch", 1, 1, 0, 0, 1, 0.0),
        ("Birch", 2, 2, 2, 0, 0, 0.0), ("Cedar", 1, 1, 0, 0, 1, 0.0), ("Cedar", 2, 1, 0, 0, 1, 0.0)]


def test_unparsed_due_dates(spark):
    changes = {("T03", "due_date"): "2/30/2024", ("T04", "due_date"): "TBD", ("T05", "due_date"): ""}
    assert rows(unparsed_due_dates(*ledger_frames(spark, with_changes(changes))), "row_seq", "txn_id", "due_text") == [
        (3, "T03", "2/30/2024"), (4, "T04", "TBD")]


def test_diversity_gap_where_the_largest_diverse_vendor_discloses_nothing(spark):
    changes = {(t, "ownership"): "Not Disclosed" for t in ("T02", "T03", "T07", "T11")}
    gap = alerts.alert_diversity_gap(load_ledger(*ledger_frames(spark, with_changes(changes)))).collect()
    # Cedar's 1,000 of 20,000.
    assert [(a.rule_id, a.value) for a in gap] == [("diversity_gap", pytest.approx(5.0))]


def test_jobs_report_on_the_month_asked_for(spark):
    folder = str(data_root() / "sf0.001")
    months = [(r.year, r.month) for r in jobs.available_months(spark, folder).collect()]
    year, month = months[0]
    assert {(r.year, r.month) for r in jobs.month_overview(spark, folder, year, month).collect()} == {(year, month)}
    day = jobs.last_active_day(spark, folder).where(f"year = {year} AND month = {month}").first().max_day
    assert jobs.day_snapshot(spark, folder, year, month, day).first().day == day
    assert jobs.month_slice(spark, folder, year, month).count() > 0
    with pytest.raises(ValueError):
        jobs.month_slice(spark, folder, year)
