"""One job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the ledger's Parquet tables (``ledger_rows``,
``ledger_files``, ``alert_tiers``, ``scorecard_floors``). Every job reads the
raw exports, keeps accepted files and types them exactly as ingestion does,
then applies one operator. Jobs that list rows number the ledger in file order
first; aggregates order by ``(src_file, line_no)`` instead and skip numbering.
Jobs with a side effect (ingest, feed, report) write to the session's
warehouse and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_THRESHOLDS as TH
from ledgerlens.operators import (
    alert_parts,
    alerts,
    arrivals,
    backoffice,
    calendar,
    finance,
    listings,
    procurement,
    scopes,
    unusual,
    vendors,
)
from ledgerlens.operators.scorecard import compliance_scorecard as _scorecard
from ledgerlens.plans import ingest, kpis, report
from ledgerlens.plans.storage import warehouse_dir, write_new
from ledgerlens.sources.headers import rejected_files as _rejected
from ledgerlens.sources.ledger import load_ledger, number_rows
from ledgerlens.sources.ledger import unparsed_due_dates as _unparsed
from ledgerlens.sources.tables import read_tables

# Views on the newest result, and the folders under the session's warehouse that hold all of them.
LEDGER_TABLE = "ledger_typed"
FEED_TABLE = "ledger_alert_feed"


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return load_ledger(t.rows, t.files)


def _numbered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    ledger = _ledger(spark, data_dir)
    return ledger, number_rows(ledger)


def _chosen(year: int | None, month: int | None) -> bool:
    """Whether a month was asked for; half of one is an error."""
    if (year is None) != (month is None):
        raise ValueError("give both year and month, or neither")
    return year is not None


def _run_name() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


# ---- sources ---------------------------------------------------------------


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    path = f"{warehouse_dir(spark)}/{LEDGER_TABLE}"
    return ingest.ingest_ledger(spark, t.rows, t.files, path, view=LEDGER_TABLE)


def ingest_csv(spark: SparkSession, export_dir: str, view: str = LEDGER_TABLE) -> DataFrame:
    """Load the folder's CSV files into the typed ledger; files loaded before are replaced."""
    return ingest.ingest_csv(spark, export_dir, f"{warehouse_dir(spark)}/{view}", view)


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return _rejected(t.files, t.rows)


def unparsed_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return _unparsed(t.rows, t.files)


# ---- calendar --------------------------------------------------------------


def as_of_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.as_of_date(_ledger(spark, data_dir))


def current_month_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.current_month_rows(_ledger(spark, data_dir))


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.latest_day(_ledger(spark, data_dir))


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.available_months(_ledger(spark, data_dir))


def last_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.last_active_day(_ledger(spark, data_dir))


# ---- listings --------------------------------------------------------------


def overdue_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return listings.overdue_invoices(ledger, calendar.as_of_value(ledger))


def upcoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return listings.upcoming_payments(ledger, calendar.as_of_value(ledger), TH.upcoming_days)


def missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.missing_receipts(_ledger(spark, data_dir))


def pending_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.pending_approvals(_ledger(spark, data_dir))


def late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.late_payments(_ledger(spark, data_dir))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.review_queue(_ledger(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.flagged_sample(_ledger(spark, data_dir), TH.flagged_sample_k)


def compliance_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.compliance_gaps(_ledger(spark, data_dir))


def duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.duplicate_candidates(_ledger(spark, data_dir))


def month_slice(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The rows of one stored month; by default the current period, as the dashboard opens on it."""
    ledger = _ledger(spark, data_dir)
    return listings.month_slice(ledger, year, month) if _chosen(year, month) else listings.current_month_slice(ledger)


def scope_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return scopes.scope_membership(_numbered(spark, data_dir)[1])


# ---- finance ---------------------------------------------------------------


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.daily_summary(_ledger(spark, data_dir))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.day_over_day(_ledger(spark, data_dir))


def month_overview(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The days of one stored month; by default the current period."""
    ledger = _ledger(spark, data_dir)
    return finance.month_overview(ledger, year, month) if _chosen(year, month) else finance.current_month_overview(ledger)


def day_snapshot(
    spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None, day: int = 1
) -> DataFrame:
    """One day of a stored month; by default of the current period."""
    ledger = _ledger(spark, data_dir)
    return finance.day_snapshot(ledger, year, month, day) if _chosen(year, month) else finance.current_day_snapshot(ledger, day)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.daily_series(_ledger(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.monthly_spend(_ledger(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.monthly_revenue(_ledger(spark, data_dir))


def monthly_spend_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.monthly_spend(_ledger(spark, data_dir), pool_years=True)


def monthly_revenue_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.monthly_revenue(_ledger(spark, data_dir), pool_years=True)


def budget_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.budget_pace(_ledger(spark, data_dir))


def budget_pace_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.budget_pace(_ledger(spark, data_dir), pool_years=True)


# ---- vendors ---------------------------------------------------------------


def vendor_late_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.vendor_late_stats(_ledger(spark, data_dir))


def chronic_late_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.chronic_late_vendors(_ledger(spark, data_dir), TH.chronic_min_n, TH.chronic_min_rate)


def vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.vendor_concentration(_ledger(spark, data_dir))


def diverse_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.diverse_spend_share(_ledger(spark, data_dir))


def local_vendor_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.local_vendor_rate(_ledger(spark, data_dir))


def on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.on_time_rate(_ledger(spark, data_dir))


def avg_days_when_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.avg_days_when_late(_ledger(spark, data_dir))


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.payment_status_breakdown(_ledger(spark, data_dir))


def spend_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.spend_by_ownership(_ledger(spark, data_dir))


def vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.vendor_spend(_ledger(spark, data_dir))


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.top_vendors(_ledger(spark, data_dir), TH.top_vendors_k)


def unique_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.unique_vendors(_ledger(spark, data_dir))


def approx_unique_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.approx_unique_vendors(_ledger(spark, data_dir))


def late_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.late_rate_quantiles(_ledger(spark, data_dir))


# ---- back office -----------------------------------------------------------


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.review_count(_ledger(spark, data_dir))


def auto_approval_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.auto_approval_rate(_ledger(spark, data_dir))


def straight_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.straight_through_rate(_ledger(spark, data_dir))


def receipt_compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.receipt_compliance_rate(_ledger(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.duplicate_count(_ledger(spark, data_dir))


def approval_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.approval_breakdown(_ledger(spark, data_dir))


def workflow_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.workflow_paths(_ledger(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.dashboard_kpis(_ledger(spark, data_dir))


def automation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return backoffice.automation_breaks(_ledger(spark, data_dir))


def unusual_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual.unusual_expenses(_ledger(spark, data_dir), TH.unusual_over)


def flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual.flag_audit(_ledger(spark, data_dir), TH.unusual_over)


# ---- procurement -----------------------------------------------------------


def payables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return procurement.payables_aging(_ledger(spark, data_dir))


def vendor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return procurement.vendor_master(_ledger(spark, data_dir))


def set_aside_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statement as CSV for reviewers, into a new folder in the
    warehouse (``set_aside_statement/<UTC time>-<id>``), and return it."""
    statement = procurement.set_aside_statement(_ledger(spark, data_dir))
    return report.export_table(statement, f"{warehouse_dir(spark)}/set_aside_statement/{_run_name()}")


# ---- arrivals --------------------------------------------------------------


def month_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return arrivals.month_revisions(load_ledger(t.rows, t.files), t.files)


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return arrivals.reconcile_exports(t.rows, t.files, t.trailers)


# ---- alerts and report -----------------------------------------------------


def alert_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_overdue(_ledger(spark, data_dir))


def alert_upcoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_upcoming(_ledger(spark, data_dir))


def alert_missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_missing_receipts(_ledger(spark, data_dir))


def alert_approval_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_approval_backlog(_ledger(spark, data_dir))


def alert_budget_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_budget_pace(_ledger(spark, data_dir))


def alert_chronic_late(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_chronic_late(_ledger(spark, data_dir))


def alert_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_concentration(_ledger(spark, data_dir))


def alert_diversity_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_diversity_strength(_ledger(spark, data_dir))


def alert_diversity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_diversity_gap(_ledger(spark, data_dir))


def ranked_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked feed, computed but not written."""
    t = read_tables(spark, data_dir)
    return alerts.alert_feed(load_ledger(t.rows, t.files), t.alert_tiers)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranked feed into a new folder, then point the feed view to it."""
    feed = ranked_alerts(spark, data_dir).coalesce(1)
    return write_new(feed, f"{warehouse_dir(spark)}/{FEED_TABLE}", view=FEED_TABLE)


def alert_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    feed = alerts.alert_feed(load_ledger(t.rows, t.files), t.alert_tiers)
    return alerts.alert_tier_counts(feed, t.alert_tiers)


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.active_alerts(ranked_alerts(spark, data_dir))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return alert_parts.alert_digest(load_ledger(t.rows, t.files), t.files)


def compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return _scorecard(load_ledger(t.rows, t.files), t.scorecard_floors)


def compliance_report(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Build the report, export its four sections to a new folder in the warehouse
    (``compliance_report/<UTC time>-<id>/<section>``) and return the written header.
    Earlier reports stay, so a failed run loses nothing."""
    t = read_tables(spark, data_dir)
    ledger = load_ledger(t.rows, t.files)
    out = f"{warehouse_dir(spark)}/compliance_report/{_run_name()}"
    return report.export_report(spark, ledger, t.alert_tiers, t.scorecard_floors, out, fmt)


# ---- further fairness and budget views -------------------------------------


def ownership_payment_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.ownership_payment_fairness(_ledger(spark, data_dir))


def budget_variance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.budget_variance_by_month(_ledger(spark, data_dir))


def vendor_payment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendors.vendor_payment_timeline(_ledger(spark, data_dir))
