"""Constants and thresholds shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

# The literal text that marks a column as not applying to a row. It is not null.
NA = "Not Applicable"

# Text that a pandas-style CSV reader treats as a missing value by default.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Export header -> column name, in ledger column order. Every header but the
# last is required for a file to be accepted.
LEDGER_HEADERS = (
    ("Transaction ID", "txn_id"),
    ("Date", "txn_date"),
    ("Year", "year"),
    ("Month", "month"),
    ("Day", "day"),
    ("Revenue", "revenue"),
    ("Amount Spent", "amount_spent"),
    ("Monthly Budget", "monthly_budget"),
    ("Monthly Budget Remaining", "budget_remaining"),
    ("Vendor Name", "vendor_name"),
    ("Vendor Ownership Classification", "ownership"),
    ("DMV Local Vendor", "local_vendor"),
    ("Payment Due Date", "due_date"),
    ("Payment Status", "payment_status"),
    ("On-Time Payment", "on_time"),
    ("Days to Pay", "days_to_pay"),
    ("Categorization Status", "categorization_status"),
    ("Receipt Attached", "receipt_attached"),
    ("Approval Status", "approval_status"),
    ("Approver", "approver"),
    ("Automation Status", "automation_status"),
    ("Review Required", "review_required"),
    ("Category Anomaly Flag", "anomaly_flag"),
    ("Large Expense Flag", "large_expense_flag"),
    ("Budget Alert", "budget_alert"),
    ("Duplicate Flag", "duplicate_flag"),
    ("Fair Operations Note", "ops_note"),
    ("Spending Category", "spending_category"),
)
OPTIONAL_HEADERS = ("Spending Category",)
REQUIRED_HEADERS = tuple(h for h, _ in LEDGER_HEADERS if h not in OPTIONAL_HEADERS)
LEDGER_COLUMNS = tuple(c for _, c in LEDGER_HEADERS)

INT_COLUMNS = ("year", "month", "day")
MONEY_COLUMNS = ("revenue", "amount_spent", "monthly_budget", "budget_remaining")
DOUBLE_COLUMNS = ("days_to_pay",)
DATE_COLUMNS = ("txn_date", "due_date")
NUMERIC_OR_DATE_COLUMNS = INT_COLUMNS + MONEY_COLUMNS + DOUBLE_COLUMNS + DATE_COLUMNS

# Month/day/year with optional zero padding.
DATE_PATTERN = "M/d/yyyy"

# Full English month names, January first.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Alert severity tiers, most severe first, as the tier lookup table holds them.
TIERS = (("critical", 0), ("warning", 1), ("recommendation", 2), ("strength", 3))


@dataclass(frozen=True)
class Thresholds:
    """Every tunable figure of the alert rules and the scorecard."""

    upcoming_days: int = 7
    receipts_critical_over: float = 10000.0
    chronic_min_n: int = 3
    chronic_min_rate: float = 0.5
    concentration_over_pct: float = 10.0
    strength_diverse_pct: float = 40.0
    strength_local_pct: float = 80.0
    gap_under_pct: float = 30.0
    flagged_sample_k: int = 20
    top_vendors_k: int = 10
    unusual_over: float = 3.0


DEFAULT_THRESHOLDS = Thresholds()

# Scorecard metrics and their PASS / REVIEW floors, in report order. Used when
# no floors table is supplied.
DEFAULT_FLOORS = (
    (1, "On-Time Payment Rate", 90.0, 75.0),
    (2, "Receipt Compliance", 95.0, 80.0),
    (3, "Local Vendor Rate", 35.0, 20.0),
    (4, "Diverse Vendor Spend", 30.0, 15.0),
)
