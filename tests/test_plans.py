"""Plan checks: no Python in any plan, and a bounded number of ledger scans
(scalar subqueries that are referenced more than once would multiply them)."""

import inspect

import pytest

from ledgerlens.plans import jobs
from tests.conftest import data_root

WRITERS = {"ingest_ledger", "alert_feed", "compliance_report"}
JOBS = sorted(
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in WRITERS
)
# Row listings number the ledger (two passes) and may read the as-of anchors
# (one more); the alert feed reads it in four narrow aggregate passes.
MAX_SCANS = {"ranked_alerts": 4, "active_alerts": 4, "alert_tier_counts": 4, "duplicate_candidates": 4}


def _plan(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_scans_are_bounded(spark, name):
    plan = _plan(spark, name)
    assert "Python" not in plan
    assert plan.count("ledger_rows.parquet") <= MAX_SCANS.get(name, 3)


def test_scan_prunes_columns(spark):
    plan = _plan(spark, "duplicate_count")
    scan = [line for line in plan.splitlines() if "ledger_rows.parquet" in line][0]
    assert "duplicate_flag" in scan and "ops_note" not in scan and "vendor_name" not in scan
