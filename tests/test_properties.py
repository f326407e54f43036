"""Cross-query properties on the shared tables and the odd copy."""

import pytest

from ledgerlens.operators import alerts, calendar, finance, listings
from ledgerlens.sources.ledger import load_ledger, number_rows
from ledgerlens.sources.tables import read_tables
from tests.conftest import data_root

SCALES = ("sf0.001", "odd")


def _ledger(spark, scale, partitions=None):
    t = read_tables(spark, str(data_root() / scale))
    rows = t.rows if partitions is None else t.rows.repartition(partitions)
    return load_ledger(rows, t.files), t


@pytest.mark.parametrize("scale", SCALES)
def test_daily_sums_add_up_to_monthly(spark, scale):
    ledger, _ = _ledger(spark, scale)
    daily = {}
    for r in finance.daily_summary(ledger).collect():
        k = (r.year, r.month)
        rev, spend = daily.get(k, (0, 0))
        daily[k] = (rev + r.revenue, spend + r.amount_spent)
    spend = {(r.year, r.month): r.amount_spent for r in finance.monthly_spend(ledger).collect()}
    rev = {(r.year, r.month): r.revenue for r in finance.monthly_revenue(ledger).collect()}
    assert {k: v[1] for k, v in daily.items()} == spend
    assert {k: v[0] for k, v in daily.items()} == rev


@pytest.mark.parametrize("scale", SCALES)
def test_overdue_and_upcoming_are_disjoint(spark, scale):
    ledger, _ = _ledger(spark, scale)
    numbered = number_rows(ledger)
    as_of = calendar.as_of_value(ledger)
    overdue = {r.row_seq for r in listings.overdue_invoices(numbered, as_of).collect()}
    upcoming = {r.row_seq for r in listings.upcoming_payments(numbered, as_of).collect()}
    assert overdue and not overdue & upcoming


@pytest.mark.parametrize("scale", SCALES)
def test_feed_is_the_union_of_single_rules(spark, scale):
    ledger, t = _ledger(spark, scale)
    feed = {tuple(r)[:-1] for r in alerts.alert_feed(ledger, t.alert_tiers).collect()}
    singles = set()
    for rule in alerts.RULES:
        singles |= {tuple(r) for r in alerts.evaluate_rule(ledger, rule).collect()}
    assert feed == singles
    fired = {r[0] for r in feed}
    assert not {"diversity_strength", "diversity_gap"} <= fired


@pytest.mark.parametrize("scale", SCALES)
def test_results_survive_repartitioning(spark, scale):
    base, t = _ledger(spark, scale)
    moved, _ = _ledger(spark, scale, partitions=13)
    for build in (
        lambda L: alerts.alert_feed(L, t.alert_tiers),
        finance.day_over_day,
        lambda L: listings.review_queue(number_rows(L)),
        lambda L: listings.flagged_sample(L),
    ):
        assert sorted(map(tuple, build(base).collect())) == sorted(map(tuple, build(moved).collect()))
