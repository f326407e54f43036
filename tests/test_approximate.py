"""Approximate queries against their exact counterparts."""

import pytest

from ledgerlens.plans import jobs
from ledgerlens.operators import vendors
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_unique_vendors_within_five_percent(spark, scale):
    d = str(data_root() / scale)
    est = jobs.approx_unique_vendors(spark, d).collect()[0].n_estimate
    exact = jobs.unique_vendors(spark, d).collect()[0].n
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_late_rate_quantiles_fall_within_rank_bounds(spark, scale):
    d = str(data_root() / scale)
    rates = sorted(r.late_rate for r in jobs.vendor_late_stats(spark, d).collect())
    n = len(rates)
    got = jobs.late_rate_quantiles(spark, d).collect()
    assert [r.q for r in got] == list(vendors.LATE_RATE_QUANTILES)
    for r in got:
        assert r.vendors_n == n
        lo, hi = (r.q - 0.01) * n, (r.q + 0.01) * n
        ranks = [i + 1 for i, v in enumerate(rates) if v == r.late_rate]
        assert ranks, r
        # Some vendor taking this value has a rank inside the band (ties span ranks).
        assert min(ranks) - 1 <= hi and max(ranks) >= lo


def test_quantiles_empty_without_vendors(spark):
    from tests.golden import golden_records, ledger_frames
    from ledgerlens.sources.ledger import load_ledger

    recs = [r for r in golden_records() if r[0] in ("T01", "T06")]
    rows, files = ledger_frames(spark, recs)
    assert vendors.late_rate_quantiles(load_ledger(rows, files)).count() == 0
    assert vendors.approx_unique_vendors(load_ledger(rows, files)).collect()[0].n_estimate == 0.0
