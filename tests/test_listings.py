"""Listings of a small ledger with known values."""

import pytest

from ledgerlens.operators import listings
from ledgerlens.sources.ledger import load_ledger, number_rows
from tests.golden import HEADER, golden_records, ledger_frames, with_changes

COLUMN = {name: i for i, name in enumerate(HEADER.split(","))}


def test_duplicates_are_found_by_value_not_by_flag(spark):
    # T08 and T09 share vendor, amount and date; only T09 carries the flag.
    # T05 is given the flag without a match.
    changes = {("T05", "duplicate_flag"): "Yes"}
    ledger = load_ledger(*ledger_frames(spark, with_changes(changes)))
    found = sorted((r.txn_id, r.duplicate_flag, r.group_n, r.first_row_seq) for r in listings.duplicate_candidates(ledger).collect())
    assert found == [("T08", "No", 2, 8), ("T09", "Yes", 2, 8)]


def test_positions_count_rows_that_are_not_listed(spark):
    rows, files = ledger_frames(spark, golden_records())
    ledger = load_ledger(rows, files)
    for listing in (listings.missing_receipts, listings.review_queue, listings.compliance_gaps, listings.late_payments):
        assert sorted(listing(ledger).collect()) == sorted(listing(number_rows(ledger)).collect())
