"""Header validation: byte-order mark, column order, missing headers."""

import datetime as dt

from ledgerlens.config import REQUIRED_HEADERS
from ledgerlens.sources.headers import accepted_files, rejected_files
from ledgerlens.sources.ledger import load_ledger
from tests.golden import FILE_SCHEMA, HEADER, ROW_SCHEMA, golden_records

BOM = "\ufeff"


def files_frame(spark, entries):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(n, t, h, "owner upload") for n, h in entries], FILE_SCHEMA)


def test_accepts_bom_reordered_and_extra_columns(spark):
    names = HEADER.split(",")
    entries = [
        ("plain.csv", HEADER),
        ("bom.csv", BOM + HEADER),
        ("reordered.csv", ",".join(reversed(names)) + ",Spending Category,Extra"),
        ("missing.csv", HEADER.replace("Approver,", "")),
        ("double-bom.csv", BOM + BOM + HEADER),
        ("case.csv", HEADER.replace("Date,", "date,", 1)),
    ]
    got = {r.src_file for r in accepted_files(files_frame(spark, entries)).collect()}
    assert got == {"plain.csv", "bom.csv", "reordered.csv"}


def test_rejected_files_list_missing_in_ledger_order(spark):
    header = HEADER.replace("Approver,", "").replace("Vendor Name,", "")
    files = files_frame(spark, [("bad.csv", BOM + header), ("good.csv", HEADER), ("empty.csv", "")])
    rows = spark.createDataFrame(
        [("bad.csv", 1, *golden_records()[0], None), ("bad.csv", 2, *golden_records()[1], None)],
        ROW_SCHEMA,
    )
    got = {r.src_file: (r.missing, r.n_rows) for r in rejected_files(files, rows).collect()}
    assert got["bad.csv"] == ("Vendor Name, Approver", 2)
    assert got["empty.csv"] == (", ".join(REQUIRED_HEADERS), 0)
    assert "good.csv" not in got


def test_rows_of_rejected_or_unlisted_files_are_left_out(spark):
    recs = golden_records()
    rows = spark.createDataFrame(
        [("good.csv", 1, *recs[0], None), ("bad.csv", 1, *recs[1], None), ("unlisted.csv", 1, *recs[2], None)],
        ROW_SCHEMA,
    )
    files = files_frame(spark, [("good.csv", HEADER), ("bad.csv", HEADER.replace("Year,", ""))])
    assert [r.txn_id for r in load_ledger(rows, files).collect()] == ["T01"]
