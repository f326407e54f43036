"""A twelve-row golden ledger, small enough to check by hand, sitting on the
rule boundaries. Every value is made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import LEDGER_HEADERS

HEADER = ",".join(h for h, _ in LEDGER_HEADERS[:-1])
NA = "Not Applicable"

# "~" stands for Not Applicable.
GOLDEN_CSV = HEADER + "\n" + '''\
T01,1/2/2024,2024,1,2,5000,0,20000,20000,~,~,~,~,~,~,,~,~,~,~,~,No,No,No,No,No,
T02,1/2/2024,2024,1,2,0,1000,20000,19000,Alder,Women-Owned,Yes,1/12/2024,Paid Late,No,15,Categorized,Yes,Auto-Approved,Policy,Automated,No,No,No,No,No,
T03,1/3/2024,2024,1,3,0,2000,20000,17000,Alder,Women-Owned,Yes,1/13/2024,Paid Late,No,18,Categorized,Yes,Approved,Kim,Manual,No,No,No,No,No,
T04,1/5/2024,2024,1,5,0,9000,20000,8000,Birch,Not Disclosed,No,2/9/2024,Pending,,,Categorized,No,Pending Review,Lee,Escalated,Yes,No,Yes,No,No,"Large — check, then ""pay"""
T05,1/31/2024,2024,1,31,0,500,20000,7500,Cedar,Veteran-Owned,Yes,2/10/2024,Pending,,,Categorized,~,Auto-Approved,Policy,Automated,No,No,No,No,No,
T06,02/01/2024,2024,2,1,8000,0,20000,20000,~,~,~,~,~,~,,~,~,~,~,~,No,No,No,No,No,
T07,2/1/2024,2024,2,1,0,1500,20000,18500,Alder,Women-Owned,Yes,2/11/2024,Paid On Time,Yes,5,Categorized,Yes,Auto-Approved,Policy,Automated,No,No,No,No,No,
T08,2/2/2024,2024,2,2,0,1000,20000,17500,Birch,Not Disclosed,No,2/12/2024,Paid On Time,Yes,3,Categorized,No,Auto-Approved,Policy,Automated,No,No,No,No,No,
T09,2/2/2024,2024,2,2,0,1000,20000,,Birch,Not Disclosed,No,2/12/2024,Paid On Time,Yes,3,Categorized,Yes,Pending Review,Kim,Held,Yes,No,No,No,Yes,
T10,2/7/2024,2024,2,7,0,500,20000,16000,Cedar,Veteran-Owned,Yes,2/17/2024,Pending,,,Categorized,Yes,Auto-Approved,Policy,Automated,No,No,No,No,No,
T11,2/8/2024,2024,2,8,0,3500,20000,12500,Alder,Women-Owned,Yes,2/18/2024,Pending,,,Categorized,Yes,Pending Review,Lee,Escalated,Yes,Yes,No,No,No,
T12,2/10/2024,2024,2,10,2500,0,20000,12500,~,~,~,~,~,~,,~,~,~,~,~,No,No,No,No,No,
'''

SRC = "books/2024-02/export-000.csv"
ROW_SCHEMA = "src_file string, line_no bigint, " + ", ".join(
    f"{c} string" for _, c in LEDGER_HEADERS
)
FILE_SCHEMA = "src_file string, arrived_at timestamp, header_line string, uploaded_via string"


def golden_records(csv_text: str = GOLDEN_CSV) -> list[list[str | None]]:
    """Parsed records (header excluded); ``~`` becomes Not Applicable and an
    empty field stays an empty string, as an export reader yields it."""
    reader = csv.reader(io.StringIO(csv_text))
    next(reader)
    return [[NA if v == "~" else v for v in rec] for rec in reader]


def ledger_frames(
    spark: SparkSession,
    records: list[list[str | None]] | None = None,
    header: str = "\ufeff" + HEADER,
    src: str = SRC,
) -> tuple[DataFrame, DataFrame]:
    """``ledger_rows`` and ``ledger_files`` frames for one export file."""
    records = golden_records() if records is None else records
    rows = [(src, i + 1, *rec, None) for i, rec in enumerate(records)]
    files = [(src, dt.datetime(2024, 3, 1, 9, 0), header, "owner upload")]
    return spark.createDataFrame(rows, ROW_SCHEMA), spark.createDataFrame(files, FILE_SCHEMA)


def with_changes(changes: dict[tuple[str, str], str | None]) -> list[list[str | None]]:
    """The golden records with ``(txn_id, column) -> value`` replacements."""
    cols = [c for _, c in LEDGER_HEADERS[:-1]]
    out = []
    for rec in golden_records():
        rec = list(rec)
        for (tid, col), value in changes.items():
            if rec[0] == tid:
                rec[cols.index(col)] = value
        out.append(rec)
    return out
