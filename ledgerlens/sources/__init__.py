"""Reading, validating, typing and ordering raw ledger exports."""
from ledgerlens.sources.headers import accepted_files, file_headers, rejected_files
from ledgerlens.sources.ledger import load_ledger, number_rows, type_ledger, unparsed_due_dates
from ledgerlens.sources.tables import LedgerTables, read_tables

__all__ = [
    "LedgerTables",
    "accepted_files",
    "file_headers",
    "load_ledger",
    "number_rows",
    "read_tables",
    "rejected_files",
    "type_ledger",
    "unparsed_due_dates",
]
