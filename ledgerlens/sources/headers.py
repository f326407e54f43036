"""Header validation of export files.

A file is usable only if its header names every required ledger column. The
check runs on the file table (one row per export file), never on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import REQUIRED_HEADERS

BOM = "\ufeff"


def header_names(header_line: str | Column) -> Column:
    """The header's column names: one leading byte-order mark dropped, split on
    commas, compared exactly afterwards (case and spaces matter)."""
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    stripped = F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.split(stripped, ",", -1)


def missing_headers(names: Column) -> Column:
    """Required headers absent from ``names``, in ledger column order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.filter(required, lambda h: ~F.array_contains(names, h))


def file_headers(files: DataFrame) -> DataFrame:
    """One row per export file with its parsed header and missing headers."""
    names = header_names("header_line")
    return files.select(
        "src_file",
        "arrived_at",
        "uploaded_via",
        names.alias("header_names"),
        missing_headers(names).alias("missing_headers"),
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """``src_file`` of every export whose header has all required columns."""
    return (
        file_headers(files)
        .where(F.size("missing_headers") == 0)
        .select("src_file")
    )


def rejected_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Exports refused at load, the required headers they lack (ledger order,
    comma separated) and how many raw rows they carried."""
    refused = (
        file_headers(files)
        .where(F.size("missing_headers") > 0)
        .select("src_file", F.array_join("missing_headers", ", ").alias("missing"))
    )
    # Row counts per file: a narrow aggregate, combined map-side before the
    # shuffle, so one huge file costs one partial count per task.
    counts = rows.groupBy("src_file").agg(F.count(F.lit(1)).alias("n_rows"))
    return refused.join(counts, "src_file", "left").select(
        "src_file", "missing", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
