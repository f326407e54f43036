"""The input tables of a ledger folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class LedgerTables:
    """Raw exports (one row per CSV record), the file arrivals and control figures,
    and the two small lookup tables (alert tiers and scorecard floors) of one folder.

    Each table is opened on first use, so a job that needs two tables does
    not list or read the footers of the other two.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ledger_rows")

    @cached_property
    def files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "ledger_files")

    @cached_property
    def trailers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "export_trailers")

    @cached_property
    def alert_tiers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "alert_tiers")

    @cached_property
    def scorecard_floors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "scorecard_floors")


def read_tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    """Open the ledger tables under ``data_dir`` (lazily, one by one)."""
    return LedgerTables(spark, data_dir)
