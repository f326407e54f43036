"""Where jobs write: the session's warehouse and checkpoint folders.

Both come from the session configuration, which on a cluster names shared
storage; nothing here invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; when unset, a folder under the
    warehouse (shared storage on a cluster)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_dir(spark)}/_checkpoints"


def write_new(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), view: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder below ``path`` and read it from there.

    Earlier results stay as they are, so a failed run loses nothing. Only after
    success is the catalog view ``view``, if named, pointed to the new folder.
    """
    spark, folder = df.sparkSession, f"{path}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder)
    result = spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    if view:
        if partition_by and result.isEmpty():
            # No partition, no file: one empty file states the columns.
            folder += "-empty"
            spark.createDataFrame([], df.schema).coalesce(1).write.parquet(folder)
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in df.schema)
        spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT {columns} FROM parquet.`{folder}`")
    return result


@contextmanager
def unsorted_writes(spark: SparkSession, most: int = 48) -> Iterator[None]:
    """Inside, a task that writes to partitions keeps up to ``most`` files open instead
    of sorting its rows first, which may spill."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    former = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, former)


def intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to a new table below the checkpoint folder and read it
    from there: later steps don't repeat it, nor does a lost executor."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
