"""Lasting tables made of committed batches.

Every append goes to a folder of its own, ``batch=<name>``, which belongs to the table from
the moment Spark marks it as finished. That is the last step of a write, so readers that use
``read_batches`` see all rows of a batch or none, whatever number of files and date folders
it has, and a write that stops half-way leaves nothing to see. Tables may be empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARK = "_SUCCESS"


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write has finished, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/{_MARK}")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def batch_names(spark: SparkSession, table: str) -> list[str]:
    """Names of the committed batches of a table."""
    return [folder.rsplit("batch=", 1)[1] for folder in finished_folders(spark, f"{table}/batch=*")]


def commit_batch(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Append ``rows`` as one batch and return its name."""
    name = uuid.uuid4().hex
    if partition_by:
        # Merges small partitions and splits large ones, for few files of even size.
        rows = rows.hint("rebalance", *partition_by)
    (rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").partitionBy(*partition_by)
     .parquet(f"{table}/batch={name}"))
    return name


def read_batches(spark: SparkSession, table: str, schema: T.StructType, names: Collection[str] | None = None) -> DataFrame:
    """Rows of the committed batches, or of those in ``names`` only."""
    folders = [f for f in finished_folders(spark, f"{table}/batch=*") if names is None or f.rsplit("batch=", 1)[1] in names]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).select(*schema.names)


def newest_snapshot(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest finished snapshot of a table that is written anew at each change."""
    done = finished_folders(spark, f"{table}/snapshot=*")
    return max(done, key=_number, default=None)


def next_snapshot(spark: SparkSession, table: str) -> str:
    """Folder for the snapshot after the newest finished one; an unfinished one there is written anew."""
    newest = newest_snapshot(spark, table)
    return f"{table}/snapshot={_number(newest) + 1 if newest else 0}"


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])
