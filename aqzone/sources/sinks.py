"""Table and file sinks.

All sinks write with Spark's file committers into folders the caller names;
none deletes anything it did not create. Tables are Parquet; the batches of the
measurement table are partitioned by ``measured_date`` so that readers filtering on a
date range prune whole folders.

Date-partitioned writes are first rebalanced on the date: without it, every
writer task writes one file per date it holds (tasks times dates files). The
rebalance is planned by adaptive execution, which merges small partitions and
splits a date holding a large share of the rows across several writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqzone.session import store
from aqzone.sources.tables import batch_names, commit_batch, read_batches


def write_features(features: DataFrame, path: str) -> None:
    """One GeoJSON feature per line in a text folder."""
    features.select("feature").write.mode("overwrite").text(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Rows that failed a check, with the raw text that failed, for later inspection."""
    rejected.write.mode("overwrite").parquet(path)


def append_measurements(rows: DataFrame, table: str) -> str:
    """Append measurement rows as one committed batch, without deduplication; returns its name.

    Readers see the rows of all polls in ``rows`` at once (see ``sources.tables``).
    """
    return commit_batch(rows, table, ["measured_date"])


def append_missing(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append the measurement rows whose ``id`` is not in the table yet, as one committed batch.

    Repeating an append, also one that stopped half-way, adds only what is
    missing. Stored ids are read for the range of polls in ``rows`` alone. A new table
    lacks all rows, which are then written as they are computed.
    """
    if not batch_names(spark, table):
        append_measurements(rows, table)
        return
    rows = store(rows)  # read several times
    first, last = rows.agg(F.min("poll_id"), F.max("poll_id")).first()
    if first is None:
        return
    stored = read_batches(spark, table, rows.schema).where(F.col("poll_id").between(first, last))
    new = rows.join(stored.select("id"), on="id", how="left_anti").select(*rows.columns)
    if not new.isEmpty():
        append_measurements(new, table)


def merge_on_key(existing: DataFrame | None, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``incoming``, plus the rows of ``existing`` whose key it does not hold.

    Incoming rows replace the stored rows of the same key; other rows are
    inserted.
    """
    if existing is None:
        return incoming
    kept = existing.join(incoming.select(*key), on=key, how="left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def upsert_snapshot(spark: SparkSession, incoming: DataFrame, key: list[str], snapshot_in: str | None,
                    snapshot_out: str, partition_by: list[str] | None = None) -> DataFrame:
    """Merge ``incoming`` into the snapshot at ``snapshot_in`` and write a new snapshot.

    Parquet folders cannot be rewritten in place while read, so every merge
    writes a new snapshot folder; the result is read back from it.
    """
    existing = spark.read.parquet(snapshot_in) if snapshot_in else None
    merged = merge_on_key(existing, incoming, key)
    if partition_by:
        w = merged.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
    else:
        w = merged.write.mode("overwrite")
    w.parquet(snapshot_out)
    return spark.read.parquet(snapshot_out)


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def merge_into_partitions(spark: SparkSession, incoming: DataFrame, key: list[str], table: str,
                          partition_col: str = "measured_date") -> DataFrame:
    """Merge ``incoming`` into the partitioned table at ``table``, rewriting only touched partitions.

    A stored row whose key is in ``incoming`` is replaced, other incoming rows
    are inserted, and partitions that receive no incoming row and hold no
    replaced row are neither read nor written. Touched partitions are found
    from the key and partition columns alone; they are rewritten with dynamic
    partition overwrite, which stages the new files and swaps each touched
    partition in after the job commits. Incoming rows must be unique on the
    key. Rerunning a merge gives the same table.
    """
    if not _table_exists(spark, table):
        incoming.hint("rebalance", partition_col).write.mode("overwrite").partitionBy(partition_col).parquet(table)
        return spark.read.schema(incoming.schema).parquet(table)
    incoming = store(incoming)  # read several times
    stored = spark.read.schema(incoming.schema).parquet(table)
    touched = (
        incoming.select(partition_col)
        .unionByName(stored.join(incoming.select(*key), on=key, how="left_semi").select(partition_col))
        .distinct()
    )
    # Null-safe: rows without a date share one partition, which is rewritten too.
    t = touched.withColumnRenamed(partition_col, "_touched")
    existing = stored.join(t, stored[partition_col].eqNullSafe(t["_touched"]), how="left_semi")
    merged = merge_on_key(existing, incoming.select(*stored.columns), key)
    (merged.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table))
    return spark.read.schema(incoming.schema).parquet(table)
