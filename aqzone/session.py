"""Session helpers: table paths, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a derived dimension that is broadcast to every executor.
# The broadcast tables have narrow rows (positions with a ward id and zone name,
# or ring edges), so this keeps a broadcast to about 25 MB; beyond it the join
# is left to the planner (shuffled hash or sort-merge join).
BROADCAST_ROW_LIMIT = 500_000


# Applications whose Python workers already have this package.
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the cluster's Python workers, once per application.

    Jobs that run Python functions on workers call this, so the package need not be
    installed there. A package that itself came in an archive is there already.
    """
    sc, package = spark.sparkContext, os.path.dirname(os.path.abspath(__file__))
    if sc.applicationId not in _shipped and os.path.isdir(package):
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(), os.path.basename(package)), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def table_path(root: str, name: str) -> str:
    """Path of one stored table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables (ingest, merges, stream state) put them under this
    folder so that every executor can read them and they survive executor loss.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run of a writing job."""
    return f"{shared_dir(spark)}/aqzone/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it back.

    Used for derived tables that a job reads more than once. Unlike a cached
    table, the copy survives the loss of the executors that computed it, cuts
    the lineage, and leaves nothing registered in the session's cache.
    """
    folder = shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # Named only as a session setting; RDD checkpoints read the context's folder.
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, for tables that grow with the readings.

    They are written as Parquet, which takes a fraction of a checkpoint's room, to a work
    folder that stays.
    """
    folder = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def deal(df: DataFrame, size: int, most: int, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``keys`` to tasks of about ``most`` each, where ``size`` is the size of all of it.

    Spark would choose the tasks by compressed size. Rows that compress well then fill the
    memory of a few tasks that sort or group them; here a task needs the same however large
    the table is.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-size // most)), *keys)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``limit`` rows.

    The count runs one job over ``df`` (callers pass small derived tables, which
    are materialized first so the count is not recomputed). Larger inputs keep
    the planner's shuffled join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
