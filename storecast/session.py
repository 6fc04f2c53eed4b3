"""Session helpers: reader settings and the shared work folder.

Jobs that write intermediate or versioned output need a folder every executor
can reach.  That folder is the cluster's ``spark.checkpoint.dir``; it is read
from the session and only set here when it is missing on a local session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def ensure_reader_settings(spark: SparkSession) -> None:
    """Let Parquet files with nanosecond timestamps load as epoch longs.

    Landed extracts written by pandas may carry INT64 nanosecond timestamps,
    which Spark otherwise refuses to read.  The setting is runtime-settable.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def dealt_out(df: DataFrame, column: str) -> DataFrame:
    """Rows dealt out by one column, in as many partitions as any shuffle.

    The number is given so that Spark doesn't merge partitions that are small now
    but grow in a join that follows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def join_where_dealt(spark: SparkSession) -> None:
    """Let rows dealt out by one join key stay where they are in joins on several.

    By default Spark shuffles both sides again by all keys.  The setting is
    runtime-settable and changes no results.
    """
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for job output (``spark.checkpoint.dir``).

    On a cluster the setting must exist; a machine-local folder would not be
    visible to other executors.  On a local session without the setting a
    fresh temporary folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
        )
    root = tempfile.mkdtemp(prefix="storecast-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that is built and run inside, once it has finished.

    Otherwise a job of many steps keeps the files of all of them on disk at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The DataFrame's rows, written once to the shared folder and read from there."""
    work_root(df.sparkSession)
    with shuffles_dropped(df.sparkSession):
        return df.select("*").checkpoint()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/storecast/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """As :func:`checkpointed`, as a compressed Parquet table."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# Runtime settings that suit large inputs: adaptive execution re-plans joins
# and partition counts from measured sizes and splits skewed join partitions.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


def apply_scale_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set :data:`SCALE_SETTINGS` (and any overrides) on a session."""
    for key, value in {**SCALE_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)
