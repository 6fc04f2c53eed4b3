"""Versioned tables committed through an append-only log.

Plain Parquet has no transactions, so a table that is rewritten run by run is
kept as a series of complete versions.  Each version is written to a fresh
folder; only when that write has finished is a one-row entry appended to the
table's commit log.  Readers take the highest logged version, so a run that
stops before its log entry leaves the last committed version readable, and its
partial folder is simply never referenced.  Nothing is ever deleted.

The log is itself written and read with Spark (one small JSON file per
commit), so it works on any file system Spark can write to.  One writer per
table at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("batch_key", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


class CommitLog:
    """Append-only list of committed versions of one table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/_commits"

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # anything else doesn't mean that nothing was committed
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA).limit(0)

    def latest(self) -> Row | None:
        return self.entries().orderBy(F.col("version").desc()).limit(1).first()

    def has_batch(self, batch_key: str) -> bool:
        return self.entries().where(F.col("batch_key") == batch_key).limit(1).count() > 0

    def append(self, version: int, path: str, batch_key: str | None, rows_written: int | None) -> None:
        entry = (version, path, batch_key, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows_written)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").json(self.path)


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer committed after this run read the table."""


class VersionedTable:
    """A table whose every commit is a complete new version.

    With ``partition_by`` rows with different values of these columns are kept in
    folders of their own, so one commit can publish several tables together.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.log = CommitLog(spark, root)

    def current_version(self) -> int:
        latest = self.log.latest()
        return int(latest["version"]) if latest else 0

    def read(self) -> DataFrame:
        """The last committed version; an empty table before the first commit."""
        return self.read_with_version()[0]

    def read_with_version(self) -> tuple[DataFrame, int]:
        """The last committed version and its number (0 before the first commit)."""
        latest = self.log.latest()
        if latest is None:
            # The limit tells Spark that the table is empty, so a join with it takes no shuffle.
            return self.spark.createDataFrame([], self.schema).limit(0), 0
        rows = self.spark.read.schema(self.schema).parquet(latest["path"])
        return rows.select(*self.schema.names), int(latest["version"])

    def commit(
        self,
        df: DataFrame,
        batch_key: str | None = None,
        before_commit: Callable[[str], None] | None = None,
        base_version: int | None = None,
    ) -> int:
        """Write ``df`` as the next version and log it; returns the version.

        ``before_commit`` runs after the data is written and before the log
        entry, for callers that must do more work inside the same commit.
        ``base_version`` is the version ``df`` was computed from; if another
        writer has committed since, the commit is refused.
        """
        current = self.current_version()
        if base_version is not None and current != base_version:
            raise ConcurrentCommitError(f"table moved from version {base_version} to {current}")
        version = current + 1
        path = f"{self.root}/data/v{version:010d}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(path, compression="zstd")
        if before_commit is not None:
            before_commit(path)
        written = self.spark.read.parquet(path).count()
        if base_version is not None and self.current_version() != base_version:
            raise ConcurrentCommitError(f"table moved past version {base_version} while writing")
        self.log.append(version, path, batch_key, written)
        return version
