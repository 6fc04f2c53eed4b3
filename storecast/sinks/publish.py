"""Publishing by rename: readers of a shared folder meet complete data or the data before it.

New data is written to a work folder beside the shared one, where no reader looks,
and moved into place when it is complete.  What it replaces is moved aside and not
deleted; the work folder's age rules decide how long it stays.  A store without
atomic renames (most object stores) copies instead, so readers may then meet a gap
of one move.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def work_folder(shared: str) -> str:
    """A new folder for one run, beside a shared folder and in the same store."""
    return f"{shared.rstrip('/')}_work/{uuid.uuid4().hex}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path.getParent())
    if files.exists(path) or not files.rename(hadoop.Path(source), path):
        raise OSError(f"{source} could not be moved to {target}")


def _exists(spark: SparkSession, target: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def publish(spark: SparkSession, prepared: Mapping[str, str], work: str) -> None:
    """Move each prepared file or folder to its target (``{prepared: target}``).

    What stood there is kept under ``work``.  If a move fails, those before it are
    undone and the error is raised.
    """
    moved: list[tuple[str, str]] = []
    try:
        for source, target in prepared.items():
            steps = [(source, target)]
            if _exists(spark, target):
                steps.insert(0, (target, f"{work}/replaced/{len(moved)}-{target.rstrip('/').rsplit('/', 1)[-1]}"))
            for step in steps:
                _rename(spark, *step)
                moved.append(step)
    except Exception:
        for source, target in reversed(moved):
            _rename(spark, target, source)
        raise
    log.info("published %s", ", ".join(prepared.values()))
