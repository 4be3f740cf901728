"""Tables that jobs read, and intermediate tables they keep in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Tables stored inside each open ``temporary_tables`` block.
_passing: list[list[tuple[SparkSession, str]]] = []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    It is the session's ``spark.checkpoint.dir``. A local session without one
    gets a new temporary folder; any other session must name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when it ends, except those to keep."""
    _passing.append([])
    try:
        yield
    finally:
        for spark, path in _passing.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(frame: DataFrame, keep: bool = False) -> DataFrame:
    """Write ``frame`` to shared storage and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before, and a later join shuffles the table anew, which lets adaptive
    execution split hot keys. Once it is written, the shuffle files behind it serve
    nothing and are deleted. ``keep`` lets the table outlive ``temporary_tables``.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    if _passing and not keep:
        _passing[-1].append((spark, path))
    before = spark.conf.get(CLEANUP_SETTING, "false")
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP_SETTING, before)
    return spark.read.schema(frame.schema).parquet(path)
