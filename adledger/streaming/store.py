"""Versioned Parquet snapshots of streaming state, one folder per micro-batch."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adledger.schema import with_field


FINISHED = "finished"


class SnapshotStore:
    """``<root>/<name>/epoch=<n>`` folders written by micro-batch ``n``.

    Writing overwrites the batch's own folder, so a retried batch replaces
    what its failed attempt may have left. Reading a snapshot re-reads files,
    which also cuts the lineage that would otherwise grow batch after batch.
    ``prune`` removes only snapshots this store wrote itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[tuple[str, int]] = set()

    def path(self, name: str, epoch: int) -> str:
        return os.path.join(self.root, name, f"epoch={epoch}")

    def write(self, df: DataFrame, name: str, epoch: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, epoch))
        self._written.add((name, epoch))

    def read(self, name: str, epoch: int | None, schema: T.StructType) -> DataFrame:
        if epoch is None or epoch < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, epoch))

    def read_all(self, name: str, schema: T.StructType) -> DataFrame:
        """Every snapshot of ``name``, with its ``epoch`` column."""
        return self.spark.read.schema(with_field(schema, "epoch", T.LongType())).parquet(os.path.join(self.root, name))

    def finish(self, epoch: int, name: str = FINISHED) -> None:
        """Mark micro-batch ``epoch`` as finished; called after its last snapshot is written."""
        files, path = self._files(self.path(name, epoch))
        files.create(path, True).close()
        self._written.add((name, epoch))

    def last_finished(self, name: str = FINISHED) -> int | None:
        """The micro-batch that was finished last, by this or an earlier run; None before the first."""
        files, path = self._files(os.path.join(self.root, name))
        if not files.exists(path):
            return None
        marks = [(f.getModificationTime(), int(f.getPath().getName().partition("=")[2])) for f in files.listStatus(path)]
        return max(marks)[1] if marks else None

    def prune(self, before: int) -> None:
        """Delete this store's own snapshots older than ``before``."""
        for name, epoch in sorted(self._written):
            if epoch < before:
                files, path = self._files(self.path(name, epoch))
                files.delete(path, True)
                self._written.discard((name, epoch))

    def _files(self, path: str):
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path


class Resumable:
    """A micro-batch handler whose state lies in one store for as long as it lives.

    The store knows what this run wrote, so old snapshots are deleted as new ones
    come. ``last_epoch`` is read from the state folder, so a restarted handler goes
    on where the last one stopped.
    """

    state_root: str
    finished = FINISHED
    _store: SnapshotStore | None = None

    def store(self, spark: SparkSession) -> SnapshotStore:
        if self._store is None:
            self._store = SnapshotStore(spark, self.state_root)
        self._store.spark = spark
        return self._store

    def last_epoch(self, spark: SparkSession) -> int | None:
        return self.store(spark).last_finished(self.finished)

    def close_epoch(self, spark: SparkSession, epoch: int) -> None:
        """Mark the micro-batch as finished and delete what no retry needs any more."""
        store = self.store(spark)
        store.finish(epoch, self.finished)
        store.prune(before=epoch - 1)

    def next_epoch(self, spark: SparkSession) -> int:
        last = self.last_epoch(spark)
        return 0 if last is None else last + 1
