"""Running totals over streamed charges, kept as keyed tables.

Each consumer receives one micro-batch's charges, aggregates them by its key
and merges the result into the totals of the previous micro-batch: new keys
are inserted, existing ones added to. The merged table is written as that
micro-batch's snapshot, so a retried batch recomputes from the same previous
snapshot and is never added twice; the latest snapshot is the current table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.time import truncate_ms
from adledger.streaming.store import Resumable, SnapshotStore

MINUTE_MS = 60_000


class KeyedTotals(Resumable):
    """Charges and bid totals per key, merged after every micro-batch."""

    def __init__(self, root: str, name: str, key: str, key_type: T.DataType, key_expr):
        self.state_root = root
        self.name = name
        self.finished = f"{name}_finished"
        self.key = key
        self.schema = T.StructType(
            [
                T.StructField(key, key_type),
                T.StructField("charges", T.LongType()),
                T.StructField("bid_total", T.LongType()),
            ]
        )
        self.key_expr = key_expr

    def __call__(self, charges: DataFrame, epoch: int) -> None:
        store = self.store(charges.sparkSession)
        previous = store.read(self.name, epoch - 1 if epoch > 0 else None, self.schema)
        batch = charges.groupBy(self.key_expr().alias(self.key)).agg(
            F.count(F.lit(1)).alias("charges"), F.sum(F.col("bid").cast("decimal(38,0)")).alias("bid_total")
        )
        merged = (
            previous.select(self.key, "charges", F.col("bid_total").cast("decimal(38,0)").alias("bid_total"))
            .unionByName(batch)
            .groupBy(self.key)
            .agg(F.sum("charges").alias("charges"), F.sum("bid_total").cast("long").alias("bid_total"))
        )
        store.write(merged, self.name, epoch)
        self.close_epoch(charges.sparkSession, epoch)

    def table(self, spark: SparkSession, epoch: int | None = None) -> DataFrame:
        """The totals after micro-batch ``epoch`` (default: the last one), with ``spend``."""
        epoch = self.last_epoch(spark) if epoch is None else epoch
        return (
            self.store(spark)
            .read(self.name, epoch, self.schema)
            .withColumn("spend", (F.col("bid_total").cast("decimal(38,0)") / 1000).cast("double"))
        )


def _minute():
    return truncate_ms("expose_ts", MINUTE_MS)


def minute_totals(root: str) -> KeyedTotals:
    """Per UTC minute of exposure time."""
    return KeyedTotals(os.path.join(root, "totals"), "per_minute", "minute", T.TimestampType(), _minute)


def plan_totals(root: str) -> KeyedTotals:
    """Per campaign (plan), for budget monitoring."""
    return KeyedTotals(os.path.join(root, "totals"), "per_plan", "plan_id", T.IntegerType(), lambda: F.col("plan_id"))


#: The live job closes an arrival batch every so many milliseconds and must keep up.
BUDGET_MS = 10_000
METRICS_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in ("records", "batches_closed", "charges", "wall_ms")])


class BatchMetrics:
    """Size and duration of every micro-batch, one small row each; a retried one replaces its row."""

    def __init__(self, root: str, name: str = "batch_metrics"):
        self.root = root
        self.name = name

    def write(self, spark: SparkSession, epoch: int, records: int, batches_closed: int, charges: int, seconds: float) -> None:
        row = spark.createDataFrame([(records, batches_closed, charges, round(1000 * seconds))], METRICS_SCHEMA)
        SnapshotStore(spark, self.root).write(row.coalesce(1), self.name, epoch)

    def table(self, spark: SparkSession, budget_ms: int = BUDGET_MS) -> DataFrame:
        """``epoch``, the metrics, and whether the micro-batch took no longer than ``budget_ms``."""
        rows = SnapshotStore(spark, self.root).read_all(self.name, METRICS_SCHEMA)
        return rows.select("epoch", *METRICS_SCHEMA.fieldNames(), (F.col("wall_ms") <= budget_ms).alias("within_budget"))
