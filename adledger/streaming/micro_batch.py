"""The deployed billing job on live streams: the micro-batch charging rule.

Records of both topics arrive in one stream. A record's batch is
``floor(arrival_ms / 10000)`` of its own broker timestamp, not the time it is
processed, so results do not depend on trigger timing, and an empty 10 s
interval still breaks a run of batches. A batch is *closed* once every active
topic partition has delivered records ``lateness_ms`` past its end (see
``progress``); until then its records wait in state. Closed batches are charged exactly as the table job charges them:

* exposures: one per (sid, batch), then survivors of suppression, seeded
  with the sids that survived the last batch closed before;
* searches of the closed batches and of that last batch each meet the
  survivors of their own batch and the next.

State handed from one micro-batch to the next (snapshots, see
``SnapshotStore``): the last closed batch's number and its surviving sids;
parsed searches of that batch and of the batches still open (one table);
parsed exposures of open batches; each topic partition's latest arrival time.
Open batches span ``lateness_ms`` and the lag of the slowest active partition.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.batches import assign_batch, dedup_in_batch, suppress_repeats, visible_batches
from adledger.operators.ingest import parse_exposures, parse_searches, quarantine, well_formed, with_fields
from adledger.functions import floor_div
from adledger.schema import (
    BATCH_MS,
    CHARGE_COLUMNS,
    CHARGE_SCHEMA,
    EXPOSE_TOPIC,
    SEARCH_COLUMNS,
    SEARCH_SCHEMA,
    SEARCH_TOPIC,
    with_field,
)
from adledger.session import checkpoint_dir
from adledger.sources.topics import kafka_lines
from adledger.streaming.progress import IDLE_MS, PROGRESS_SCHEMA, advance, frontier
from adledger.streaming.sinks import ChargeTopic
from adledger.streaming.sources import canonical_topics, read_kafka
from adledger.streaming.rollups import BatchMetrics
from adledger.streaming.store import Resumable

KEEP = ("partition", "offset", "arrival_ms")
PENDING_SEARCH_SCHEMA = with_field(SEARCH_SCHEMA, "batch", T.LongType())
PENDING_EXPOSE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("sid", T.StringType()),
        T.StructField("expose_ts", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
SURVIVOR_SCHEMA = T.StructType([T.StructField("sid", T.StringType()), T.StructField("batch", T.LongType())])
META_SCHEMA = T.StructType([T.StructField("last_closed", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
LATE_ARRIVAL = "late_arrival"
#: The first batch waits for partitions not seen yet, for this many times the lateness.
STARTUP_LATENESS = 6

ChargeConsumer = Callable[[DataFrame, int], None]


class MicroBatchCharging(Resumable):
    """``foreachBatch`` handler charging closed arrival batches.

    ``sinks`` receive each micro-batch's charges (``write(charges, epoch)``);
    ``consumers`` are further callables of ``(charges, epoch)``, such as
    running totals. ``quarantine_path`` receives strict-field failures and
    records arriving after their batch was closed. A partition is waited for
    until it has delivered nothing for ``idle_ms`` of the others' arrival time.
    ``metrics`` receives the size and duration of each micro-batch.
    """

    def __init__(
        self,
        state_root: str,
        sinks: Sequence,
        quarantine_path: str | None = None,
        consumers: Sequence[ChargeConsumer] = (),
        batch_ms: int = BATCH_MS,
        window_batches: int = 2,
        lateness_ms: int = BATCH_MS,
        idle_ms: int = IDLE_MS,
        metrics: BatchMetrics | None = None,
    ):
        self.state_root = state_root
        self.sinks = list(sinks)
        self.quarantine_path = quarantine_path
        self.consumers = list(consumers)
        self.batch_ms = batch_ms
        self.window_batches = window_batches
        self.lateness_ms = lateness_ms
        self.idle_ms = idle_ms
        self.metrics = metrics

    def __call__(self, records: DataFrame, epoch: int) -> None:
        self.process(records, epoch)

    def _parse_lines(self, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        fielded = well_formed(with_fields(lines))
        searches = parse_searches(fielded.where(F.col("topic") == SEARCH_TOPIC), keep=KEEP)
        searches = assign_batch(searches.where(F.col("bid").isNotNull()), batch_ms=self.batch_ms)
        exposures = parse_exposures(fielded.where(F.col("topic") == EXPOSE_TOPIC), keep=KEEP)
        exposures = assign_batch(exposures.where(F.col("expose_ts").isNotNull()), batch_ms=self.batch_ms)
        bad = quarantine(fielded)
        return searches, exposures, bad

    def process(self, records: DataFrame, epoch: int, final: bool = False) -> None:
        spark, began = records.sparkSession, time.monotonic()
        store = self.store(spark)
        prev = epoch - 1 if epoch > 0 else None
        meta = store.read("meta", prev, META_SCHEMA).first() if prev is not None else None
        last_closed = meta["last_closed"] if meta else None

        lines = kafka_lines(records).persist()
        searches, exposures, bad = self._parse_lines(lines)
        marks = advance(store.read("progress", prev, PROGRESS_SCHEMA), lines)
        passed = frontier(marks, STARTUP_LATENESS * self.lateness_ms, self.idle_ms)

        # Records of batches already closed can no longer be charged.
        if last_closed is None:
            fresh_s, fresh_e = searches, exposures
            late = None
        else:
            fresh_s = searches.where(F.col("batch") > last_closed)
            fresh_e = exposures.where(F.col("batch") > last_closed)
            late = lines.where(floor_div("arrival_ms", self.batch_ms) <= last_closed).select(
                "topic", "partition", "offset", "line", F.lit(LATE_ARRIVAL).alias("reason")
            )
        kept_s = store.read("searches", prev, PENDING_SEARCH_SCHEMA)
        if last_closed is None:
            last_searches, pend_s = kept_s.where(F.lit(False)), kept_s.unionByName(fresh_s).distinct()
        else:
            last_searches = kept_s.where(F.col("batch") == last_closed)
            pend_s = kept_s.where(F.col("batch") > last_closed).unionByName(fresh_s).distinct()
        pend_s = pend_s.persist()
        pend_e = (
            store.read("pending_exposures", prev, PENDING_EXPOSE_SCHEMA)
            .unionByName(fresh_e)
            .distinct()
            .persist()
        )
        # A batch closes once every active partition is lateness_ms past its end.
        if final:
            top = pend_s.select("batch").unionByName(pend_e.select("batch")).agg(F.max("batch")).first()[0]
            close_through = top if top is not None else last_closed
        elif passed is None:
            close_through = last_closed
        else:
            close_through = (passed - self.lateness_ms) // self.batch_ms - 1

        progressed = close_through is not None and (last_closed is None or close_through > last_closed)
        survivors_prev = store.read("survivors", prev, SURVIVOR_SCHEMA)
        if progressed:
            closed_s = pend_s.where(F.col("batch") <= close_through).unionByName(last_searches)
            closed_e = pend_e.where(F.col("batch") <= close_through)
            # The last closed batch's survivors seed the suppression runs; they
            # are dropped from the result, having been charged already.
            seeds = survivors_prev.select("sid", "batch", F.lit(None).cast("long").alias("expose_ts"))
            deduped = dedup_in_batch(closed_e.select("sid", "batch", "expose_ts")).drop("exposures")
            kept = suppress_repeats(deduped.unionByName(seeds))
            if last_closed is not None:
                kept = kept.where(F.col("batch") > last_closed)
            kept = kept.persist()
            visible = visible_batches(kept, self.window_batches).withColumnRenamed("batch", "_expose_batch")
            charges = (
                closed_s.select(*SEARCH_COLUMNS, F.col("batch").alias("search_batch"))
                .join(visible, ["sid", "search_batch"], "inner")
                .select(*CHARGE_COLUMNS, F.col("_expose_batch").alias("batch"))
            )
            new_searches = pend_s.where(F.col("batch") >= close_through)
            new_survivors = kept.where(F.col("batch") == close_through).select("sid", "batch")
            new_pend_e = pend_e.where(F.col("batch") > close_through)
            new_last = close_through
        else:
            kept = None
            charges = spark.createDataFrame([], with_field(CHARGE_SCHEMA, "batch", T.LongType()))
            new_searches = last_searches.unionByName(pend_s)
            new_survivors = survivors_prev
            new_pend_e, new_last = pend_e, last_closed

        charges = charges.persist()
        for sink in self.sinks:
            sink.write(charges.drop("batch"), epoch)
        for consumer in self.consumers:
            consumer(charges, epoch)
        if self.quarantine_path is not None:
            q = bad.select(*QUARANTINE_SCHEMA.fieldNames())
            if late is not None:
                q = q.unionByName(late)
            q.distinct().write.mode("overwrite").parquet(
                os.path.join(self.quarantine_path, f"epoch={epoch}")
            )

        store.write(new_searches, "searches", epoch)
        store.write(new_pend_e, "pending_exposures", epoch)
        store.write(new_survivors, "survivors", epoch)
        store.write(spark.createDataFrame(marks, PROGRESS_SCHEMA), "progress", epoch)
        store.write(spark.createDataFrame([(new_last,)], META_SCHEMA), "meta", epoch)
        if self.metrics is not None:
            closed = 0
            if progressed:
                earliest = pend_s.select("batch").unionByName(pend_e.select("batch")).agg(F.min("batch")).first()[0]
                before = last_closed if last_closed is not None else min(earliest, close_through + 1) - 1
                closed = close_through - before
            self.metrics.write(spark, epoch, lines.count(), closed, charges.count(), time.monotonic() - began)
        for df in (charges, lines, pend_s, pend_e):
            df.unpersist()
        if kept is not None:
            kept.unpersist()
        self.close_epoch(spark, epoch)

    def drain(self, spark: SparkSession, schema: T.StructType) -> None:
        """Close every open batch (end of a finite replay); run after the query stops."""
        self.process(spark.createDataFrame([], schema), self.next_epoch(spark), final=True)


def run_micro_batch_charging(
    records: DataFrame,
    checkpoint: str,
    sinks: Sequence,
    consumers: Sequence[ChargeConsumer] = (),
    trigger: dict | None = None,
    lateness_ms: int = BATCH_MS,
    query_name: str | None = None,
    metrics: BatchMetrics | None = None,
) -> tuple:
    """Start the charging query over a Kafka-shaped record stream.

    State snapshots and the quarantine live under ``checkpoint``. Returns the
    ``StreamingQuery`` and the handler (for ``drain`` after a finite replay).
    """
    handler = MicroBatchCharging(
        state_root=os.path.join(checkpoint, "state"),
        sinks=sinks,
        quarantine_path=os.path.join(checkpoint, "quarantine"),
        consumers=consumers,
        lateness_ms=lateness_ms,
        metrics=metrics,
    )
    writer = records.writeStream.foreachBatch(handler).option("checkpointLocation", os.path.join(checkpoint, "query"))
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(), handler


def start_micro_batch_charging(
    spark: SparkSession,
    servers: str,
    search_topic: str,
    expose_topic: str,
    charge_topic: str,
    checkpoint: str | None = None,
    lateness_ms: int = BATCH_MS,
    consumers: Sequence[ChargeConsumer] = (),
    source_options: dict[str, str] | None = None,
    sink_options: dict[str, str] | None = None,
):
    """The live job: subscribe to both topics, publish charge lines to ``charge_topic``.

    ``checkpoint`` defaults to a folder under the session's shared
    ``spark.checkpoint.dir``. ``consumers`` receive the charges as well, such as
    running totals (see ``rollups``). ``source_options`` and ``sink_options`` go to
    Spark's Kafka connector: security settings (``kafka.security.protocol``) or
    read limits (``maxOffsetsPerTrigger``).
    """
    checkpoint = checkpoint or os.path.join(checkpoint_dir(spark), "micro_batch_charging")
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    return run_micro_batch_charging(records, checkpoint, [ChargeTopic(servers, charge_topic, sink_options)], consumers,
                                    lateness_ms=lateness_ms)
