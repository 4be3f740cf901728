"""The documented billing rule on live streams, with event-time watermarks.

Each distinct search row is charged once, at its earliest exposure within 20
s after the search, counting only records that are on time: a record's event
time must be at least the greatest event time of its topic among records that
arrived earlier, minus the allowed lateness (20 s). Records failing a strict
field, and records whose event time is implausibly far from their arrival
(defaulted zeros, times in seconds, clock errors) are quarantined before the
watermark sees them, so they can neither match nor push it forward.

Records wait in state until every active topic partition has passed their
arrival time (see ``progress``), so a partition that is read more slowly than
others is judged against earlier arrivals only.

Per micro-batch, with ``Ws``/``We`` the search/exposure watermarks' bases
(greatest event times seen):

* on-time searches join the pending ones, on-time exposures the retained
  ones, and the time-bucketed window finds each search's earliest exposure;
* a search is final once ``We - lateness > ts + horizon``: no exposure still
  on time can fall in its interval. Final matched rows are emitted, once;
  final unmatched rows are dropped; the rest stay pending;
* exposures are kept only while some pending or future on-time search could
  reach them: ``expose_ts >= min(We - lateness - horizon, Ws - lateness)``;
* emitted rows are remembered while an on-time copy could still arrive
  (``ts >= Ws - lateness``), so a redelivered search is not charged twice.

All state is bounded by the watermarks and the lag of the slowest active
partition, not by the history of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.horizon import earliest_exposure_within_horizon
from adledger.operators.watermark import flag_on_time, parsed_events, topic_maxima
from adledger.schema import (
    CHARGE_COLUMNS,
    EXPOSE_TOPIC,
    HORIZON_MS,
    KAFKA_SCHEMA,
    SEARCH_COLUMNS,
    SEARCH_FIELDS,
    SEARCH_TOPIC,
)
from adledger.session import checkpoint_dir
from adledger.streaming.progress import IDLE_MS, PROGRESS_SCHEMA, advance, frontier
from adledger.streaming.sinks import ChargeTopic
from adledger.streaming.sources import canonical_topics, read_kafka
from adledger.streaming.store import Resumable

ROW_SCHEMA = T.StructType([T.StructField(f.name, f.dtype) for f in SEARCH_FIELDS])
EXPOSURE_SCHEMA = T.StructType([T.StructField("sid", T.StringType()), T.StructField("expose_ts", T.LongType())])
MAXIMA_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("max_event_ms", T.LongType())])


class EventTimeCharging(Resumable):
    """``foreachBatch`` handler of the documented rule (see module docstring)."""

    def __init__(self, state_root: str, sinks: Sequence, quarantine_path: str | None = None,
                 lateness_ms: int = HORIZON_MS, horizon_ms: int = HORIZON_MS, idle_ms: int = IDLE_MS):
        self.state_root = state_root
        self.sinks = list(sinks)
        self.quarantine_path = quarantine_path
        self.lateness_ms = lateness_ms
        self.horizon_ms = horizon_ms
        self.idle_ms = idle_ms

    def __call__(self, records: DataFrame, epoch: int) -> None:
        self.process(records, epoch)

    def process(self, records: DataFrame, epoch: int, final: bool = False) -> None:
        spark = records.sparkSession
        store = self.store(spark)
        prev = epoch - 1 if epoch > 0 else None
        maxima = store.read("maxima", prev, MAXIMA_SCHEMA).persist()

        # Every branch below reads this micro-batch; keep it rather than fetch
        # it from the source again for each.
        arrived = records.select(KAFKA_SCHEMA.fieldNames()).persist()
        waiting = store.read("waiting", prev, KAFKA_SCHEMA).unionByName(arrived).persist()
        arrival = F.unix_millis("timestamp")
        progress = advance(store.read("progress", prev, PROGRESS_SCHEMA), arrived.select("topic", "partition", arrival.alias("arrival_ms")))
        passed = frontier(progress, self.idle_ms, self.idle_ms)
        # A partition may still deliver records that arrived at its latest time.
        if final:
            early = F.lit(False)
        elif passed is None:
            early = arrival.isNotNull()
        else:
            early = F.coalesce(arrival >= passed, F.lit(False))
        records = waiting.where(~early)
        searches, exposures, bad = parsed_events(records)
        # One row per parsed record, its typed payload carried along, parsed
        # once for the several passes below.
        cols = ["topic", "event_ms", "arrival_ms"]
        events = (
            searches.select(*cols, F.struct(*SEARCH_COLUMNS).alias("_search"), F.lit(None).cast("string").alias("_sid"))
            .unionByName(exposures.select(*cols, F.lit(None).cast(ROW_SCHEMA).alias("_search"),
                                          F.col("sid").alias("_sid")))
            .persist()
        )
        flagged = flag_on_time(events, self.lateness_ms, maxima).where("on_time").persist()
        on_time_s = flagged.where(F.col("topic") == SEARCH_TOPIC).select("_search.*")
        on_time_e = flagged.where(F.col("topic") == EXPOSE_TOPIC).select(
            F.col("_sid").alias("sid"), F.col("event_ms").alias("expose_ts")
        )
        new_maxima = topic_maxima(events, maxima).persist()
        marks = {r["topic"]: r["max_event_ms"] for r in new_maxima.collect()}
        ws, we = marks.get(SEARCH_TOPIC), marks.get(EXPOSE_TOPIC)

        emitted = store.read("emitted", prev, ROW_SCHEMA)
        pending = (
            store.read("pending_searches", prev, ROW_SCHEMA)
            .unionByName(on_time_s.join(emitted, list(SEARCH_COLUMNS), "left_anti"))
            .distinct()
            .persist()
        )
        kept_e = store.read("exposures", prev, EXPOSURE_SCHEMA).unionByName(on_time_e).persist()
        matched = earliest_exposure_within_horizon(pending, kept_e, list(SEARCH_COLUMNS), self.horizon_ms)

        if final:
            done = F.lit(True)
        elif we is None:
            done = F.lit(False)
        else:
            done = F.col("ts").cast("decimal(21,0)") + self.horizon_ms < we - self.lateness_ms
        charges = matched.where(done).select(*CHARGE_COLUMNS).persist()
        for sink in self.sinks:
            sink.write(charges, epoch)
        if self.quarantine_path is not None:
            bad.distinct().write.mode("overwrite").parquet(
                os.path.join(self.quarantine_path, f"epoch={epoch}")
            )

        still_pending = pending.where(~done)
        if final or we is None or ws is None:
            # Until both topics have been seen, any exposure may still meet its search.
            retained = kept_e
        else:
            keep_from = min(we - self.lateness_ms - self.horizon_ms, ws - self.lateness_ms)
            retained = kept_e.where(F.col("expose_ts") >= keep_from)
        remembered = emitted.unionByName(charges.select(*SEARCH_COLUMNS))
        if ws is not None:
            remembered = remembered.where(F.col("ts").cast("decimal(21,0)") >= ws - self.lateness_ms)

        store.write(still_pending, "pending_searches", epoch)
        store.write(retained, "exposures", epoch)
        store.write(remembered, "emitted", epoch)
        store.write(new_maxima, "maxima", epoch)
        store.write(waiting.where(early), "waiting", epoch)
        store.write(spark.createDataFrame(progress, PROGRESS_SCHEMA), "progress", epoch)
        for df in (charges, kept_e, pending, flagged, new_maxima, maxima, events, waiting, arrived):
            df.unpersist()
        self.close_epoch(spark, epoch)

    def drain(self, spark: SparkSession, schema: T.StructType) -> None:
        """Emit every pending match (end of a finite replay); run after the query stops."""
        self.process(spark.createDataFrame([], schema), self.next_epoch(spark), final=True)


def run_event_time_charging(records: DataFrame, checkpoint: str, sinks: Sequence, trigger: dict | None = None,
                            lateness_ms: int = HORIZON_MS):
    """Start the documented-rule charging query; returns (query, handler)."""
    handler = EventTimeCharging(
        os.path.join(checkpoint, "state"), sinks, os.path.join(checkpoint, "quarantine"), lateness_ms
    )
    query = (
        records.writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(checkpoint, "query"))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
    return query, handler


def start_event_time_charging(spark: SparkSession, servers: str, search_topic: str, expose_topic: str,
                              charge_topic: str, checkpoint: str | None = None, lateness_ms: int = HORIZON_MS,
                              source_options: dict[str, str] | None = None, sink_options: dict[str, str] | None = None):
    """The live job: subscribe to both topics, publish charge lines to ``charge_topic``.

    ``checkpoint`` defaults to a folder under the session's shared
    ``spark.checkpoint.dir``; the options go to Spark's Kafka connector.
    """
    checkpoint = checkpoint or os.path.join(checkpoint_dir(spark), "event_time_charging")
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    return run_event_time_charging(records, checkpoint, [ChargeTopic(servers, charge_topic, sink_options)], lateness_ms=lateness_ms)

