"""Release the budget held for ads that were selected but not shown in time.

A search row is decided once its wait is over: ``release_ms`` is the arrival of its
first record plus the wait. If no exposure of its sid within 20 s after the search
has arrived by then, the row is released. A release is final.

Time is the records' own arrival, followed by a Spark watermark, so a replay decides
as the live job did. State is kept as in the charge ledger: searches and exposures
meet in groups of a minute of event time and a share of the sids, and Spark wakes a group
when its next wait is over. What was decided stays in the state, so that repeated
records release nothing again; it grows with the history.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adledger.functions import floor_div
from adledger.schema import HORIZON_MS, SEARCH_COLUMNS
from adledger.session import checkpoint_dir
from adledger.streaming.ledger import SEARCH, SPAN_MS, STATE, ledger_rows, packed, row_hash, start_quarantine, take_in, unpacked
from adledger.streaming.sinks import SearchTopic
from adledger.streaming.sources import canonical_topics, read_kafka

#: The deadline of an exposure, and as much again for its record to arrive.
WAIT_MS = 2 * HORIZON_MS
#: How far one topic partition may lag behind the others.
LAG_MS = 60_000
RELEASE_SCHEMA = T.StructType([T.StructField("release_ms", T.LongType()), *SEARCH.fields])


def decide(wait_ms: int, horizon_ms: int):
    """The stateful function that releases the searches of one group."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
        exposures, waiting, done = unpacked(state)
        if not state.hasTimedOut:
            take_in(frames, exposures, waiting, done)
        now, rows, later = state.getCurrentWatermarkMs(), [], []
        for sid, searches in waiting.items():
            over = [(line, ts, arrival + wait_ms) for line, (ts, arrival) in searches.items() if arrival + wait_ms < now]
            arrivals = exposures.get(sid, {})
            times = sorted(arrivals) if over else []
            for line, ts, release in over:
                inside = range(bisect_left(times, ts), bisect_right(times, ts + horizon_ms))
                if not any(arrivals[times[i]] <= release for i in inside):
                    rows.append((release, line))
                done[row_hash(line)] = None
                del searches[line]
            later += [arrival for _, arrival in searches.values()]
        state.update(packed(exposures, waiting, done))
        if later:
            state.setTimeoutTimestamp(min(later) + wait_ms + 1)
        yield pd.DataFrame(rows, columns=["release_ms", "line"])

    return update


def released_searches(records: DataFrame, wait_ms: int = WAIT_MS, horizon_ms: int = HORIZON_MS, lag_ms: int = LAG_MS) -> DataFrame:
    """Released search rows of a Kafka-shaped record stream: ``release_ms`` and the search columns.

    A row is released when a record has arrived ``lag_ms`` after its wait was over.
    Records more than ``lag_ms`` behind the latest one are not read; Spark counts
    them in the query's progress. An empty line on either topic only moves the
    clock on, which releases the last rows before a silence.
    """
    ticks = records.where("value is null or length(value) = 0").select(F.unix_millis("timestamp").alias("batch"))
    ticks = ticks.select(floor_div("batch", SPAN_MS).alias("bucket"), F.lit(0).cast("long").alias("part"), F.col("batch").alias("ts"), "batch")
    rows = ledger_rows(records, batch_ms=1, horizon_ms=horizon_ms).unionByName(ticks, allowMissingColumns=True)
    timed = rows.withColumn("arrived", F.timestamp_millis("batch")).withWatermark("arrived", f"{lag_ms} milliseconds")
    released = timed.groupBy("bucket", "part").applyInPandasWithState(
        decide(wait_ms, horizon_ms), "release_ms long, line string", STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return released.select("release_ms", F.from_json("line", SEARCH).alias("row")).select("release_ms", "row.*")


class ReleaseTable:
    """Released search rows as Parquet, one folder per micro-batch; a retried one replaces its folder."""

    def __init__(self, path: str):
        self.path = path

    def write(self, released: DataFrame, epoch: int) -> None:
        released.select("release_ms", *SEARCH_COLUMNS).write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={epoch}"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RELEASE_SCHEMA).parquet(self.path).select("release_ms", *SEARCH_COLUMNS)


def run_releases(records: DataFrame, checkpoint: str, sinks: Sequence, trigger: dict | None = None, **options) -> tuple:
    """Start the release query and the query that lists records failing a strict field; returns both.

    ``sinks`` receive each micro-batch's released rows; ``options`` go to ``released_searches``.
    """
    trigger = trigger or {"processingTime": "10 seconds"}

    def deliver(released: DataFrame, epoch: int) -> None:
        released = released.persist()
        for sink in sinks:
            sink.write(released, epoch)
        released.unpersist()

    query = released_searches(records, **options).writeStream.foreachBatch(deliver).option("checkpointLocation", os.path.join(checkpoint, "query"))
    return query.trigger(**trigger).start(), start_quarantine(records, checkpoint, trigger)


def start_releases(spark: SparkSession, servers: str, search_topic: str, expose_topic: str, release_topic: str,
                   checkpoint: str | None = None, source_options: dict[str, str] | None = None,
                   sink_options: dict[str, str] | None = None, **options) -> tuple:
    """The live job: subscribe to both topics, publish each released search as a 20-field line.

    ``checkpoint`` defaults to a folder under the session's shared ``spark.checkpoint.dir``.
    """
    checkpoint = checkpoint or os.path.join(checkpoint_dir(spark), "releases")
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    sinks = [ReleaseTable(os.path.join(checkpoint, "released")), SearchTopic(servers, release_topic, sink_options)]
    return run_releases(records, checkpoint, sinks, **options)
