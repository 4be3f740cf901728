"""The documented billing rule on live streams without losing late records.

Each distinct search row is charged once, as soon as it and an exposure of its sid
within 20 s after it have arrived, in either order and however late. Nothing is
judged by a watermark, and a charge is final: later records neither repeat nor
change it.

Searches and exposures of one minute of event time meet in groups of Spark's keyed
streaming state, where an exposure soon after its start also stands in the group
before. The sids of a minute are dealt out to a fixed number of groups: Spark calls Python once for
each group with news, which costs more than the few records of one sid. A group
remembers the exposure times it has seen, the searches not yet charged, and a hash of
each one that was. Its size is bounded by the traffic of a minute, so a sid that many
exposures share is spread over its groups, and only late records touch old groups. The
state as a whole grows with the history, since any search may still be charged; it
lies in the query's checkpoint, which Spark extends by what changed.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adledger.functions import floor_div
from adledger.operators.ingest import parse_exposures, parse_searches, quarantine, well_formed, with_fields
from adledger.schema import BATCH_MS, CHARGE_COLUMNS, EXPOSE_TOPIC, HORIZON_MS, SEARCH_COLUMNS, SEARCH_FIELDS, SEARCH_TOPIC
from adledger.session import checkpoint_dir
from adledger.sources.topics import kafka_lines
from adledger.streaming.sinks import ChargeTopic
from adledger.streaming.sources import canonical_topics, read_kafka

SEARCH = T.StructType([T.StructField(f.name, f.dtype) for f in SEARCH_FIELDS])
LEDGER_COLUMNS = ("batch", *CHARGE_COLUMNS)
LEDGER_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("expose_ts", T.LongType()), *SEARCH.fields])
#: Event time of a group, and the number of groups that share its sids. A checkpoint holds for one choice of both.
SPAN_MS = 60_000
GROUPS = 8
#: What a group remembers, as ``packed`` writes it.
STATE = "packed binary"


def ledger_rows(records: DataFrame, batch_ms: int = BATCH_MS, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """``(bucket, part, sid, ts, batch, line)`` of searches and exposures; ``line`` is null for exposures.

    ``line`` holds the whole search row as JSON. Rows that may meet share ``bucket`` and ``part``.
    """
    fielded = well_formed(with_fields(kafka_lines(records)))
    span_ms = max(SPAN_MS, horizon_ms)
    batch, part = floor_div("arrival_ms", batch_ms).alias("batch"), F.pmod(F.xxhash64("sid"), F.lit(GROUPS)).alias("part")
    searches = parse_searches(fielded.where(F.col("topic") == SEARCH_TOPIC), keep=("arrival_ms",)).where("bid is not null")
    line = F.to_json(F.struct(*SEARCH_COLUMNS)).alias("line")
    searched = searches.select(floor_div("ts", span_ms).alias("bucket"), part, "sid", "ts", batch, line)
    exposures = parse_exposures(fielded.where(F.col("topic") == EXPOSE_TOPIC), keep=("arrival_ms",)).where("expose_ts is not null")
    own = floor_div("expose_ts", span_ms)
    buckets = F.when(F.pmod("expose_ts", F.lit(span_ms)) < horizon_ms, F.array(own, own - 1)).otherwise(F.array(own))
    shown = exposures.select(F.explode(buckets).alias("bucket"), part, "sid", F.col("expose_ts").alias("ts"), batch,
                             F.lit(None).cast("string").alias("line"))
    return searched.unionByName(shown)


def packed(exposures: dict, waiting: dict, done: dict) -> tuple[bytes]:
    """The state of a group: per sid the first batch of each exposure time and the open searches, and hashes of the others."""
    held = [[[sid, list(times.items())] for sid, times in exposures.items()],
            [[sid, [(line, *rest) for line, rest in rows.items()]] for sid, rows in waiting.items() if rows], list(done)]
    return (zlib.compress(json.dumps(held).encode(), 1),)


def unpacked(state: GroupState) -> tuple[dict, dict, dict]:
    """What ``packed`` was given, or three empty tables for a new group."""
    exposures, waiting, done = json.loads(zlib.decompress(state.get[0])) if state.exists else ([], [], [])
    return ({sid: dict(times) for sid, times in exposures},
            {sid: {line: (ts, batch) for line, ts, batch in rows} for sid, rows in waiting}, dict.fromkeys(done))


def row_hash(line: str) -> str:
    return hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def take_in(frames: Iterator[pd.DataFrame], exposures: dict, waiting: dict, done: dict) -> set:
    """Add new rows to what a group remembers, each with its first batch; returns their sids."""
    sids = set()
    for frame in frames:
        for sid, ts, batch, line in zip(frame["sid"], frame["ts"].tolist(), frame["batch"].tolist(), frame["line"]):
            sids.add(sid)
            if line is None:
                times = exposures.setdefault(sid, {})
                times[ts] = min(batch, times.get(ts, batch))
            elif row_hash(line) not in done:
                rows = waiting.setdefault(sid, {})
                rows[line] = (ts, min(batch, rows.get(line, (ts, batch))[1]))
    return sids


def by_batch(exposures: dict[int, int]) -> list[tuple[int, list[int]]]:
    """Exposure times in order, for each batch in order."""
    batches: dict[int, list[int]] = {}
    for at in sorted(exposures):
        batches.setdefault(exposures[at], []).append(at)
    return sorted(batches.items())


def charge(shown: list[tuple[int, list[int]]], ts: int, batch: int, horizon_ms: int) -> tuple[int, int] | None:
    """``(batch, expose_ts)`` of a search that arrived in ``batch``, given its sid's exposures ``by_batch``."""
    found = None
    for seen, times in shown:
        if found and seen > found[0]:
            break
        first = bisect_left(times, ts)
        if first < len(times) and times[first] <= ts + horizon_ms:
            found = (found[0], min(found[1], times[first])) if found else (max(batch, seen), times[first])
    return found


def settle(horizon_ms: int):
    """The stateful function that charges the searches of one group."""

    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterable[pd.DataFrame]:
        exposures, waiting, done = unpacked(state)
        rows = []
        for sid in take_in(frames, exposures, waiting, done):
            if sid not in exposures or sid not in waiting:
                continue
            shown = by_batch(exposures[sid])
            for line, (ts, batch) in list(waiting[sid].items()):
                found = charge(shown, ts, batch, horizon_ms)
                if found:
                    rows.append((*found, line))
                    done[row_hash(line)] = None
                    del waiting[sid][line]
        state.update(packed(exposures, waiting, done))
        yield pd.DataFrame(rows, columns=["batch", "expose_ts", "line"])

    return update


def ledger_charges(records: DataFrame, horizon_ms: int = HORIZON_MS) -> DataFrame:
    """Charges of a Kafka-shaped record stream: ``batch``, ``expose_ts`` and the search columns.

    ``batch`` is the arrival batch by which the search and a valid exposure were
    there, and ``expose_ts`` the earliest such exposure of what had arrived by then.
    """
    settled = ledger_rows(records, horizon_ms=horizon_ms).groupBy("bucket", "part").applyInPandasWithState(
        settle(horizon_ms), "batch long, expose_ts long, line string", STATE, "append", GroupStateTimeout.NoTimeout
    )
    row = F.from_json("line", SEARCH)
    return settled.select("batch", "expose_ts", row.alias("row")).select("batch", "expose_ts", "row.*")


class LedgerTable:
    """The ledger as Parquet, one folder per micro-batch; a retried one replaces its folder."""

    def __init__(self, path: str):
        self.path = path

    def write(self, charges: DataFrame, epoch: int) -> None:
        charges.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={epoch}"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(self.path).select(*LEDGER_COLUMNS)


def start_quarantine(records: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start the query that lists records failing a strict field, in a table under ``checkpoint``."""
    bad = quarantine(well_formed(with_fields(kafka_lines(records)))).writeStream.format("parquet").option(
        "checkpointLocation", os.path.join(checkpoint, "quarantine_query")).option("path", os.path.join(checkpoint, "quarantine"))
    return bad.trigger(**trigger).start()


def run_charge_ledger(records: DataFrame, checkpoint: str, sinks: Sequence, trigger: dict | None = None) -> tuple:
    """Start the ledger query and the query that lists records failing a strict field; returns both.

    ``sinks`` receive each micro-batch's new charges. The quarantine lies under ``checkpoint``.
    """
    trigger = trigger or {"processingTime": "10 seconds"}

    def deliver(charges: DataFrame, epoch: int) -> None:
        charges = charges.persist()
        for sink in sinks:
            sink.write(charges, epoch)
        charges.unpersist()

    ledger = ledger_charges(records).writeStream.foreachBatch(deliver).option("checkpointLocation", os.path.join(checkpoint, "query"))
    return ledger.trigger(**trigger).start(), start_quarantine(records, checkpoint, trigger)


def start_charge_ledger(spark: SparkSession, servers: str, search_topic: str, expose_topic: str, charge_topic: str,
                        checkpoint: str | None = None, source_options: dict[str, str] | None = None,
                        sink_options: dict[str, str] | None = None) -> tuple:
    """The live job: subscribe to both topics, keep the ledger, publish each charge as a 22-field line.

    ``checkpoint`` defaults to a folder under the session's shared ``spark.checkpoint.dir``.
    """
    checkpoint = checkpoint or os.path.join(checkpoint_dir(spark), "charge_ledger")
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    return run_charge_ledger(records, checkpoint, [LedgerTable(os.path.join(checkpoint, "ledger")), ChargeTopic(servers, charge_topic, sink_options)])
