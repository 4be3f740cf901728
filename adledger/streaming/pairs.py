"""Searches and the exposures that follow them within the horizon, joined live.

Both sides keep Spark's join state under event-time watermarks, so the state holds
about two lateness spans of records, whatever the history. Only records whose event
time lies within the lateness of their arrival take part: a wrong clock would
otherwise carry the watermark past everyone else's records.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adledger.functions import floor_div
from adledger.operators.ingest import parse_exposures, parse_searches, well_formed, with_fields
from adledger.schema import EXPOSE_TOPIC, HORIZON_MS, SEARCH_TOPIC
from adledger.session import checkpoint_dir
from adledger.sources.topics import kafka_lines
from adledger.streaming.sources import canonical_topics, read_kafka

#: The most that a record's event time and arrival may differ.
LATENESS_MS = 60_000
KEEP = ("partition", "offset", "arrival_ms")


def on_time(event_ms: str, lateness_ms: int) -> Column:
    return F.col(event_ms).between(F.col("arrival_ms") - lateness_ms, F.col("arrival_ms") + lateness_ms)


def live_pairs(records: DataFrame, horizon_ms: int = HORIZON_MS, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Every pair of an on-time search and exposure record with equal sid, the exposure at most ``horizon_ms`` later.

    Redelivered copies count once. The join is keyed by sid and time bucket, with each
    exposure also in the bucket before its own, so a sid that many share is spread.
    """
    fielded = well_formed(with_fields(kafka_lines(records)))
    # An on-time record may be one lateness behind its arrival, and the latest event time one ahead of it.
    delay = f"{2 * lateness_ms} milliseconds"

    def timed(rows: DataFrame, event_ms: str, side: str) -> DataFrame:
        at = F.timestamp_millis(event_ms).alias(f"{side}_time")
        key = [F.col(c).alias(f"{side}_{c}") for c in ("partition", "offset")]
        return rows.where(on_time(event_ms, lateness_ms)).select(*key, F.col("sid").alias(f"{side}_sid"), event_ms, at).withWatermark(
            f"{side}_time", delay).dropDuplicates([f"{side}_partition", f"{side}_offset", f"{side}_time"])

    searches = parse_searches(fielded.where(F.col("topic") == SEARCH_TOPIC), keep=KEEP).where("bid is not null")
    exposures = parse_exposures(fielded.where(F.col("topic") == EXPOSE_TOPIC), keep=KEEP).where("expose_ts is not null")
    own = floor_div("expose_ts", horizon_ms)
    left = timed(searches, "ts", "search").withColumn("search_bucket", floor_div("ts", horizon_ms))
    right = timed(exposures, "expose_ts", "expose").withColumn("expose_bucket", F.explode(F.array(own, own - 1)))
    within = F.expr(f"expose_time >= search_time AND expose_time <= search_time + INTERVAL {horizon_ms / 1000} SECONDS")
    met = left.join(right, (F.col("search_sid") == F.col("expose_sid")) & (F.col("search_bucket") == F.col("expose_bucket")) & within)
    return met.select("search_partition", "search_offset", "expose_partition", "expose_offset", F.col("search_sid").alias("sid"), "ts", "expose_ts")


def run_pairs(records: DataFrame, checkpoint: str, path: str, trigger: dict | None = None, **options) -> StreamingQuery:
    """Write the pairs as Parquet at ``path``, each once, also over restarts."""
    pairs = live_pairs(records, **options).writeStream.format("parquet").option("path", path)
    return pairs.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def start_pairs(spark: SparkSession, servers: str, search_topic: str, expose_topic: str, path: str, checkpoint: str | None = None,
                source_options: dict[str, str] | None = None, **options) -> StreamingQuery:
    """The live job: subscribe to both topics and write pairs.

    ``checkpoint`` defaults to a folder under the session's shared ``spark.checkpoint.dir``.
    """
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    return run_pairs(records, checkpoint or os.path.join(checkpoint_dir(spark), "pairs"), path, **options)
