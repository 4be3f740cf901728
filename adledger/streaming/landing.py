"""Landing both topics as typed tables, continuously.

Each micro-batch parses its records into three tables (searches, exposures
and the quarantine of strict-field failures), written as one folder per
micro-batch so a retried batch replaces its own output.

Redelivered records are dropped before writing. Within a micro-batch copies
share topic, partition and offset. Across micro-batches Kafka delivers a
partition in offset order, so a record whose offset is not above the highest
offset already landed for its partition is a redelivery; the state is that
high-water mark, one row per topic partition, however large the topics.

Running counters (raw rows, records, and how each record was accounted for)
are merged per topic after every micro-batch; after the last they equal
the ingest summary of the same input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.ingest import (
    FIELDS,
    expected_field_count,
    parse_exposures,
    parse_searches,
    strict_failure_reason,
    with_fields,
)
from adledger.schema import EXPOSE_TOPIC, SEARCH_TOPIC
from adledger.session import checkpoint_dir
from adledger.sources.topics import kafka_lines
from adledger.streaming.sources import canonical_topics, read_kafka
from adledger.streaming.store import Resumable

KEEP = ("partition", "offset", "arrival_ms")
MARK_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("high_offset", T.LongType()),
    ]
)
COUNTERS = ("rows", "records", "redelivered", "wrong_field_count", "quarantined", "ingested")
COUNTER_SCHEMA = T.StructType(
    [T.StructField("topic", T.StringType())] + [T.StructField(c, T.LongType()) for c in COUNTERS]
)


def _fate_count(fate: str):
    return F.count(F.when(F.col("_fate") == fate, 1)).alias(fate)


class LogLanding(Resumable):
    """``foreachBatch`` handler landing typed tables under ``out_root``."""

    def __init__(self, state_root: str, out_root: str):
        self.state_root = state_root
        self.out_root = out_root

    def table_path(self, name: str) -> str:
        return os.path.join(self.out_root, name)

    def __call__(self, records: DataFrame, epoch: int) -> None:
        spark = records.sparkSession
        store = self.store(spark)
        prev = epoch - 1 if epoch > 0 else None
        marks = store.read("high_offsets", prev, MARK_SCHEMA)

        lines = kafka_lines(records)
        # Socket records have no offset, so each of them is a record of its own.
        alone = F.when(F.col("offset").isNull(), F.monotonically_increasing_id())
        per_record = lines.withColumn("_alone", alone).groupBy("topic", "partition", "offset", "_alone").agg(
            F.count(F.lit(1)).alias("copies"), F.first("line").alias("line"), F.first("arrival_ms").alias("arrival_ms")
        ).drop("_alone")
        marked = per_record.join(marks, ["topic", "partition"], "left")
        fresh = F.col("offset").isNull() | F.col("high_offset").isNull() | (F.col("offset") > F.col("high_offset"))
        fielded = with_fields(marked.withColumn("_fresh", fresh))
        formed = F.size(FIELDS) == F.coalesce(expected_field_count(F.col("topic")), F.lit(-1))
        reason = strict_failure_reason(F.col("topic"), F.col(FIELDS))
        classified = fielded.withColumn(
            "_fate",
            F.when(~F.col("_fresh"), "redelivered")
            .when(~formed, "wrong_field_count")
            .when(reason.isNotNull(), "quarantined")
            .otherwise("ingested"),
        ).withColumn("reason", reason).persist()

        ok = classified.where(F.col("_fate") == "ingested")
        parse_searches(ok.where(F.col("topic") == SEARCH_TOPIC), keep=KEEP).write.mode("overwrite").parquet(
            os.path.join(self.table_path("searches"), f"epoch={epoch}")
        )
        parse_exposures(ok.where(F.col("topic") == EXPOSE_TOPIC), keep=KEEP).write.mode("overwrite").parquet(
            os.path.join(self.table_path("exposures"), f"epoch={epoch}")
        )
        classified.where(F.col("_fate") == "quarantined").select(
            "topic", "partition", "offset", "line", "reason"
        ).write.mode("overwrite").parquet(os.path.join(self.table_path("quarantine"), f"epoch={epoch}"))

        batch_counts = classified.groupBy("topic").agg(
            F.sum("copies").alias("rows"),
            F.count(F.when(F.col("_fresh"), 1)).alias("records"),
            (F.sum("copies") - F.count(F.when(F.col("_fresh"), 1))).alias("redelivered"),
            _fate_count("wrong_field_count"),
            _fate_count("quarantined"),
            _fate_count("ingested"),
        )
        counters = (
            store.read("counters", prev, COUNTER_SCHEMA)
            .unionByName(batch_counts)
            .groupBy("topic")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])
        )
        store.write(counters, "counters", epoch)
        new_marks = (
            marks.unionByName(classified.groupBy("topic", "partition").agg(F.max("offset").alias("high_offset")))
            .groupBy("topic", "partition")
            .agg(F.max("high_offset").alias("high_offset"))
        )
        store.write(new_marks, "high_offsets", epoch)
        classified.unpersist()
        self.close_epoch(spark, epoch)

    def counters(self, spark: SparkSession) -> DataFrame:
        return self.store(spark).read("counters", self.last_epoch(spark), COUNTER_SCHEMA)


def run_log_landing(records: DataFrame, checkpoint: str, out_root: str, trigger: dict | None = None):
    """Start landing a Kafka-shaped record stream; returns (query, handler)."""
    handler = LogLanding(os.path.join(checkpoint, "state"), out_root)
    query = (
        records.writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(checkpoint, "query"))
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
    return query, handler


def start_log_landing(spark: SparkSession, servers: str, search_topic: str, expose_topic: str, out_root: str,
                      checkpoint: str | None = None, source_options: dict[str, str] | None = None):
    """The live landing job: both topics into typed tables under ``out_root``.

    ``checkpoint`` defaults to a folder under the session's shared
    ``spark.checkpoint.dir``.
    """
    checkpoint = checkpoint or os.path.join(checkpoint_dir(spark), "log_landing")
    records = canonical_topics(read_kafka(spark, servers, [search_topic, expose_topic], options=source_options), search_topic, expose_topic)
    return run_log_landing(records, checkpoint, out_root)
