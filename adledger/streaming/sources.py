"""Streaming sources of log records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.schema import EXPOSE_TOPIC, KAFKA_SCHEMA, SEARCH_TOPIC


def read_kafka(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics from their earliest retained offsets (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_record_files(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay landed Kafka records from Parquet files, oldest file first."""
    return (
        spark.readStream.schema(KAFKA_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def read_socket_lines(spark: SparkSession, host: str, search_port: int, expose_port: int) -> DataFrame:
    """Search and exposure lines from two TCP text sockets, as Kafka-shaped records.

    A socket has no offsets or replay, so this source suits demonstrations
    only: ``partition`` is 0, ``offset`` null and ``timestamp`` the time the
    line was received.
    """

    def one(port: int, topic: str) -> DataFrame:
        lines = (
            spark.readStream.format("socket")
            .option("host", host)
            .option("port", port)
            .option("includeTimestamp", True)
            .load()
        )
        return lines.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.lit(0).alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.col("timestamp"),
            F.lit(0).alias("timestampType"),
        )

    return one(search_port, SEARCH_TOPIC).unionByName(one(expose_port, EXPOSE_TOPIC))


def canonical_topics(records: DataFrame, search_topic: str, expose_topic: str) -> DataFrame:
    """Rename configured topic names to the log types the parsers expect."""
    if (search_topic, expose_topic) == (SEARCH_TOPIC, EXPOSE_TOPIC):
        return records
    topic = (
        F.when(F.col("topic") == search_topic, F.lit(SEARCH_TOPIC))
        .when(F.col("topic") == expose_topic, F.lit(EXPOSE_TOPIC))
        .otherwise(F.col("topic"))
    )
    return records.withColumn("topic", topic)
