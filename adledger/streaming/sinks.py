"""Where streaming charges go.

Every sink takes one micro-batch's typed charges and its batch id.
``ChargeTable`` and ``ChargeLineFiles`` overwrite a folder per batch, so a
retried batch replaces its earlier attempt: exactly once. ``ChargeTopic``
publishes unkeyed 22-field charge lines through Spark's Kafka writer, which
batches sends and fails the micro-batch when a send fails; a restart then
resends that batch, so delivery is at least once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adledger.functions import charge_line, search_line
from adledger.schema import CHARGE_SCHEMA
from adledger.streaming.store import SnapshotStore


class ChargeTable:
    """Typed charges as Parquet, one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def write(self, charges: DataFrame, epoch: int) -> None:
        charges.select(*CHARGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            os.path.join(self.path, f"epoch={epoch}")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return SnapshotStore(spark, os.path.dirname(self.path.rstrip("/"))).read_all(
            os.path.basename(self.path.rstrip("/")), CHARGE_SCHEMA
        )


class ChargeLineFiles:
    """22-field charge lines as text files, one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path

    def write(self, charges: DataFrame, epoch: int) -> None:
        charges.select(charge_line().alias("value")).write.mode("overwrite").text(
            os.path.join(self.path, f"epoch={epoch}")
        )


class ChargeTopic:
    """22-field charge lines as unkeyed messages on a Kafka topic."""

    line = staticmethod(charge_line)

    def __init__(self, servers: str, topic: str, options: dict[str, str] | None = None):
        self.servers = servers
        self.topic = topic
        self.options = options or {}

    def write(self, charges: DataFrame, epoch: int) -> None:
        writer = (
            charges.select(self.line().alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("topic", self.topic)
        )
        for k, v in self.options.items():
            writer = writer.option(k, v)
        writer.save()


class SearchTopic(ChargeTopic):
    """20-field search lines as unkeyed messages on a Kafka topic."""

    line = staticmethod(search_line)
