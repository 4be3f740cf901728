"""Batch jobs that write results, for scheduled runs over a landing folder.

Each job overwrites its own output folders, so a rerun replaces what an
earlier run wrote instead of adding to it. Outputs are Parquet tables (and
text for charge lines) under an output root given by the caller.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from adledger.functions import charge_line
from adledger.plans import charging, inputs

RULES = ("micro_batch", "event_time")


def write_ingested(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the typed search and exposure tables and the quarantine.

    Returns the three output paths (``searches``, ``exposures``,
    ``quarantine``); the quarantine lists each rejected record once, with
    its reason.
    """
    paths = {name: os.path.join(out_root, name) for name in ("searches", "exposures", "quarantine")}
    inputs.searches(spark, root).write.mode("overwrite").parquet(paths["searches"])
    inputs.exposures(spark, root).write.mode("overwrite").parquet(paths["exposures"])
    inputs.quarantined(spark, root).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def write_charges(spark: SparkSession, root: str, out_root: str, rule: str = "micro_batch") -> dict[str, str]:
    """Write one rule's charges as a typed table and as 22-field charge lines.

    For the event-time rule the table holds one row per search row (its
    key); rerunning replaces the table rather than appending duplicates.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, got {rule!r}")
    charges = charging.micro_charges(spark, root) if rule == "micro_batch" else charging.event_charges(spark, root)
    charges = charges.persist()
    paths = {
        "charges": os.path.join(out_root, f"charges_{rule}"),
        "lines": os.path.join(out_root, f"charge_lines_{rule}"),
    }
    charges.write.mode("overwrite").parquet(paths["charges"])
    charges.select(charge_line().alias("value")).write.mode("overwrite").text(paths["lines"])
    charges.unpersist()
    return paths


def publish_charges(spark: SparkSession, root: str, servers: str, topic: str) -> None:
    """Publish each micro-batch charge to a Kafka topic as one unkeyed 22-field line.

    Spark's Kafka writer batches the sends and fails the job when a send
    fails, so no charge is silently lost; a rerun may send some lines
    again (delivery is at least once). Needs the Kafka connector.
    """
    (
        charging.publish_charge_lines(spark, root)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
