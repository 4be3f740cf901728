"""Kafka records as text lines.

A Kafka record (landed table row or live message) carries a binary ``value``
holding one log line and a broker ``timestamp`` that is the arrival clock of
the billing jobs. Delivery is at least once: a redelivered record repeats
whole, with the same topic, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_COLUMNS = ("topic", "partition", "offset", "line", "arrival_ms")


def kafka_lines(records: DataFrame) -> DataFrame:
    """Decode records to ``topic, partition, offset, line, arrival_ms``.

    ``line`` is the UTF-8 text of ``value`` with nothing trimmed and
    ``arrival_ms`` the broker timestamp in whole epoch milliseconds. The key
    (always null for these producers) and the timestamp type are dropped.
    """
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("value").cast("string").alias("line"),
        F.unix_millis("timestamp").alias("arrival_ms"),
    )


def drop_redelivered(lines: DataFrame) -> DataFrame:
    """One row per record: copies share topic, partition and offset.

    Copies are equal in every column, so ``distinct()`` over the line columns
    equals deduplicating on the record key, and plans as a hash aggregate
    with map-side partial dedup. The rows' hash is close to unique, so the
    shuffle spreads evenly whatever the skew of sids or publishers.
    """
    return lines.select(*LINE_COLUMNS).distinct()
