"""How far a stream has come, judged by every topic partition's own records.

Partitions are read at different speeds, so the greatest arrival time of all says
nothing about records that a slower one still holds. The *frontier* is the
arrival time that every active partition has reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A partition that delivers nothing while others move on by this much is no longer waited for.
IDLE_MS = 60_000
#: Per partition: first and latest arrival time, and the latest of all partitions when it last delivered.
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first_ms", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("seen_at", T.LongType()),
    ]
)


def advance(before: DataFrame, records: DataFrame) -> list[tuple]:
    """Rows of ``PROGRESS_SCHEMA`` after ``records(topic, partition, arrival_ms)``; one per partition."""
    marks = {(r["topic"], r["partition"]): tuple(r)[2:] for r in before.collect()}
    arrived = records.where("arrival_ms is not null").groupBy("topic", "partition")
    found = arrived.agg(F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last")).collect()
    top = max([m[1] for m in marks.values()] + [r["last"] for r in found], default=None)
    for r in found:
        first, last, _ = marks.get((r["topic"], r["partition"]), (r["first"], r["last"], None))
        marks[r["topic"], r["partition"]] = (min(first, r["first"]), max(last, r["last"]), top)
    return [(*key, *mark) for key, mark in marks.items()]


def frontier(marks: list[tuple], startup_ms: int, idle_ms: int = IDLE_MS) -> int | None:
    """The arrival time that every active partition has reached.

    None until arrivals span ``startup_ms``, as some partitions may not have
    delivered their first record yet.
    """
    top = max((last for *_, last, _ in marks), default=None)
    if top is None or top - min(first for _, _, first, _, _ in marks) < startup_ms:
        return None
    return min(last for *_, last, seen_at in marks if top - seen_at <= idle_ms)
