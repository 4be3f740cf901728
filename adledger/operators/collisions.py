"""Finding sids that unrelated searches share, without comparing all their pairs.

Two searches of one sid collide if they lie close in time and either come from
different publishers, or from one publisher but with both another campaign and
another request (several campaigns in one request are a multi-ad request).

Searches are counted per sid, time bucket and (publisher, campaign, request),
combined before the shuffle. Within a bucket all searches are close enough, and
minima and maxima decide: no two searches collide exactly if all share the
publisher and either the campaign or the request. Such a bucket can still collide
with the next one. Then its two latest and the next one's two earliest distinct
searches are enough to find the closest colliding pair: two distinct searches of
one bucket differ in the one thing that varies there, so at most one of them
agrees with a search of the other bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import floor_div, within_horizon

HOUR_MS = 3_600_000
KIND = ("tid", "plan_id", "request_id")


def _collide(a: Column, b: Column) -> Column:
    return (a["tid"] != b["tid"]) | ((a["plan_id"] != b["plan_id"]) & (a["request_id"] != b["request_id"]))


def colliding_sids(kinds: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Distinct ``sid`` with a collision in ``kinds(sid, bucket, tid, plan_id, request_id, first_ts, last_ts)``."""
    varies = {c: F.min(c) != F.max(c) for c in KIND}
    inside = kinds.groupBy("sid", "bucket").agg(
        (varies["tid"] | (varies["plan_id"] & varies["request_id"])).alias("collides")
    ).where("collides").select("sid")

    def outermost(time: str, order: Column, bucket: Column) -> DataFrame:
        turn = F.row_number().over(Window.partitionBy("sid", "bucket").orderBy(order, *KIND))
        kept = kinds.withColumn("_turn", turn).where("_turn <= 2")
        return kept.groupBy("sid", bucket.alias("bucket")).agg(F.collect_list(F.struct(F.col(time).alias("at"), *KIND)).alias(time))

    latest = outermost("last_ts", F.col("last_ts").desc(), F.col("bucket"))
    earliest = outermost("first_ts", F.col("first_ts").asc(), F.col("bucket") - 1)
    close = F.exists("last_ts", lambda a: F.exists("first_ts", lambda b: within_horizon(a["at"], b["at"], within_ms) & _collide(a, b)))
    across = latest.join(earliest, ["sid", "bucket"]).where(close).select("sid")
    return inside.union(across).distinct()


def sid_collisions(searches: DataFrame, within_ms: int = HOUR_MS) -> DataFrame:
    """Counts and time range of every sid that has a collision.

    ``searches(sid, ts, tid, plan_id, request_id)`` has one row per record. All
    searches of the sid count, colliding or not.
    """
    kinds = searches.groupBy("sid", floor_div("ts", within_ms).alias("bucket"), *KIND).agg(
        F.count(F.lit(1)).alias("searches"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return kinds.join(colliding_sids(kinds, within_ms), "sid", "left_semi").groupBy("sid").agg(
        F.sum("searches").alias("searches"),
        F.count_distinct("tid").alias("publishers"),
        F.count_distinct("plan_id").alias("plans"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
