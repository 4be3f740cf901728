"""Matching exposures to searches within a time horizon.

The documented billing rule: an exposure counts for a search of the same sid
when ``ts <= expose_ts <= ts + horizon`` (both bounds inclusive).

The first two operators bucket time so that the join key is ``(sid, bucket)``
instead of ``sid`` alone. With bucket width equal to the horizon, a search
of bucket ``b`` can only meet exposures of buckets ``b`` and ``b + 1``; each
exposure is therefore copied once into the bucket before its own. The
placeholder sid ``-``, the hottest key, is so spread over its time buckets
rather than landing in one task, and no search is paired with exposures far
outside its interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import floor_div, within_horizon
from adledger.operators.stitch import searches_at
from adledger.schema import HORIZON_MS


def _exposure_buckets(exposures: DataFrame, horizon_ms: int, time_col: str = "expose_ts") -> DataFrame:
    """Each exposure under its own bucket and the one before (the key searches use)."""
    own = floor_div(time_col, horizon_ms)
    return exposures.withColumn("_own", own).withColumn(
        "_bucket", F.explode(F.array(F.col("_own"), F.col("_own") - 1))
    ).drop("_own")


def pairs_within_horizon(searches: DataFrame, exposures: DataFrame, horizon_ms: int = HORIZON_MS,
                         distinct_inputs: bool = False) -> DataFrame:
    """Every (search, exposure) pair with equal sid and the exposure in the interval.

    Inputs must hold ``sid``/``ts`` and ``sid``/``expose_ts``; other columns
    are carried. Each pair appears once: a search has one bucket, and an
    exposure's two keys are distinct.

    With ``distinct_inputs``, repeated input rows (redelivered copies, equal
    in every column) are removed inside the join's ``(sid, bucket)``
    partitioning, so each side is shuffled once.
    """
    s = searches.withColumn("_bucket", floor_div("ts", horizon_ms))
    e = _exposure_buckets(exposures, horizon_ms)
    if distinct_inputs:
        s = s.repartition("sid", "_bucket").distinct()
        e = e.repartition("sid", "_bucket").distinct()
    e = e.withColumnRenamed("sid", "_esid").withColumnRenamed("_bucket", "_ebucket")
    joined = s.join(
        e,
        (s["sid"] == e["_esid"]) & (s["_bucket"] == e["_ebucket"])
        & within_horizon(s["ts"], e["expose_ts"], horizon_ms),
        "inner",
    )
    return joined.drop("_bucket", "_esid", "_ebucket")


def earliest_exposure_within_horizon(
    searches: DataFrame,
    exposures: DataFrame,
    payload: list[str],
    horizon_ms: int = HORIZON_MS,
    distinct_searches: bool = True,
    with_second: bool = False,
    exposure_key: tuple[str, ...] = (),
) -> DataFrame:
    """Each search with the least exposure time in its interval, if any.

    ``payload`` names the search columns to return (``sid`` and ``ts``
    included). Searches and exposures are unioned per ``(sid, bucket)`` and
    ordered by time, descending, exposures first on ties; a running ``min``
    of exposure time then gives every search the earliest exposure at or
    after it, in one pass. No pairs are formed, so a search meeting many
    repeats costs one row each, not a product.

    With ``distinct_searches`` identical search rows collapse to one; the
    collapse groups by the payload plus the bucket, a function of ``ts``,
    which the window's partitioning already satisfies, so it adds no shuffle.
    Exposures are reduced to distinct times of a sid beforehand, combined before
    the shuffle, so a group holds at most two horizons' milliseconds of them,
    however many exposures a hot sid has.

    ``with_second`` adds ``second_expose_ts``: the time of the next exposure
    record after the earliest one (equal when two records share the earliest
    time), so ``second_expose_ts`` within the interval means the search was
    exposed at least twice. ``exposure_key`` (e.g. ``("partition", "offset")``)
    tells records from redelivered copies of one record.
    """
    search_side = searches.select(
        F.col("sid"),
        floor_div("ts", horizon_ms).alias("_bucket"),
        F.col("ts").alias("_t"),
        F.lit(0).alias("_kind"),
        F.struct(*payload).alias("_row"),
        F.lit(None).cast("long").alias("_e"),
    )
    if with_second:
        key = F.struct(*exposure_key) if exposure_key else F.monotonically_increasing_id()
        keyed = exposures.select("sid", "expose_ts", key.alias("_key"))
        times = keyed.groupBy("sid", "expose_ts").agg((F.min("_key") != F.max("_key")).alias("_tied"))
        in_bucket = Window.partitionBy("sid", "_bucket").orderBy("expose_ts")
        bucketed = _exposure_buckets(times, horizon_ms).withColumn(
            "_succ", F.when(F.col("_tied"), F.col("expose_ts")).otherwise(F.lead("expose_ts").over(in_bucket))
        )
        search_side = search_side.repartition("sid", "_bucket").withColumn("_e", F.lit(None).cast("struct<e:bigint,n:bigint>"))
        expose_value = F.struct(F.col("expose_ts").alias("e"), F.col("_succ").alias("n"))
    else:
        bucketed = _exposure_buckets(exposures.select("sid", "expose_ts").distinct(), horizon_ms)
        expose_value = F.col("expose_ts")
    expose_side = bucketed.select(
        "sid",
        "_bucket",
        F.col("expose_ts").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(search_side.schema["_row"].dataType).alias("_row"),
        expose_value.alias("_e"),
    )
    later_first = (
        Window.partitionBy("sid", "_bucket")
        .orderBy(F.col("_t").desc(), F.col("_kind").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = search_side.unionByName(expose_side).withColumn("_next", F.min("_e").over(later_first))
    first = F.col("_next.e") if with_second else F.col("_next")
    matched = running.where((F.col("_kind") == 0) & within_horizon(F.col("_t"), first, horizon_ms)).select(
        "sid", "_bucket", "_row", first.alias("expose_ts"),
        *([F.col("_next.n").alias("second_expose_ts")] if with_second else []),
    )
    if distinct_searches:
        matched = matched.distinct()
    return matched.select("expose_ts", *(["second_expose_ts"] if with_second else []), "_row.*")


def latest_search_within_horizon(
    exposures: DataFrame, searches: DataFrame, horizon_ms: int = HORIZON_MS
) -> DataFrame:
    """Each exposure with ``search_ts``, ``in_interval`` and ``earliest_in_interval``.

    ``search_ts``: the latest search of its sid at or before it, else the first
    one, else null. ``in_interval``: some search of its sid has it in its
    interval. ``earliest_in_interval``: for some such search, no exposure of the
    sid falls in the interval earlier (exposures at the same time all count as
    earliest). Exposures keep all their columns.

    This is decided once per distinct sid and exposure time, and joined back on
    both, so a hot sid's exposures spread over their times.
    """
    found = searches_at(exposures, searches, ["ts"])
    latest = F.col("search.ts")
    inside = within_horizon(latest, F.col("expose_ts"), horizon_ms)
    first = F.col("previous").isNull() | (F.col("previous") < latest)
    decided = found.select(
        F.col("sid").alias("_sid"), F.col("expose_ts").alias("_at"), latest.alias("search_ts"),
        inside.alias("in_interval"), (inside & first).alias("earliest_in_interval"),
    )
    same = (exposures["sid"] == F.col("_sid")) & (exposures["expose_ts"] == F.col("_at"))
    return exposures.join(decided, same, "left").drop("_sid", "_at")
