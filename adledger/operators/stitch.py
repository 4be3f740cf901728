"""Finding the record of a sid that comes just before another one, with no deadline.

A sid's records may span the whole history, and one sid (the ``-`` placeholder)
may hold a large share of all exposures, so its records are never sorted in one
task. They are cut into time slices: a running maximum within each slice is
combined with the maxima of the slices before it. Exposures enter as distinct
times, so a group holds at most one of them per millisecond of a slice, whatever
the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import floor_div

SLICE_MS = 60_000


def greatest_before(rows: DataFrame, values: list[str], first: str | None = None, slice_ms: int = SLICE_MS) -> DataFrame:
    """``rows(sid, at, turn, ...)`` with each of ``values`` replaced by its greatest value among earlier rows.

    Rows of one sid are ordered by ``at``, then ``turn``. Where no earlier row has
    a value of the column ``first``, the sid's least value stands in, wherever it
    lies. Equal sids are compared as they are; a null sid is a key like any other.
    """
    sliced = rows.withColumn("_slice", floor_div("at", slice_ms)).repartition("sid", "_slice")
    least = [F.min(first).alias("_first")] if first else []
    ends = sliced.groupBy("sid", "_slice").agg(*[F.max(v).alias(v) for v in values], *least)
    of_sid = Window.partitionBy("sid")
    before = of_sid.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("sid", "_slice", *[
        (F.coalesce(F.max(v).over(before), F.min("_first").over(of_sid)) if v == first else F.max(v).over(before)).alias(v)
        for v in values
    ])
    # A slice starts with what the slices before it hand on: the row without a time.
    both = sliced.unionByName(carried.repartition("sid", "_slice"), allowMissingColumns=True)
    so_far = (
        Window.partitionBy("sid", "_slice").orderBy(F.col("at").asc_nulls_first(), "turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for v in values:
        both = both.withColumn(f"_{v}", F.max(v).over(so_far))
    kept = [F.col(f"_{c}" if c in values else c).alias(c) for c in rows.columns]
    return both.where("at is not null").select(*kept)


def searches_at(exposures: DataFrame, searches: DataFrame, search: list[str], slice_ms: int = SLICE_MS) -> DataFrame:
    """``(sid, expose_ts, search, previous)`` per distinct sid and exposure time.

    ``search`` is a struct that starts with ``ts``: the latest search of the sid
    that is not after the exposure or, if all are, the first one. Of searches with
    equal ``ts``, the one with the greatest following ``search`` columns is taken
    (the least, if it is the first one). It is null if the sid was never searched.
    ``previous`` is the latest earlier exposure time of the sid.
    """
    points = exposures.select("sid", "expose_ts").distinct()
    served = searches.select(
        "sid", F.col("ts").alias("at"), F.lit(0).alias("turn"),
        F.struct("ts", *[c for c in search if c != "ts"]).alias("search"), F.lit(None).cast("long").alias("previous"),
    )
    shown = points.select(
        "sid", F.col("expose_ts").alias("at"), F.lit(1).alias("turn"),
        F.lit(None).cast(served.schema["search"].dataType).alias("search"), F.col("expose_ts").alias("previous"),
    )
    found = greatest_before(served.unionByName(shown), ["search", "previous"], first="search", slice_ms=slice_ms)
    return found.where("turn = 1").select("sid", F.col("at").alias("expose_ts"), "search", "previous")


#: Columns of a search that reports on exposures need.
FACT_COLUMNS = ("ts", "tid", "slot_code", "material_type", "plan_id", "unit_id", "idea_id", "region_id", "bid")


def exposure_facts(exposures: DataFrame, searches: DataFrame, columns: tuple[str, ...] = FACT_COLUMNS,
                   slice_ms: int = SLICE_MS) -> DataFrame:
    """Every exposure with the search that served it, charged or not.

    ``exposures`` and ``searches`` are typed records with ``partition`` and
    ``offset``. The search is the latest one of the sid at or before the exposure,
    else the first one; of equal times, the one with the least partition, then
    offset. Exposures whose sid was never searched keep null search columns.
    """
    # The complement reverses the order of an integer without overflow.
    ranked = searches.select(
        "sid", "ts", F.bitwise_not("partition").alias("_p"), F.bitwise_not("offset").alias("_o"),
        *[c for c in columns if c != "ts"],
    )
    once = ranked.groupBy("sid", "ts").agg(F.max(F.struct(*[c for c in ranked.columns if c not in ("sid", "ts")])).alias("_best"))
    found = searches_at(exposures, once.select("sid", "ts", "_best"), ["ts", "_best"], slice_ms).select(
        "sid", "expose_ts",
        F.bitwise_not("search._best._p").alias("search_partition"),
        F.bitwise_not("search._best._o").alias("search_offset"),
        *[F.col(f"search.{c}" if c == "ts" else f"search._best.{c}").alias(c) for c in columns],
    )
    # Each time is met once, so a hot sid's exposures spread over their times.
    return exposures.select("partition", "offset", "sid", "expose_ts").join(found, ["sid", "expose_ts"], "left").select(
        "partition", "offset", "sid", "expose_ts", "search_partition", "search_offset", *columns
    )
