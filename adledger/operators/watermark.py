"""Per-record event-time watermarks.

A record is *on time* when its event time is at least the greatest event
time among records of its topic that arrived strictly earlier, minus the
allowed lateness. This is the rule the event-time streaming job applies
before matching, and the rule by which it reports exposures as dropped.

The running maximum over arrival order is computed without a global sort:
arrival time is cut into 100 ms slices; small aggregates give each slice's
and each minute's maximum, and windows over those give the maximum of all
earlier slices (within the minute, then over earlier minutes); inside a
slice, a range window over arrival time gives the maximum of strictly
earlier arrivals. No window holds more than one slice of records, 600
slices, or one row per minute of the time span. ``prior`` carries the
maxima of earlier micro-batches into a streaming batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions import floor_div
from adledger.operators.ingest import parse_exposures, parse_searches, quarantine, well_formed, with_fields
from adledger.schema import EXPOSE_TOPIC, HORIZON_MS, SEARCH_TOPIC
from adledger.sources.topics import kafka_lines

SLICE_MS = 100
COARSE_MS = 60_000


def flag_on_time(
    events: DataFrame,
    lateness_ms: int = HORIZON_MS,
    prior: DataFrame | None = None,
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Add ``watermark_ms`` (null before any earlier record) and ``on_time``.

    ``events`` needs ``topic``, ``arrival_ms`` and ``event_ms``; ``prior``,
    when given, holds ``topic, max_event_ms`` of records that arrived before
    all of ``events``.
    """
    sliced = events.withColumn("_slice", floor_div("arrival_ms", slice_ms))
    before = _earlier_slices_max(sliced, slice_ms)
    earlier_in_slice = (
        Window.partitionBy("topic", "_slice").orderBy("arrival_ms").rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = sliced.withColumn("_within", F.max("event_ms").over(earlier_in_slice)).join(
        before, ["topic", "_slice"], "left"
    )
    basis = [F.col("_within"), F.col("_before")]
    if prior is not None:
        flagged = flagged.join(F.broadcast(prior.withColumnRenamed("max_event_ms", "_prior")), ["topic"], "left")
        basis.append(F.col("_prior"))
    seen = F.greatest(*basis)
    watermark = (seen.cast("decimal(21,0)") - lateness_ms)
    return (
        flagged.withColumn("watermark_ms", F.when(watermark >= -(2**63), watermark.cast("long")))
        .withColumn("on_time", seen.isNull() | (F.col("event_ms").cast("decimal(21,0)") >= watermark))
        .drop("_slice", "_within", "_before", *(["_prior"] if prior is not None else []))
    )


def _earlier_slices_max(sliced: DataFrame, slice_ms: int) -> DataFrame:
    """``topic, _slice, _before``: greatest event time of all earlier slices.

    Two levels keep every window small: slices within a coarse period (at
    most ``COARSE_MS / slice_ms`` rows per group), then coarse periods per
    topic (one row per period of the time span).
    """
    per_slice = (
        sliced.groupBy("topic", "_slice")
        .agg(F.max("event_ms").alias("_smax"))
        .withColumn("_coarse", floor_div("_slice", max(1, COARSE_MS // slice_ms)))
    )
    earlier = Window.unboundedPreceding, -1
    in_coarse = Window.partitionBy("topic", "_coarse").orderBy("_slice").rowsBetween(*earlier)
    per_slice = per_slice.withColumn("_in", F.max("_smax").over(in_coarse))
    per_coarse = per_slice.groupBy("topic", "_coarse").agg(F.max("_smax").alias("_cmax"))
    coarse_order = Window.partitionBy("topic").orderBy("_coarse").rowsBetween(*earlier)
    per_coarse = per_coarse.select("topic", "_coarse", F.max("_cmax").over(coarse_order).alias("_out"))
    return per_slice.join(per_coarse, ["topic", "_coarse"]).select(
        "topic", "_slice", F.greatest("_in", "_out").alias("_before")
    )


def topic_maxima(events: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """``topic, max_event_ms`` over ``events`` and ``prior``: one row per topic."""
    current = events.groupBy("topic").agg(F.max("event_ms").alias("max_event_ms"))
    if prior is not None:
        current = current.unionByName(prior).groupBy("topic").agg(F.max("max_event_ms").alias("max_event_ms"))
    return current


KEEP = ("topic", "partition", "offset", "line", "arrival_ms")
MAX_EARLY_MS = 86_400_000  # event time more than a day before arrival
MAX_AHEAD_MS = 600_000  # event time more than ten minutes after arrival
IMPLAUSIBLE_TIME = "implausible_time"

LATE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sid", T.StringType()),
        T.StructField("expose_ts", T.LongType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("watermark_ms", T.LongType()),
    ]
)


def plausible(event: str = "event_ms", arrival: str = "arrival_ms") -> F.Column:
    """Event time within a day before and ten minutes after arrival (exact decimals)."""
    lag = F.col(arrival).cast("decimal(21,0)") - F.col(event).cast("decimal(21,0)")
    return (lag <= MAX_EARLY_MS) & (lag >= -MAX_AHEAD_MS)


def parsed_events(records: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(searches, exposures, quarantine) of a batch of Kafka records.

    Searches and exposures carry ``topic, partition, offset, arrival_ms,
    event_ms`` and are plausible; the quarantine lists strict-field failures
    and implausible times with a reason.
    """
    fielded = well_formed(with_fields(kafka_lines(records)))
    searches = (
        parse_searches(fielded.where(F.col("topic") == SEARCH_TOPIC), keep=KEEP)
        .where(F.col("bid").isNotNull())
        .withColumn("event_ms", F.col("ts"))
    )
    exposures = (
        parse_exposures(fielded.where(F.col("topic") == EXPOSE_TOPIC), keep=KEEP)
        .where(F.col("expose_ts").isNotNull())
        .withColumn("event_ms", F.col("expose_ts"))
    )
    implausible = (
        searches.select(*KEEP, "event_ms").unionByName(exposures.select(*KEEP, "event_ms"))
        .where(~plausible())
        .select("topic", "partition", "offset", "line", F.lit(IMPLAUSIBLE_TIME).alias("reason"))
    )
    bad = quarantine(fielded).unionByName(implausible)
    return searches.where(plausible()), exposures.where(plausible()), bad


def late_exposures(searches: DataFrame, exposures: DataFrame, lateness_ms: int = HORIZON_MS,
                   prior: DataFrame | None = None) -> DataFrame:
    """Exposures the event-time job drops as late, with the watermark they missed."""
    cols = ["topic", "partition", "offset", "sid", "event_ms", "arrival_ms"]
    flagged = flag_on_time(searches.select(*cols).unionByName(exposures.select(*cols)), lateness_ms, prior)
    return flagged.where((F.col("topic") == EXPOSE_TOPIC) & ~F.col("on_time")).select(
        "partition", "offset", "sid", F.col("event_ms").alias("expose_ts"), "arrival_ms", "watermark_ms"
    )
