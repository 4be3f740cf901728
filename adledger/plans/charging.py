"""Charging jobs on the landed topic tables, and reports built on the charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import charge_line
from adledger.operators.batches import assign_batch, dedup_in_batch, suppress_repeats
from adledger.operators.charges import (
    batched_searches,
    charge_survivors,
    event_time_charges,
    micro_batch_charges,
    surviving_exposures,
)
from adledger.operators.horizon import latest_search_within_horizon, pairs_within_horizon
from adledger.operators.watermark import late_exposures, parsed_events
from adledger.plans import inputs
from adledger.schema import SEARCH_COLUMNS
from adledger.sources.landed import topic_records


def dedup_in_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """One exposure per sid per 10 s arrival batch: earliest time and record count."""
    return dedup_in_batch(assign_batch(inputs.exposures(spark, root)))


def suppress_repeats_report(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated exposures surviving suppression of the previous batch's survivors."""
    return suppress_repeats(dedup_in_batch(assign_batch(inputs.exposures(spark, root, distinct_records=False))))


def join_within_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Every search/exposure record pair of one sid with the exposure within 20 s after."""
    s = inputs.searches(spark, root, distinct_records=False).select(
        F.col("partition").alias("search_partition"), F.col("offset").alias("search_offset"), "sid", "ts"
    )
    e = inputs.exposures(spark, root, distinct_records=False).select(
        F.col("partition").alias("expose_partition"), F.col("offset").alias("expose_offset"), "sid", "expose_ts"
    )
    return pairs_within_horizon(s, e, distinct_inputs=True).select(
        "search_partition", "search_offset", "expose_partition", "expose_offset", "sid", "ts", "expose_ts"
    )


def micro_charges(spark: SparkSession, root: str, with_batch: bool = False,
                  columns: tuple[str, ...] = SEARCH_COLUMNS) -> DataFrame:
    """Charges of the deployed micro-batch rule (searches one row per record), with these search columns."""
    return micro_batch_charges(
        inputs.searches(spark, root, distinct_records=False),
        inputs.exposures(spark, root, distinct_records=False),
        with_batch=with_batch,
        record_key=("partition", "offset"),
        columns=columns,
    )


def event_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges of the documented rule. Copies need no dedup: identical search
    rows collapse and exposures only feed a minimum."""
    return event_time_charges(
        inputs.searches(spark, root, distinct_records=False),
        inputs.exposures(spark, root, distinct_records=False),
    )


def charges_micro_batch(spark: SparkSession, root: str) -> DataFrame:
    """The charges the deployed streaming job bills, computed on the landed tables."""
    return micro_charges(spark, root)


def charges_event_time(spark: SparkSession, root: str) -> DataFrame:
    """One charge per distinct search row, at its earliest exposure within 20 s."""
    return event_charges(spark, root)


def export_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Micro-batch charges as 22-field charge log lines."""
    return micro_charges(spark, root).select(charge_line().alias("line"))


def publish_charge_lines(spark: SparkSession, root: str) -> DataFrame:
    """The unkeyed messages published for the micro-batch charges (``value``)."""
    return micro_charges(spark, root).select(charge_line().alias("value"))


def compare_charge_modes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct search rows counted by how the two charging rules' outcomes differ.

    Both rules' charges are tagged and unioned, then reduced per whole
    search row with one aggregate (map-side combined), instead of a full
    outer join of the two sides.
    """
    none = F.lit(None).cast("long")
    micro = micro_charges(spark, root).select(*SEARCH_COLUMNS, F.col("expose_ts").alias("_m"), none.alias("_e"))
    event = event_charges(spark, root).select(*SEARCH_COLUMNS, none.alias("_m"), F.col("expose_ts").alias("_e"))
    both = micro.unionByName(event).groupBy(*SEARCH_COLUMNS).agg(F.min("_m").alias("_m"), F.min("_e").alias("_e"))
    outcome = (
        F.when(F.col("_m").isNotNull() & F.col("_e").isNotNull() & (F.col("_m") == F.col("_e")), "same")
        .when(F.col("_m").isNotNull() & F.col("_e").isNotNull(), "differ")
        .when(F.col("_m").isNotNull(), "micro_only")
        .otherwise("event_only")
    )
    return both.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("search_rows"))


def uncharged_exposure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Why each parsed exposure was or was not charged under the documented rule.

    ``charged``: the earliest exposure in some search's interval (ties all
    count); ``repeat``: inside an interval but not earliest; ``no_search``: its
    sid was never searched; otherwise ``late`` or ``early``, after or before the
    searches of its sid. Each distinct sid and exposure time is decided once.
    """
    searches = inputs.searches(spark, root, distinct_records=False).select("sid", "ts")
    exposures = inputs.exposures(spark, root, columns=("sid", "expose_ts"))
    reason = (
        F.when(F.col("earliest_in_interval"), "charged")
        .when(F.col("in_interval"), "repeat")
        .when(F.col("search_ts").isNull(), "no_search")
        .when(F.col("search_ts") <= F.col("expose_ts"), "late")
        .otherwise("early")
    )
    return latest_search_within_horizon(exposures, searches).select(
        "partition", "offset", "sid", "expose_ts", reason.alias("reason")
    )


def late_exposures_behind_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Exposures the event-time streaming job drops as late, for reconciliation.

    The job's on-time rule is per record and independent of how records are
    grouped into micro-batches, so it is evaluated here over the landed
    tables: one row per exposure record whose time fell behind its topic's
    watermark (greatest earlier event time minus 20 s), with that watermark.
    """
    searches, exposures, _ = parsed_events(topic_records(spark, root))
    return late_exposures(searches, exposures).distinct()


def batch_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Per 10 s arrival batch: searches, exposures, surviving sids and charges.

    The searches and survivors counted are the very DataFrames the charge
    join consumes, so their shuffles are computed once and reused. The four
    per-batch counts are unioned and summed rather than outer joined: one
    shuffle of at most one row per batch and task.
    """
    zero = F.lit(0).cast("long")
    cols = ["searches", "exposures", "survivors", "charges"]

    def counts(df: DataFrame, batch: str, name: str) -> DataFrame:
        agg = df.groupBy(F.col(batch).alias("batch")).agg(F.count(F.lit(1)).alias(name))
        return agg.select("batch", *[F.col(c) if c == name else zero.alias(c) for c in cols])

    searches = batched_searches(inputs.searches(spark, root, distinct_records=False),
                                record_key=("partition", "offset"))
    survivors = surviving_exposures(inputs.exposures(spark, root, distinct_records=False))
    exposures = assign_batch(inputs.exposures(spark, root, columns=("arrival_ms",)))
    charges = charge_survivors(searches, survivors, with_batch=True)
    return (
        counts(searches, "search_batch", "searches")
        .unionByName(counts(exposures, "batch", "exposures"))
        .unionByName(counts(survivors, "batch", "survivors"))
        .unionByName(counts(charges, "batch", "charges"))
        .groupBy("batch")
        .agg(*[F.sum(c).alias(c) for c in cols])
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above; see ``inputs.INPUTS_SQL``.

_WITH = f"WITH {inputs.INPUTS_SQL.strip()}"
_CHARGE_LINE_SQL = "concat_ws(chr(9), '2', CAST(expose_ts AS VARCHAR), '0', " + ", ".join(
    f"CAST({f.name} AS VARCHAR)" if f.is_integer else f.name for f in inputs.SEARCH_FIELDS
) + ")"

DEDUP_IN_BATCH_SQL = _WITH + """
SELECT sid, arrival_ms // 10000 AS batch, min(expose_ts) AS expose_ts, count(*) AS exposures
FROM exposures GROUP BY 1, 2
"""
SUPPRESS_REPEATS_SQL = _WITH + " SELECT sid, b AS batch, expose_ts FROM micro_survivors"
JOIN_WITHIN_HORIZON_SQL = _WITH + """
SELECT s."partition" AS search_partition, s."offset" AS search_offset,
       e."partition" AS expose_partition, e."offset" AS expose_offset, s.sid, s.ts, e.expose_ts
FROM searches s JOIN exposures e
  ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
"""
CHARGES_MICRO_BATCH_SQL = _WITH + f" SELECT expose_ts, {inputs.SEARCH_COLUMNS_SQL} FROM micro_charges"
CHARGES_EVENT_TIME_SQL = _WITH + " SELECT * FROM event_charges"
EXPORT_CHARGE_LINES_SQL = _WITH + f" SELECT {_CHARGE_LINE_SQL} AS line FROM micro_charges"
PUBLISH_CHARGE_LINES_SQL = _WITH + f" SELECT {_CHARGE_LINE_SQL} AS value FROM micro_charges"
COMPARE_CHARGE_MODES_SQL = _WITH + f""",
m AS (SELECT {inputs.SEARCH_COLUMNS_SQL}, min(expose_ts) AS m FROM micro_charges GROUP BY ALL),
j AS (SELECT m.m, e.expose_ts AS e FROM m FULL OUTER JOIN event_charges e USING ({inputs.SEARCH_COLUMNS_SQL}))
SELECT CASE WHEN m IS NOT NULL AND e IS NOT NULL AND m = e THEN 'same'
            WHEN m IS NOT NULL AND e IS NOT NULL THEN 'differ'
            WHEN m IS NOT NULL THEN 'micro_only' ELSE 'event_only' END AS outcome,
       count(*) AS search_rows
FROM j GROUP BY 1
"""
UNCHARGED_EXPOSURE_REASONS_SQL = _WITH + """,
flags AS (
  SELECT e."partition", e."offset", e.sid, e.expose_ts,
    EXISTS (SELECT 1 FROM event_charges c WHERE c.sid = e.sid AND c.expose_ts = e.expose_ts) AS charged,
    EXISTS (SELECT 1 FROM searches s WHERE s.sid = e.sid AND e.expose_ts >= s.ts
            AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000) AS inside,
    EXISTS (SELECT 1 FROM searches s WHERE s.sid = e.sid) AS has_search,
    EXISTS (SELECT 1 FROM searches s WHERE s.sid = e.sid AND s.ts <= e.expose_ts) AS after_some
  FROM exposures e)
SELECT "partition", "offset", sid, expose_ts,
       CASE WHEN charged THEN 'charged' WHEN inside THEN 'repeat' WHEN NOT has_search THEN 'no_search'
            WHEN after_some THEN 'late' ELSE 'early' END AS reason
FROM flags
"""
BATCH_VOLUME_REPORT_SQL = _WITH + """,
parts AS (
  SELECT arrival_ms // 10000 AS batch, 1 AS s, 0 AS e, 0 AS k, 0 AS c FROM searches
  UNION ALL SELECT arrival_ms // 10000, 0, 1, 0, 0 FROM exposures
  UNION ALL SELECT b, 0, 0, 1, 0 FROM micro_survivors
  UNION ALL SELECT batch, 0, 0, 0, 1 FROM micro_charges)
SELECT batch, sum(s) AS searches, sum(e) AS exposures, sum(k) AS survivors, sum(c) AS charges
FROM parts GROUP BY batch
"""
LATE_EXPOSURES_BEHIND_WATERMARK_SQL = _WITH + """,
ev AS (SELECT 'ad-search' AS topic, "partition", "offset", sid, ts AS event_ms, arrival_ms FROM searches
       UNION ALL SELECT 'ad-expose', "partition", "offset", sid, expose_ts, arrival_ms FROM exposures),
ok AS (SELECT * FROM ev WHERE CAST(arrival_ms AS HUGEINT) - event_ms BETWEEN -600000 AND 86400000),
w AS (SELECT *, max(event_ms) OVER (PARTITION BY topic ORDER BY arrival_ms
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ok)
SELECT "partition", "offset", sid, event_ms AS expose_ts, arrival_ms, seen - 20000 AS watermark_ms
FROM w WHERE topic = 'ad-expose' AND seen IS NOT NULL AND CAST(event_ms AS HUGEINT) < CAST(seen AS HUGEINT) - 20000
"""
