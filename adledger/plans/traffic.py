"""Reports on how exposures and sids relate to searches: facts, broken sids, invalid traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import floor_div
from adledger.operators import stitch
from adledger.operators.collisions import sid_collisions
from adledger.plans import inputs
from adledger.plans.charging import micro_charges

FACT_INPUT = ("sid", *stitch.FACT_COLUMNS)
#: A person needs longer than ten seconds an ad over a whole minute.
MOST_EXPOSURES = 6
SPAN_MS = 60_000
UNKNOWN = ("", "-")


def _facts(spark: SparkSession, root: str, columns: tuple[str, ...]) -> DataFrame:
    # Copies of a search record compete as equals, so they need no removal.
    searches = inputs.searches(spark, root, distinct_records=False, columns=("sid", *columns))
    exposures = inputs.exposures(spark, root, columns=("sid", "expose_ts"))
    return stitch.exposure_facts(exposures, searches, columns)


def exposure_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every exposure record, charged or not, with the search that served it.

    The search is the latest one of the sid at or before the exposure or, where
    client clocks put all of them after it, the first one. No deadline applies.
    """
    return _facts(spark, root, stitch.FACT_COLUMNS)


def sid_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Sids that searches of different publishers or campaigns share within one hour, over both sites."""
    return sid_collisions(inputs.searches_of_both_sites(spark, root, ("sid", "ts", "tid", "plan_id", "request_id")))


def busiest_spans(shown: DataFrame, span_ms: int = SPAN_MS) -> DataFrame:
    """Per device ``(mac, ip)`` of ``shown(mac, ip, expose_ts)``: ``peak``, ``peak_ts`` and ``exposures``.

    ``peak`` is the greatest number of exposures within ``span_ms`` of one of them,
    and ``peak_ts`` the first time it is reached. Exposures are counted per device
    and time first; a device's times are then spread over buckets as long as a
    span, each also standing in the bucket before its own.
    """
    times = shown.groupBy("mac", "ip", "expose_ts").agg(F.count(F.lit(1)).alias("n"))
    own = floor_div("expose_ts", span_ms)
    offset = F.pmod("expose_ts", F.lit(span_ms))
    spread = times.select("mac", "ip", "expose_ts", "n", own.alias("_own"), offset.alias("_at")).withColumn(
        "_back", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    placed = spread.withColumn("_bucket", F.col("_own") - F.col("_back")).withColumn(
        "_at", F.col("_at") + F.col("_back") * span_ms
    )
    ahead = Window.partitionBy("mac", "ip", "_bucket").orderBy("_at").rangeBetween(0, span_ms)
    counted = placed.withColumn("_span", F.sum("n").over(ahead)).where("_back = 0")
    best = F.max(F.struct("_span", F.bitwise_not("expose_ts").alias("_ts")))
    return counted.groupBy("mac", "ip").agg(best.alias("_best"), F.sum("n").alias("exposures")).select(
        "mac", "ip", F.col("_best._span").alias("peak"), F.bitwise_not("_best._ts").alias("peak_ts"), "exposures"
    )


def invalid_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices that load at least 6 ads within a minute, with what was billed for them.

    A device is a pair (mac, ip); pairs without any identity are left out. An
    exposure belongs to the device of its search, found as in ``exposure_facts``.
    Charges and spend are those of the deployed rule.
    """
    known = ~(F.col("mac").isin(*UNKNOWN) & F.col("ip").isin(*UNKNOWN))
    shown = _facts(spark, root, ("ts", "mac", "ip")).where(F.col("ts").isNotNull() & known)
    busy = busiest_spans(shown).where(F.col("peak") >= MOST_EXPOSURES)
    billed = micro_charges(spark, root, columns=("mac", "ip", "bid")).where(known).groupBy("mac", "ip").agg(
        F.count(F.lit(1)).alias("charges"), F.sum(F.col("bid").cast("decimal(38,0)")).alias("_bids")
    )
    return busy.join(billed, ["mac", "ip"], "left").select(
        "mac", "ip", "peak", "peak_ts", "exposures", F.coalesce("charges", F.lit(0)).cast("long").alias("charges"),
        F.coalesce((F.col("_bids") / 1000).cast("double"), F.lit(0.0)).alias("spend"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above; see ``inputs.INPUTS_SQL``.

_FACTS_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
facts AS (
  SELECT e."partition", e."offset", e.sid, e.expose_ts, s."partition" AS search_partition,
         s."offset" AS search_offset, s.* EXCLUDE ("partition", "offset", sid, arrival_ms)
  FROM exposures e LEFT JOIN searches s ON s.sid = e.sid
  QUALIFY row_number() OVER (
    PARTITION BY e."partition", e."offset"
    ORDER BY s.ts <= e.expose_ts DESC,
             CASE WHEN s.ts <= e.expose_ts THEN -CAST(s.ts AS HUGEINT) ELSE s.ts END,
             s."partition", s."offset") = 1)
"""
EXPOSURE_FACTS_SQL = _FACTS_SQL + f"""
SELECT "partition", "offset", sid, expose_ts, search_partition, search_offset, {', '.join(stitch.FACT_COLUMNS)}
FROM facts
"""
INVALID_TRAFFIC_REPORT_SQL = _FACTS_SQL + """,
shown AS (SELECT mac, ip, expose_ts FROM facts
          WHERE search_offset IS NOT NULL AND NOT (mac IN ('', '-') AND ip IN ('', '-'))),
spans AS (SELECT mac, ip, expose_ts, count(*) OVER (
            PARTITION BY mac, ip ORDER BY CAST(expose_ts AS HUGEINT)
            RANGE BETWEEN CURRENT ROW AND 60000 FOLLOWING) AS n FROM shown),
devices AS (SELECT mac, ip, max(n) AS peak, count(*) AS exposures FROM spans GROUP BY 1, 2 HAVING max(n) >= 6),
billed AS (SELECT mac, ip, count(*) AS charges, sum(bid) / 1000.0 AS spend FROM micro_charges GROUP BY 1, 2)
SELECT d.mac, d.ip, peak, (SELECT min(expose_ts) FROM spans s WHERE s.mac = d.mac AND s.ip = d.ip AND s.n = d.peak)
       AS peak_ts, exposures, coalesce(charges, 0) AS charges, coalesce(spend, 0) AS spend
FROM devices d LEFT JOIN billed b ON b.mac = d.mac AND b.ip = d.ip
"""
_SECOND_SITE = inputs.topic_lines_sql("search_topic_b")
SID_COLLISION_REPORT_SQL = f"""
WITH lines AS (SELECT 0 AS site, * FROM ({inputs.topic_lines_sql('search_topic')})
               UNION ALL SELECT 1, * FROM ({_SECOND_SITE})),
fielded AS (SELECT *, {inputs.fields_sql('line')} AS f FROM lines),
searches AS (SELECT {inputs.search_select_sql()} FROM fielded
             WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
kinds AS (SELECT DISTINCT sid, ts, tid, plan_id, request_id FROM searches),
found AS (
  SELECT DISTINCT a.sid FROM kinds a JOIN kinds b
    ON a.sid = b.sid AND b.ts >= a.ts AND CAST(b.ts AS HUGEINT) - a.ts <= 3600000
   AND (a.tid <> b.tid OR (a.plan_id <> b.plan_id AND a.request_id <> b.request_id)))
SELECT sid, count(*) AS searches, count(DISTINCT tid) AS publishers, count(DISTINCT plan_id) AS plans,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM searches SEMI JOIN found USING (sid) GROUP BY sid
"""
