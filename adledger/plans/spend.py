"""Spend, delivery and timing reports over the charges.

Spend is in CPM: ``bid`` is a price per thousand exposures and each charge
is one exposure, so ``spend = bid_total / 1000``. Totals are summed exactly
(as decimals, then checked back into 64 bits) since bids may be large or
negative. Every grouping here is a hash aggregate with map-side partial
aggregation, so a hot publisher, plan or tag is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import floor_div, parse_tags, within_horizon
from adledger.functions.time import truncate_ms
from adledger.operators.charges import batched_searches, charge_survivors, surviving_exposures
from adledger.operators.horizon import earliest_exposure_within_horizon
from adledger.plans import inputs
from adledger.plans.charging import event_charges, micro_charges
from adledger.schema import HORIZON_MS, SEARCH_COLUMNS


def spend_columns() -> list[Column]:
    total = F.sum(F.col("bid").cast("decimal(38,0)"))
    return [
        F.count(F.lit(1)).alias("charges"),
        total.cast("long").alias("bid_total"),
        (total / 1000).cast("double").alias("spend"),
    ]


def spend_by(charges: DataFrame, *keys: str | Column) -> DataFrame:
    return charges.groupBy(*keys).agg(*spend_columns())


def spend_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Charges and CPM spend per campaign (plan); the defaulted plan -1 is a group."""
    return spend_by(micro_charges(spark, root, columns=("plan_id", "bid")), "plan_id")


def spend_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Charges and CPM spend per traffic source (publisher), compared exactly."""
    return spend_by(micro_charges(spark, root, columns=("tid", "bid")), "tid")


def spend_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Charges and CPM spend per region; the defaulted region 0 is a group."""
    return spend_by(micro_charges(spark, root, columns=("region_id", "bid")), "region_id")


def spend_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Charges and CPM spend per matched targeting tag (each distinct pair of a charge once)."""
    tagged = micro_charges(spark, root, columns=("tag_ids", "bid")).select(
        "bid", F.explode(F.array_distinct(parse_tags("tag_ids"))).alias("tag")
    )
    return spend_by(tagged.select("bid", "tag.tag_type", "tag.tag_id"), "tag_type", "tag_id")


HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def hourly_spend_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Charges and spend per publisher per UTC hour of exposure time."""
    charges = micro_charges(spark, root, columns=("tid", "bid")).select(truncate_ms("expose_ts", HOUR_MS).alias("hour"), "tid", "bid")
    return spend_by(charges, "hour", "tid")


DEVICE_RSD = 0.01


def approx_distinct_devices_by_plan(spark: SparkSession, root: str, rsd: float = DEVICE_RSD) -> DataFrame:
    """Charges and approximate distinct (mac, ip) devices per campaign.

    HyperLogLog++ sketches merge map-side, so memory per group is fixed
    (about 2**14 registers at 1% relative standard deviation).
    """
    device = F.struct("mac", "ip")
    return micro_charges(spark, root, columns=("plan_id", "mac", "ip")).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("charges"), F.approx_count_distinct(device, rsd).alias("devices")
    )


def charge_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Documented-rule charges per whole second of search-to-exposure delay (0..20)."""
    delay = floor_div(F.col("expose_ts") - F.col("ts"), 1000).cast("int")
    return event_charges(spark, root).groupBy(delay.alias("delay_s")).agg(F.count(F.lit(1)).alias("charges"))


QUANTILE_ACCURACY = 10_000


def charge_delay_quantiles_approx(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publisher: charge count and approximate p50/p90/p99 of delay in ms.

    ``percentile_approx`` keeps a mergeable quantile sketch per group with a
    rank error of at most ``n / accuracy``; it returns actual delays.
    """
    delay = (F.col("expose_ts") - F.col("ts")).alias("d")
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        event_charges(spark, root)
        .select("tid", delay)
        .groupBy("tid")
        .agg(F.count(F.lit(1)).alias("charges"), q.alias("_q"))
        .select(
            "tid",
            "charges",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p90_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


DAY_MS = 86_400_000


def publisher_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher and UTC day of exposure: both charging rules side by side.

    ``micro_*`` columns count the deployed rule's charges (repeated search
    rows each time), ``event_*`` columns the documented rule's, and
    ``spend_delta`` is micro minus event spend: what a publisher would be
    billed differently, for disputes. Both sides are pre-aggregated per key
    before they meet, so the union and final sum move one row per key and
    task.
    """
    zero = F.lit(0).cast("long")
    day = truncate_ms("expose_ts", DAY_MS).cast("date").alias("day")

    def side(charges: DataFrame, prefix: str) -> DataFrame:
        agg = charges.select("tid", day, "bid").groupBy("tid", "day").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("bid").cast("decimal(38,0)")).alias("b")
        )
        cols = {"micro_charges": zero, "micro_bid_total": zero.cast("decimal(38,0)"),
                "event_charges": zero, "event_bid_total": zero.cast("decimal(38,0)")}
        cols[f"{prefix}_charges"] = F.col("n")
        cols[f"{prefix}_bid_total"] = F.col("b")
        return agg.select("tid", "day", *[c.alias(k) for k, c in cols.items()])

    both = side(micro_charges(spark, root, columns=("tid", "bid")), "micro").unionByName(side(event_charges(spark, root), "event"))
    totals = both.groupBy("tid", "day").agg(
        F.sum("micro_charges").alias("micro_charges"),
        F.sum("micro_bid_total").alias("_mb"),
        F.sum("event_charges").alias("event_charges"),
        F.sum("event_bid_total").alias("_eb"),
    )
    return totals.select(
        "tid",
        "day",
        "micro_charges",
        (F.col("_mb") / 1000).cast("double").alias("micro_spend"),
        "event_charges",
        (F.col("_eb") / 1000).cast("double").alias("event_spend"),
        ((F.col("_mb") - F.col("_eb")) / 1000).cast("double").alias("spend_delta"),
    )


def delivery_funnel_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """Per ad slot: searches, searches exposed within 20 s, micro-batch charges, rate.

    All three counts start from the same deduplicated search records (the
    micro-batch join's input), so that shuffle is shared. ``exposed`` comes
    from the time-bucketed window of the documented rule, kept per search
    record (no collapse), so no join back to the searches is needed; the
    three per-slot counts are unioned and summed.
    """
    searches = batched_searches(inputs.searches(spark, root, distinct_records=False),
                                record_key=("partition", "offset"))
    exposures = inputs.exposures(spark, root, distinct_records=False)
    exposed = earliest_exposure_within_horizon(
        searches.select(*SEARCH_COLUMNS),
        exposures.select("sid", "expose_ts"),
        ["slot_code", "sid", "ts"],
        distinct_searches=False,
    )
    charges = charge_survivors(searches, surviving_exposures(exposures))
    zero = F.lit(0).cast("long")
    parts = (
        searches.groupBy("slot_code").agg(F.count(F.lit(1)).alias("searches"))
        .select("slot_code", "searches", zero.alias("exposed"), zero.alias("charges"))
        .unionByName(
            exposed.groupBy("slot_code").agg(F.count(F.lit(1)).alias("exposed"))
            .select("slot_code", zero.alias("searches"), "exposed", zero.alias("charges"))
        )
        .unionByName(
            charges.groupBy("slot_code").agg(F.count(F.lit(1)).alias("charges"))
            .select("slot_code", zero.alias("searches"), zero.alias("exposed"), "charges")
        )
    )
    totals = parts.groupBy("slot_code").agg(*[F.sum(c).alias(c) for c in ("searches", "exposed", "charges")])
    return totals.where(F.col("searches") > 0).withColumn(
        "exposure_rate", F.col("exposed") / F.col("searches")
    )


def repeat_exposure_rate_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: exposed distinct search rows, and those exposed twice or more within 20 s."""
    units = earliest_exposure_within_horizon(
        inputs.searches(spark, root, distinct_records=False).select(*SEARCH_COLUMNS),
        inputs.exposures(spark, root, distinct_records=False).select("partition", "offset", "sid", "expose_ts"),
        list(SEARCH_COLUMNS),
        with_second=True,
        exposure_key=("partition", "offset"),
    )
    repeated = within_horizon(F.col("ts"), F.col("second_expose_ts"), HORIZON_MS)
    return (
        units.groupBy("tid")
        .agg(F.count(F.lit(1)).alias("exposed"), F.count(F.when(repeated, 1)).alias("repeated"))
        .withColumn("repeat_rate", F.col("repeated") / F.col("exposed"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above; see ``inputs.INPUTS_SQL``.

_WITH = f"WITH {inputs.INPUTS_SQL.strip()}"


def _spend_sql(*keys: str) -> str:
    k = ", ".join(keys)
    return (_WITH + f" SELECT {k}, count(*) AS charges, sum(bid) AS bid_total, sum(bid) / 1000.0 AS spend "
            f"FROM micro_charges GROUP BY {k}")


SPEND_BY_PLAN_SQL = _spend_sql("plan_id")
SPEND_BY_PUBLISHER_SQL = _spend_sql("tid")
SPEND_BY_REGION_SQL = _spend_sql("region_id")
SPEND_BY_TAG_SQL = _WITH + """,
pieces AS (SELECT bid, unnest(string_split(tag_ids, ',')) AS piece, row_number() OVER () AS charge_no
           FROM micro_charges),
pairs AS (SELECT DISTINCT charge_no, bid, TRY_CAST(split_part(piece, ':', 1) AS INTEGER) AS tag_type,
                 TRY_CAST(split_part(piece, ':', 2) AS INTEGER) AS tag_id
          FROM pieces WHERE regexp_full_match(piece, '[0-9]+:[0-9]+'))
SELECT tag_type, tag_id, count(*) AS charges, sum(bid) AS bid_total, sum(bid) / 1000.0 AS spend
FROM pairs WHERE tag_type IS NOT NULL AND tag_id IS NOT NULL GROUP BY 1, 2
"""
HOURLY_SPEND_BY_PUBLISHER_SQL = _WITH + """
SELECT make_timestamp((expose_ts - ((expose_ts % 3600000) + 3600000) % 3600000) * 1000) AS hour, tid,
       count(*) AS charges, sum(bid) AS bid_total, sum(bid) / 1000.0 AS spend
FROM micro_charges GROUP BY 1, 2
"""
CHARGE_DELAY_HISTOGRAM_SQL = _WITH + """
SELECT CAST((expose_ts - ts) // 1000 AS INTEGER) AS delay_s, count(*) AS charges FROM event_charges GROUP BY 1
"""
DELIVERY_FUNNEL_BY_SLOT_SQL = _WITH + f""",
exposed AS (SELECT s.slot_code, count(*) AS n FROM searches s
            SEMI JOIN event_charges c USING ({inputs.SEARCH_COLUMNS_SQL}) GROUP BY 1),
charged AS (SELECT slot_code, count(*) AS n FROM micro_charges GROUP BY 1)
SELECT slot_code, count(*) AS searches, coalesce(any_value(exposed.n), 0) AS exposed,
       coalesce(any_value(charged.n), 0) AS charges,
       coalesce(any_value(exposed.n), 0) / count(*) AS exposure_rate
FROM searches LEFT JOIN exposed USING (slot_code) LEFT JOIN charged USING (slot_code)
GROUP BY slot_code
"""
REPEAT_EXPOSURE_RATE_BY_PUBLISHER_SQL = _WITH + f""",
units AS (
  SELECT s.*, count(*) AS n
  FROM (SELECT DISTINCT {inputs.SEARCH_COLUMNS_SQL} FROM searches) s
  JOIN exposures e ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
  GROUP BY ALL)
SELECT tid, count(*) AS exposed, count(*) FILTER (WHERE n >= 2) AS repeated,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM units GROUP BY tid
"""
PUBLISHER_RECONCILIATION_SQL = _WITH + """,
days AS (
  SELECT tid, CAST(make_timestamp((expose_ts - ((expose_ts % 86400000) + 86400000) % 86400000) * 1000) AS DATE)
         AS day, 1 AS m, bid AS mb, 0 AS e, 0 AS eb FROM micro_charges
  UNION ALL
  SELECT tid, CAST(make_timestamp((expose_ts - ((expose_ts % 86400000) + 86400000) % 86400000) * 1000) AS DATE),
         0, 0, 1, bid FROM event_charges)
SELECT tid, day, sum(m) AS micro_charges, sum(mb) / 1000.0 AS micro_spend, sum(e) AS event_charges,
       sum(eb) / 1000.0 AS event_spend, (sum(mb) - sum(eb)) / 1000.0 AS spend_delta
FROM days GROUP BY 1, 2
"""
