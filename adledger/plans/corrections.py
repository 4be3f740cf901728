"""Correcting bills: what the deployed rule got wrong, what bad records hid, and what other terms would give."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import charge_line, floor_div, integer_or_null
from adledger.operators.charges import event_time_charges
from adledger.operators.horizon import earliest_exposure_within_horizon
from adledger.operators.ingest import FIELDS, parse_exposures, parse_searches, with_fields
from adledger.plans import inputs
from adledger.plans.charging import event_charges, micro_charges
from adledger.schema import CHARGE_COLUMNS, EXPOSE_TOPIC, EXPOSE_TS_POS, SEARCH_COLUMNS, SEARCH_TOPIC

BID_POS = 19
#: Exposure deadlines to compare, in seconds; the documented one is 20.
DEADLINES_S = (5, 10, 20, 30, 60, 120, 300, 600)
#: Campaign budget in the unit of spend.
BUDGET = 10
SLICE_MS = 60_000


def _exact(bids: Column) -> Column:
    return F.sum(bids.cast("decimal(38,0)"))


def billing_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct search rows that the deployed rule billed more or less often than is due.

    ``due`` is 1 if the documented rule charges the row. ``amount`` is what to
    charge (positive bids: a missed charge is positive, a credit negative). Both
    rules' charges are tagged and meet in one aggregate by search row, so the
    amounts add up to the difference of the two rules' spend.
    """
    none, no, one = F.lit(None).cast("long"), F.lit(0), F.lit(1)
    billed = micro_charges(spark, root).select(*SEARCH_COLUMNS, none.alias("expose_ts"), one.alias("billed"), no.alias("due"))
    due = event_charges(spark, root).select(*SEARCH_COLUMNS, "expose_ts", no.alias("billed"), one.alias("due"))
    both = billed.unionByName(due).groupBy(*SEARCH_COLUMNS).agg(
        F.min("expose_ts").alias("expose_ts"), F.sum("billed").alias("billed"), F.max("due").alias("due")
    )
    amount = (F.col("due") - F.col("billed")).cast("decimal(18,0)") * F.col("bid").cast("decimal(19,0)") / 1000
    return both.where("billed <> due").withColumn("amount", amount.cast("double"))


def write_billing_corrections(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the corrections, keyed by search row, and the missed charges as 22-field charge lines.

    A rerun replaces both outputs.
    """
    paths = {"corrections": os.path.join(out_root, "corrections"), "lines": os.path.join(out_root, "missed_charge_lines")}
    billing_corrections(spark, root).write.mode("overwrite").parquet(paths["corrections"])
    missed = spark.read.parquet(paths["corrections"]).where("billed = 0 and due = 1")
    missed.select(charge_line().alias("value")).write.mode("overwrite").text(paths["lines"])
    return paths


def repaired_integer(text: Column) -> Column:
    """``text`` without outer spaces and carriage returns and then without a decimal part of zeros."""
    return F.regexp_replace(F.regexp_replace(text, r"\A[ \r]+|[ \r]+\z", ""), r"\.0+\z", "")


def repaired_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Searches and exposures repaired from the quarantine, and the records that stay there."""
    fielded = with_fields(inputs.quarantined(spark, root).select("topic", "partition", "offset", "line", "reason"))
    strict = F.when(F.col("topic") == SEARCH_TOPIC, BID_POS).when(F.col("topic") == EXPOSE_TOPIC, EXPOSE_TS_POS)
    mended = F.transform(FIELDS, lambda text, at: F.when(at == strict, repaired_integer(text)).otherwise(text))
    repaired = fielded.withColumn(FIELDS, mended)
    sound = integer_or_null(F.get(FIELDS, strict)).isNotNull()
    searches = parse_searches(repaired.where(sound & (F.col("topic") == SEARCH_TOPIC)), keep=())
    exposures = parse_exposures(repaired.where(sound & (F.col("topic") == EXPOSE_TOPIC)), keep=())
    return searches, exposures, repaired.where(~sound).select("topic", "partition", "offset", "line", "reason")


def recover_quarantined_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges of search rows that become chargeable once badly written numbers are repaired.

    Only sids of repaired records are evaluated again: their search rows are
    charged by the documented rule with and without the repaired records, and
    those charged only with them are new. A search already charged stays as it is.
    """
    new_searches, new_exposures, _ = repaired_records(spark, root)
    touched = new_searches.select("sid").union(new_exposures.select("sid")).distinct()
    searches = inputs.searches(spark, root, distinct_records=False).select(*SEARCH_COLUMNS).join(touched, "sid", "left_semi")
    exposures = inputs.exposures(spark, root, distinct_records=False).select("sid", "expose_ts").join(touched, "sid", "left_semi")
    before = event_time_charges(searches, exposures)
    after = event_time_charges(searches.unionByName(new_searches), exposures.unionByName(new_exposures))
    return after.join(before.select(*SEARCH_COLUMNS), list(SEARCH_COLUMNS), "left_anti").select(*CHARGE_COLUMNS)


def write_recovered_charges(spark: SparkSession, root: str, out_root: str) -> dict[str, str]:
    """Write the recovered charges and the records that stay quarantined, with their reason.

    A rerun replaces both tables, so it bills nothing twice.
    """
    paths = {"charges": os.path.join(out_root, "recovered_charges"), "quarantine": os.path.join(out_root, "still_quarantined")}
    recover_quarantined_charges(spark, root).write.mode("overwrite").parquet(paths["charges"])
    repaired_records(spark, root)[2].write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def charges_by_deadline(spark: SparkSession, root: str, deadlines_s: tuple[int, ...] = DEADLINES_S) -> DataFrame:
    """Charges and spend that other exposure deadlines would give, one row per deadline.

    One pass finds each distinct search row's delay to its next exposure; every
    deadline then counts the rows whose delay it covers.
    """
    matched = earliest_exposure_within_horizon(
        inputs.searches(spark, root, distinct_records=False).select(*SEARCH_COLUMNS),
        inputs.exposures(spark, root, distinct_records=False).select("sid", "expose_ts"),
        list(SEARCH_COLUMNS), 1000 * max(deadlines_s),
    ).select((F.col("expose_ts") - F.col("ts")).alias("delay"), "bid")
    covered = {d: F.when(F.col("delay") <= 1000 * d, F.col("bid")) for d in deadlines_s}
    totals = matched.agg(F.array(*[
        F.struct(F.lit(d).alias("deadline_s"), F.count(bid).alias("charges"), _exact(bid).alias("bids"))
        for d, bid in covered.items()
    ]).alias("rows"))
    return totals.select(F.inline("rows")).select(
        "deadline_s", "charges", F.coalesce((F.col("bids") / 1000).cast("double"), F.lit(0.0)).alias("spend")
    )


def budget_overruns(spark: SparkSession, root: str, budget: int = BUDGET) -> DataFrame:
    """When each campaign's charges used up its budget, and what was charged afterwards.

    Charges are summed per campaign and exposure time. The running sum is taken
    in two levels, over time slices and within each, so no task sorts all charges
    of a large campaign.
    """
    charges = micro_charges(spark, root, columns=("plan_id", "bid"))
    slice_of = floor_div("expose_ts", SLICE_MS).alias("_slice")
    times = charges.groupBy("plan_id", slice_of, "expose_ts").agg(
        F.count(F.lit(1)).alias("n"), _exact(F.col("bid")).alias("bids")
    )
    slices = times.groupBy("plan_id", "_slice").agg(F.sum("n").alias("n"), F.sum("bids").cast("decimal(38,0)").alias("bids"))
    of_plan = Window.partitionBy("plan_id")
    earlier = of_plan.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    bases = slices.select(
        "plan_id", "_slice",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("bids").over(earlier).cast("decimal(38,0)"), zero).alias("bids_before"),
        F.sum("n").over(of_plan).alias("n_all"), F.sum("bids").over(of_plan).cast("decimal(38,0)").alias("bids_all"),
    )
    so_far = Window.partitionBy("plan_id", "_slice").orderBy("expose_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = times.join(bases, ["plan_id", "_slice"]).select(
        "plan_id", "expose_ts",
        (F.col("n_all") - F.col("n_before") - F.sum("n").over(so_far)).alias("left"),
        (F.col("bids_before") + F.sum("bids").over(so_far).cast("decimal(38,0)")).cast("decimal(38,0)").alias("spent"), "bids_all",
    )
    first = F.min(F.struct("expose_ts", "left", (F.col("bids_all") - F.col("spent")).cast("decimal(38,0)").alias("bids")))
    return running.where(F.col("spent") >= 1000 * budget).groupBy("plan_id").agg(first.alias("first")).select(
        "plan_id", F.col("first.expose_ts").alias("used_up_ts"), F.col("first.left").alias("charges_after"),
        (F.col("first.bids") / 1000).cast("double").alias("spend_after"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above; see ``inputs.INPUTS_SQL``.

_WITH = f"WITH {inputs.INPUTS_SQL.strip()}"
_ROW = inputs.SEARCH_COLUMNS_SQL

BILLING_CORRECTIONS_SQL = _WITH + f""",
both_rules AS (
  SELECT {_ROW}, NULL AS expose_ts, 1 AS billed, 0 AS due FROM micro_charges
  UNION ALL SELECT {_ROW}, expose_ts, 0, 1 FROM event_charges)
SELECT {_ROW}, min(expose_ts) AS expose_ts, sum(billed) AS billed, max(due) AS due,
       (max(due) - sum(billed)) * CAST(bid AS DOUBLE) / 1000 AS amount
FROM both_rules GROUP BY {_ROW} HAVING sum(billed) <> max(due)
"""
CHARGES_BY_DEADLINE_SQL = _WITH + f""",
delays AS (
  SELECT s.bid, (SELECT min(CAST(e.expose_ts AS HUGEINT) - s.ts) FROM exposures e
                 WHERE e.sid = s.sid AND e.expose_ts >= s.ts) AS delay
  FROM (SELECT DISTINCT {_ROW} FROM searches) s)
SELECT d AS deadline_s, count(bid) AS charges, coalesce(sum(bid), 0) / 1000.0 AS spend
FROM unnest([5, 10, 20, 30, 60, 120, 300, 600]) t(d) LEFT JOIN delays ON delay <= 1000 * d GROUP BY d
"""
BUDGET_OVERRUNS_SQL = _WITH + """,
running AS (SELECT plan_id, expose_ts, bid, sum(bid) OVER (
              PARTITION BY plan_id ORDER BY expose_ts RANGE UNBOUNDED PRECEDING) AS spent FROM micro_charges),
used AS (SELECT plan_id, min(expose_ts) AS used_up_ts FROM running WHERE spent >= 10000 GROUP BY 1)
SELECT plan_id, used_up_ts, count(*) FILTER (WHERE expose_ts > used_up_ts) AS charges_after,
       coalesce(sum(bid) FILTER (WHERE expose_ts > used_up_ts), 0) / 1000.0 AS spend_after
FROM used JOIN micro_charges USING (plan_id) GROUP BY ALL
"""


def _mended_sql(position: int) -> str:
    text = f"regexp_replace(regexp_replace(f[{position}], '^[ \\r]+|[ \\r]+$', '', 'g'), '[.]0+$', '')"
    return f"list_concat(list_concat(f[1:{position - 1}], [{text}]), f[{position + 1}:])"


RECOVER_QUARANTINED_CHARGES_SQL = _WITH + f""",
mended_s AS (SELECT {_mended_sql(20)} AS f FROM s_fields
             WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NULL),
mended_e AS (SELECT {_mended_sql(3)} AS f FROM e_fields
             WHERE len(f) = 4 AND {inputs.integer_sql('f[3]', 'BIGINT')} IS NULL),
all_s AS (SELECT {_ROW} FROM searches
          UNION SELECT {inputs.search_select_sql()} FROM mended_s
          WHERE {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
all_e AS (SELECT sid, expose_ts FROM exposures
          UNION ALL SELECT f[2], {inputs.integer_sql('f[3]', 'BIGINT')} FROM mended_e
          WHERE {inputs.integer_sql('f[3]', 'BIGINT')} IS NOT NULL)
SELECT min(e.expose_ts) AS expose_ts, {', '.join('s.' + c for c in _ROW.split(', '))}
FROM all_s s JOIN all_e e ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
WHERE NOT EXISTS (SELECT 1 FROM event_charges c WHERE {' AND '.join(f'c.{c} = s.{c}' for c in _ROW.split(', '))})
GROUP BY ALL
"""
