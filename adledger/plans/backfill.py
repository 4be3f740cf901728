"""Backfilling a past day's charges from archived ad-server log files.

Archived files mix searches, exposures and charge lines. The type code is
not trusted: a line with 20 fields is a search and one with 4 an exposure;
every other count (the ``#fields`` header, 22-field charge lines, junk) is
ignored. Strict-field failures are quarantined with a reason. Charges follow
the documented rule (earliest exposure within 20 s after each distinct
search row), so a rerun yields the same rows, and the day's output folder is
replaced, never appended to.

A file uploaded twice under its rotated name (``<name>.log.1``) repeats its
lines. The charges need no dedup for it (identical search rows collapse and
exposures only feed a minimum), so the charge path skips that join; the
quarantine, which lists lines, drops the rotated copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions import charge_line, floor_div, integer_or_null
from adledger.operators.charges import event_time_charges
from adledger.operators.ingest import (
    BAD_BID,
    BAD_EXPOSE_TS,
    FIELDS,
    charge_columns,
    expose_columns,
    search_columns,
    with_fields,
)
from adledger.plans import inputs
from adledger.schema import (
    CHARGE_COLUMNS,
    CHARGE_FIELD_COUNT,
    EXPOSE_FIELD_COUNT,
    HORIZON_MS,
    SEARCH_COLUMNS,
    SEARCH_FIELD_COUNT,
)
from adledger.sources.archive import drop_rotated_copies, read_log_files
from adledger.sources.landed import archive_table


def _fielded(lines: DataFrame) -> DataFrame:
    return with_fields(lines.select("path", "line_no", F.col("value").alias("line")))


def archive_searches(lines: DataFrame) -> DataFrame:
    f = _fielded(lines).where(F.size(FIELDS) == SEARCH_FIELD_COUNT)
    return f.select("path", "line_no", *search_columns()).where(F.col("bid").isNotNull())


def archive_exposures(lines: DataFrame) -> DataFrame:
    f = _fielded(lines).where(F.size(FIELDS) == EXPOSE_FIELD_COUNT)
    return f.select("path", "line_no", *expose_columns()).where(F.col("expose_ts").isNotNull())


def archive_quarantine(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, reason`` of archived lines failing a strict field."""
    f = _fielded(drop_rotated_copies(lines))
    bid = F.get(F.col(FIELDS), 19)
    expose_ts = F.get(F.col(FIELDS), 2)
    reason = (
        F.when((F.size(FIELDS) == SEARCH_FIELD_COUNT) & integer_or_null(bid).isNull(), F.lit(BAD_BID))
        .when((F.size(FIELDS) == EXPOSE_FIELD_COUNT) & integer_or_null(expose_ts).isNull(), F.lit(BAD_EXPOSE_TS))
    )
    return f.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def archive_charges(lines: DataFrame) -> DataFrame:
    """Documented-rule charges of archived lines (same columns as ``charges_event_time``)."""
    return event_time_charges(archive_searches(lines), archive_exposures(lines))


def logged_charges(lines: DataFrame) -> DataFrame:
    """Charges the billing service logged: archived 22-field lines, typed.

    Lines whose exposure time or bid is not an integer are left out.
    """
    f = _fielded(lines).where(F.size(FIELDS) == CHARGE_FIELD_COUNT)
    return f.select("path", "line_no", *charge_columns()).where(
        F.col("expose_ts").isNotNull() & F.col("bid").isNotNull()
    )


def audit_logged_charges(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile logged charges with charges recomputed from the same archive.

    Unit: a distinct search row (19 columns) that the billing service logged
    a charge for, or that the documented rule charges when recomputed from
    the archived searches and exposures. ``outcome``: ``match`` when both
    exist and the earliest logged exposure time equals the recomputed one,
    ``differ`` when both exist with different times, ``logged_only`` or
    ``recomputed_only``. Per outcome: ``search_rows``, and ``bid_total``
    and ``spend`` over those rows (one charge each), the money at stake.
    Rotated copies of a file repeat lines, which collapse here like other
    identical rows. The join is on the whole search row, a hash of 19
    columns that spreads evenly.
    """
    lines = archive_table(spark, root)
    logged = logged_charges(lines).groupBy(*SEARCH_COLUMNS).agg(F.min("expose_ts").alias("_logged"))
    recomputed = archive_charges(lines).withColumnRenamed("expose_ts", "_recomputed")
    both = logged.join(recomputed, list(SEARCH_COLUMNS), "full_outer")
    has_l, has_r = F.col("_logged").isNotNull(), F.col("_recomputed").isNotNull()
    outcome = (
        F.when(has_l & has_r & (F.col("_logged") == F.col("_recomputed")), "match")
        .when(has_l & has_r, "differ")
        .when(has_l, "logged_only")
        .otherwise("recomputed_only")
    )
    total = F.sum(F.col("bid").cast("decimal(38,0)"))
    return both.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("search_rows"),
        total.cast("long").alias("bid_total"),
        (total / 1000).cast("double").alias("spend"),
    )


def backfill_charges_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Charges of the archived day held in the landing folder's ``archive_lines`` table."""
    return archive_charges(archive_table(spark, root))


DAY_MS = 86_400_000


def charge_history(spark: SparkSession, root: str, day: int | None = None) -> DataFrame:
    """Documented-rule charges over archived and landed logs together, with the UTC ``day`` of the exposure.

    A search and its exposure may come from different sources, files or days, and
    a search row found in several is charged once. Days count from 1970-01-01 as 0.
    With ``day``, only records that can belong to that day's charges are matched:
    its exposures, those of the 20 s before (an earlier exposure puts the charge on
    the day before), and searches from 20 s before it on.
    """
    lines = archive_table(spark, root)
    searches = inputs.searches(spark, root, distinct_records=False).select(*SEARCH_COLUMNS).unionByName(
        archive_searches(lines).select(*SEARCH_COLUMNS))
    exposures = inputs.exposures(spark, root, distinct_records=False).select("sid", "expose_ts").unionByName(
        archive_exposures(lines).select("sid", "expose_ts"))
    if day is not None:
        span = (day * DAY_MS - HORIZON_MS, (day + 1) * DAY_MS - 1)
        searches, exposures = searches.where(F.col("ts").between(*span)), exposures.where(F.col("expose_ts").between(*span))
    charges = event_time_charges(searches, exposures).select(floor_div("expose_ts", DAY_MS).alias("day"), *CHARGE_COLUMNS)
    return charges if day is None else charges.where(F.col("day") == day)


def write_charge_history(spark: SparkSession, root: str, out_root: str, day: int | None = None) -> dict[str, str]:
    """Write the charge history divided by day, and the quarantines of both sources with reasons.

    With ``day``, only that day's folder is replaced, by the rows that a full run
    gives it. A rerun replaces what it wrote before.
    """
    paths = {"charges": os.path.join(out_root, "charge_history"), "landed_quarantine": os.path.join(out_root, "landed_quarantine"),
             "archive_quarantine": os.path.join(out_root, "archive_quarantine")}
    if day is None:
        charge_history(spark, root).write.mode("overwrite").partitionBy("day").parquet(paths["charges"])
        inputs.quarantined(spark, root).write.mode("overwrite").parquet(paths["landed_quarantine"])
        archive_quarantine(archive_table(spark, root)).write.mode("overwrite").parquet(paths["archive_quarantine"])
    else:
        charge_history(spark, root, day).drop("day").write.mode("overwrite").parquet(os.path.join(paths["charges"], f"day={day}"))
    return paths


def run_backfill_day(spark: SparkSession, archive_root: str, day: str, out_root: str) -> dict[str, str]:
    """Backfill one day from ``<archive_root>/dt=<day>/hour=*/*.log*``.

    Writes 22-field charge lines to ``<out_root>/charges/dt=<day>`` and the
    quarantine to ``<out_root>/quarantine/dt=<day>`` (Parquet), replacing
    only that day's folders. Returns the two output paths.
    """
    day_dir = os.path.join(archive_root, f"dt={day}")
    lines = read_log_files(spark, os.path.join(day_dir, "hour=*", "*.log*"), base=os.path.dirname(archive_root.rstrip("/")))
    charges_out = os.path.join(out_root, "charges", f"dt={day}")
    quarantine_out = os.path.join(out_root, "quarantine", f"dt={day}")
    archive_charges(lines).select(charge_line().alias("value")).write.mode("overwrite").text(charges_out)
    archive_quarantine(lines).write.mode("overwrite").parquet(quarantine_out)
    return {"charges": charges_out, "quarantine": quarantine_out}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); see ``inputs.INPUTS_SQL`` for the parse rules.

BACKFILL_CHARGES_FROM_ARCHIVE_SQL = f"""
WITH a AS (SELECT *, {inputs.fields_sql('value')} AS f FROM archive_lines),
searches AS (
  SELECT {inputs.search_select_sql()} FROM a
  WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
exposures AS (
  SELECT f[2] AS sid, {inputs.integer_sql('f[3]', 'BIGINT')} AS expose_ts FROM a
  WHERE len(f) = 4 AND {inputs.integer_sql('f[3]', 'BIGINT')} IS NOT NULL)
SELECT min(e.expose_ts) AS expose_ts, {', '.join('s.' + c for c in inputs.SEARCH_COLUMNS_SQL.split(', '))}
FROM (SELECT DISTINCT {inputs.SEARCH_COLUMNS_SQL} FROM searches) s
JOIN exposures e ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
GROUP BY ALL
"""

AUDIT_LOGGED_CHARGES_SQL = f"""
WITH a AS (SELECT *, {inputs.fields_sql('value')} AS f FROM archive_lines),
searches AS (
  SELECT {inputs.search_select_sql()} FROM a
  WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
exposures AS (
  SELECT f[2] AS sid, {inputs.integer_sql('f[3]', 'BIGINT')} AS expose_ts FROM a
  WHERE len(f) = 4 AND {inputs.integer_sql('f[3]', 'BIGINT')} IS NOT NULL),
recomputed AS (
  SELECT min(e.expose_ts) AS r, {', '.join('s.' + c for c in inputs.SEARCH_COLUMNS_SQL.split(', '))}
  FROM (SELECT DISTINCT {inputs.SEARCH_COLUMNS_SQL} FROM searches) s
  JOIN exposures e ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
  GROUP BY ALL),
c AS (SELECT list_slice(f, 3, 22) AS sf, {inputs.integer_sql('f[2]', 'BIGINT')} AS l FROM a WHERE len(f) = 22),
logged AS (
  SELECT {inputs.search_select_sql().replace('f[', 'sf[')}, min(l) AS l FROM c
  WHERE l IS NOT NULL AND {inputs.integer_sql('sf[20]', 'BIGINT')} IS NOT NULL GROUP BY ALL),
j AS (SELECT * FROM logged FULL OUTER JOIN recomputed USING ({inputs.SEARCH_COLUMNS_SQL}))
SELECT CASE WHEN l IS NOT NULL AND r IS NOT NULL AND l = r THEN 'match'
            WHEN l IS NOT NULL AND r IS NOT NULL THEN 'differ'
            WHEN l IS NOT NULL THEN 'logged_only' ELSE 'recomputed_only' END AS outcome,
       count(*) AS search_rows, sum(bid) AS bid_total, sum(bid) / 1000.0 AS spend
FROM j GROUP BY 1
"""

CHARGE_HISTORY_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
a AS (SELECT *, {inputs.fields_sql('value')} AS f FROM archive_lines),
all_searches AS (
  SELECT {inputs.SEARCH_COLUMNS_SQL} FROM searches
  UNION SELECT {inputs.search_select_sql()} FROM a
  WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
all_exposures AS (
  SELECT sid, expose_ts FROM exposures
  UNION ALL SELECT f[2], {inputs.integer_sql('f[3]', 'BIGINT')} FROM a
  WHERE len(f) = 4 AND {inputs.integer_sql('f[3]', 'BIGINT')} IS NOT NULL),
charges AS (
  SELECT min(e.expose_ts) AS expose_ts, {', '.join('s.' + c for c in inputs.SEARCH_COLUMNS_SQL.split(', '))}
  FROM all_searches s JOIN all_exposures e
    ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
  GROUP BY ALL)
SELECT CAST(floor(expose_ts / 86400000.0) AS BIGINT) AS day, * FROM charges
"""
