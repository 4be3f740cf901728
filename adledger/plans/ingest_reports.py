"""Ingest jobs and data-quality reports over the landed topic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.functions import parse_tags, search_line
from adledger.operators.ingest import (
    FIELDS,
    expected_field_count,
    lenient_fallback_columns,
    strict_failure_reason,
    tag_log_type,
    with_fields,
)
from adledger.operators.watermark import plausible
from adledger.plans import inputs
from adledger.schema import EXPOSE_TOPIC, LENIENT_FIELDS, SEARCH_COLUMNS, SEARCH_TOPIC
from adledger.sources.landed import archive_table, topic_records
from adledger.sources.topics import LINE_COLUMNS, drop_redelivered, kafka_lines


def kafka_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record of both topics as text with its arrival time, copies included."""
    return kafka_lines(topic_records(spark, root))


def drop_redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records with at-least-once redeliveries removed (one row per record)."""
    return drop_redelivered(kafka_lines(topic_records(spark, root)))


def filter_well_formed(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records whose line has 20 fields (searches) or 4 (exposures)."""
    lines = inputs.well_formed_lines(topic_records(spark, root))
    return drop_redelivered(lines.select(*LINE_COLUMNS))


def ingest_searches(spark: SparkSession, root: str) -> DataFrame:
    """Typed search table: one row per distinct well-formed record with an integer bid."""
    return inputs.searches(spark, root)


def ingest_exposures(spark: SparkSession, root: str) -> DataFrame:
    """Typed exposure table: one row per distinct well-formed record with an integer time."""
    return inputs.exposures(spark, root)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records rejected by a strict field, with reason ``bad_bid``/``bad_expose_ts``."""
    return inputs.quarantined(spark, root)


def quarantine_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined records per topic, reason and UTC arrival hour.

    A feed that starts writing bad numbers shows up as a jump in one hour;
    ``share`` is the quarantined fraction of that topic's distinct records
    arriving in the hour. Both counts come from one pass over distinct
    records, map-side combined.
    """
    lines = inputs.well_formed_lines(topic_records(spark, root)).select(
        "topic", "partition", "offset", "arrival_ms",
        strict_failure_reason(F.col("topic"), F.col(FIELDS)).alias("reason"),
    ).distinct()
    hour = F.timestamp_millis(F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(3_600_000)))
    all_records = kafka_lines(topic_records(spark, root).select("topic", "partition", "offset", "value", "timestamp"))
    per_hour = (
        all_records.select("topic", "partition", "offset", "arrival_ms").distinct()
        .groupBy("topic", hour.alias("hour")).agg(F.count(F.lit(1)).alias("_records"))
    )
    bad = lines.where(F.col("reason").isNotNull()).groupBy("topic", "reason", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("quarantined")
    )
    return bad.join(per_hour, ["topic", "hour"], "left").select(
        "topic", "reason", "hour", "quarantined", (F.col("quarantined") / F.col("_records")).alias("share")
    )


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: raw rows, distinct records, and how each record was accounted for.

    One pass: each row is classified where it is read, rows are grouped by
    record key and fate (copies counted, map-side combined; no line text is
    shuffled), and the per-topic totals are a second, tiny aggregation.
    ``records = wrong_field_count + quarantined + ingested`` holds by
    construction.
    """
    lines = kafka_lines(topic_records(spark, root).select("topic", "partition", "offset", "value", "timestamp"))
    fielded = with_fields(lines)
    formed = F.size(FIELDS) == F.coalesce(expected_field_count(F.col("topic")), F.lit(-1))
    reason = strict_failure_reason(F.col("topic"), F.col(FIELDS))
    fate = F.when(~formed, "wrong_field_count").when(reason.isNotNull(), "quarantined").otherwise("ingested")
    # Copies are equal, so each row is classified before the shuffle and
    # only the record key and its fate travel.
    classified = (
        fielded.select("topic", "partition", "offset", fate.alias("fate"))
        .groupBy("topic", "partition", "offset", "fate")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return classified.groupBy("topic").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("fate") == "wrong_field_count", 1)).alias("wrong_field_count"),
        F.count(F.when(F.col("fate") == "quarantined", 1)).alias("quarantined"),
        F.count(F.when(F.col("fate") == "ingested", 1)).alias("ingested"),
    )


def offset_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, missing offsets and redelivered records."""
    per_offset = (
        topic_records(spark, root)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum("copies").alias("_rows"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "records",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("_rows") - F.col("records")).alias("redelivered"),
        )
    )


def lenient_default_report(spark: SparkSession, root: str) -> DataFrame:
    """Per lenient search column, ingested records whose text fell back to the default.

    All eight counters come from one global aggregation (partial per task,
    one tiny merge), then are unpivoted, so all eight rows are always present.
    """
    fielded = inputs.searches(spark, root, distinct_records=False, keep=("partition", "offset", FIELDS))
    # Flags are computed before the record dedup, so only keys and booleans shuffle.
    flags = fielded.select("partition", "offset", *lenient_fallback_columns()).distinct()
    totals = flags.agg(*[F.count(F.when(F.col(f.name), 1)).alias(f.name) for f in LENIENT_FIELDS])
    stacked = ", ".join(f"'{f.name}', `{f.name}`" for f in LENIENT_FIELDS)
    return totals.selectExpr(f"stack({len(LENIENT_FIELDS)}, {stacked}) as (column_name, fallback_rows)")


def _event_times(spark: SparkSession, root: str) -> DataFrame:
    s = inputs.searches(spark, root, columns=("ts", "arrival_ms")).select(
        F.lit(SEARCH_TOPIC).alias("topic"), "partition", "offset", F.col("ts").alias("event_ms"), "arrival_ms"
    )
    e = inputs.exposures(spark, root, columns=("expose_ts", "arrival_ms")).select(
        F.lit(EXPOSE_TOPIC).alias("topic"), "partition", "offset", F.col("expose_ts").alias("event_ms"), "arrival_ms"
    )
    return s.unionByName(e)


def _lag(event_ms: str = "event_ms") -> F.Column:
    """arrival - event as an exact decimal (64-bit times may be far apart)."""
    return F.col("arrival_ms").cast("decimal(21,0)") - F.col(event_ms).cast("decimal(21,0)")


def implausible_times(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records whose event time is far from arrival (zero, seconds, bad clocks).

    Implausible means more than a day before arrival or more than ten
    minutes after it, the rule the event-time job quarantines by.
    """
    return _event_times(spark, root).where(~plausible())


# Upper bounds (exclusive) of the arrival-lag buckets, in milliseconds.
LAG_BUCKETS = (
    (1_000, "0-1s"),
    (10_000, "1-10s"),
    (60_000, "10-60s"),
    (600_000, "1-10min"),
    (3_600_000, "10-60min"),
)


def lag_bucket(lag: F.Column) -> F.Column:
    out = F.when(lag < 0, F.lit("negative"))
    for bound, label in LAG_BUCKETS:
        out = out.when(lag < bound, F.lit(label))
    return out.otherwise(F.lit("60min+"))


def arrival_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Records per topic and bucket of arrival delay behind event time."""
    return (
        _event_times(spark, root)
        .select("topic", lag_bucket(_lag()).alias("lag_bucket"))
        .groupBy("topic", "lag_bucket")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def tag_log_types(spark: SparkSession, root: str) -> DataFrame:
    """Archived lines labelled search, exposure or charge by type code (null otherwise)."""
    return archive_table(spark, root).select("path", "line_no", tag_log_type("value").alias("log_type"))


def parse_tag_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each ingested search's targeting tags as (tag type, tag id) pairs."""
    return inputs.searches(spark, root, columns=("tag_ids",)).select(
        "partition", "offset", parse_tags("tag_ids").alias("tags")
    )


def shared_sid_searches(spark: SparkSession, root: str) -> DataFrame:
    """Sids held by two or more distinct search rows, which fan one exposure out.

    Two aggregations, both map-side combined: first per distinct row (a hash
    of the whole row spreads evenly), then per sid.
    """
    per_row = inputs.searches(spark, root).groupBy(*SEARCH_COLUMNS).agg(F.count(F.lit(1)).alias("_records"))
    return (
        per_row.groupBy("sid")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("_records").alias("records"))
        .where(F.col("distinct_rows") >= 2)
    )


TOP_SIDS = 100


def top_exposed_sids(spark: SparkSession, root: str, top: int = TOP_SIDS) -> DataFrame:
    """The sids with the most exposures, hot keys and placeholders first.

    Counting is map-side combined; the top ``top`` are taken per task and
    merged (take-ordered), so only ``top`` rows per task reach the final step.
    """
    counts = inputs.exposures(spark, root, columns=("sid",)).groupBy("sid").agg(F.count(F.lit(1)).alias("exposures"))
    order = [F.col("exposures").desc(), F.col("sid").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "sid", "exposures")


def export_search_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ingested searches written back as normalised 20-field lines."""
    return inputs.searches(spark, root).select("partition", "offset", search_line().alias("line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above; see ``inputs.INPUTS_SQL``.

_ALL_LINES_SQL = f"{inputs.topic_lines_sql('search_topic')} UNION ALL {inputs.topic_lines_sql('expose_topic')}"
_RAW_LINES_SQL = (
    'SELECT topic, "partition", "offset", decode(value) AS line, epoch_us("timestamp") // 1000 AS arrival_ms '
    "FROM search_topic UNION ALL "
    'SELECT topic, "partition", "offset", decode(value) AS line, epoch_us("timestamp") // 1000 AS arrival_ms '
    "FROM expose_topic"
)
_CLASSIFIED_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
all_lines AS ({_ALL_LINES_SQL}),
classified AS (
  SELECT *, {inputs.fields_sql('line')} AS f,
         CASE topic WHEN 'ad-search' THEN 20 WHEN 'ad-expose' THEN 4 END AS want FROM all_lines),
formed AS (SELECT * FROM classified WHERE len(f) = want),
bad AS (
  SELECT topic, "partition", "offset", line,
         CASE WHEN topic = 'ad-search' AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NULL THEN 'bad_bid'
              WHEN topic = 'ad-expose' AND {inputs.integer_sql('f[3]', 'BIGINT')} IS NULL THEN 'bad_expose_ts'
         END AS reason
  FROM formed)
"""

KAFKA_LINES_SQL = _RAW_LINES_SQL
DROP_REDELIVERED_RECORDS_SQL = _ALL_LINES_SQL
FILTER_WELL_FORMED_SQL = _CLASSIFIED_SQL + 'SELECT topic, "partition", "offset", line, arrival_ms FROM formed'
INGEST_SEARCHES_SQL = f"WITH {inputs.INPUTS_SQL.strip()} SELECT * FROM searches"
INGEST_EXPOSURES_SQL = f"WITH {inputs.INPUTS_SQL.strip()} SELECT * FROM exposures"
QUARANTINE_BAD_LINES_SQL = _CLASSIFIED_SQL + "SELECT * FROM bad WHERE reason IS NOT NULL"
INGEST_SUMMARY_SQL = _CLASSIFIED_SQL + """,
raw AS (SELECT topic, count(*) AS n FROM (SELECT topic FROM search_topic UNION ALL SELECT topic FROM expose_topic)
        GROUP BY 1),
rec AS (SELECT topic, count(*) AS n FROM all_lines GROUP BY 1),
wrong AS (SELECT topic, count(*) FILTER (WHERE len(f) <> want OR want IS NULL) AS n FROM classified GROUP BY 1),
quar AS (SELECT topic, count(*) FILTER (WHERE reason IS NOT NULL) AS n FROM bad GROUP BY 1),
ing AS (SELECT 'ad-search' AS topic, count(*) AS n FROM searches
        UNION ALL SELECT 'ad-expose', count(*) FROM exposures)
SELECT raw.topic, raw.n AS rows, rec.n AS records, raw.n - rec.n AS redelivered,
       coalesce(wrong.n, 0) AS wrong_field_count, coalesce(quar.n, 0) AS quarantined, coalesce(ing.n, 0) AS ingested
FROM raw JOIN rec USING (topic) LEFT JOIN wrong USING (topic) LEFT JOIN quar USING (topic) LEFT JOIN ing USING (topic)
"""
OFFSET_GAP_REPORT_SQL = """
WITH raw AS (SELECT topic, "partition", "offset" FROM search_topic
             UNION ALL SELECT topic, "partition", "offset" FROM expose_topic)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS redelivered
FROM raw GROUP BY 1, 2
"""
LENIENT_DEFAULT_REPORT_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
ok AS (SELECT f FROM s_fields WHERE len(f) = 20 AND {inputs.integer_sql('f[20]', 'BIGINT')} IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE "
    f"{inputs.integer_sql(f'f[{f.position + 1}]', 'BIGINT' if repr(f.dtype) == 'LongType()' else 'INTEGER')} IS NULL)"
    f" AS fallback_rows FROM ok"
    for f in LENIENT_FIELDS
)
_EVENT_TIMES_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
ev AS (SELECT 'ad-search' AS topic, "partition", "offset", ts AS event_ms, arrival_ms FROM searches
       UNION ALL SELECT 'ad-expose', "partition", "offset", expose_ts, arrival_ms FROM exposures)
"""
IMPLAUSIBLE_TIMES_SQL = _EVENT_TIMES_SQL + """
SELECT * FROM ev
WHERE CAST(arrival_ms AS HUGEINT) - event_ms > 86400000 OR CAST(event_ms AS HUGEINT) - arrival_ms > 600000
"""
ARRIVAL_LAG_REPORT_SQL = _EVENT_TIMES_SQL + """
SELECT topic, CASE WHEN lag < 0 THEN 'negative' WHEN lag < 1000 THEN '0-1s' WHEN lag < 10000 THEN '1-10s'
                   WHEN lag < 60000 THEN '10-60s' WHEN lag < 600000 THEN '1-10min'
                   WHEN lag < 3600000 THEN '10-60min' ELSE '60min+' END AS lag_bucket,
       count(*) AS records
FROM (SELECT topic, CAST(arrival_ms AS HUGEINT) - event_ms AS lag FROM ev) GROUP BY 1, 2
"""
TAG_LOG_TYPES_SQL = f"""
SELECT path, line_no,
       CASE {inputs.integer_sql("split_part(value, chr(9), 1)", 'INTEGER')}
            WHEN 0 THEN 'search' WHEN 1 THEN 'exposure' WHEN 2 THEN 'charge' END AS log_type
FROM archive_lines
"""
SHARED_SID_SEARCHES_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()}
SELECT sid, count(DISTINCT ({inputs.SEARCH_COLUMNS_SQL})) AS distinct_rows, count(*) AS records
FROM searches GROUP BY sid HAVING count(DISTINCT ({inputs.SEARCH_COLUMNS_SQL})) >= 2
"""
TOP_EXPOSED_SIDS_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
c AS (SELECT sid, count(*) AS exposures FROM exposures GROUP BY sid)
SELECT CAST(row_number() OVER (ORDER BY exposures DESC, CAST(sid AS BLOB)) AS INTEGER) AS rank, sid, exposures
FROM c ORDER BY rank LIMIT 100
"""
_SEARCH_LINE_SQL = "concat_ws(chr(9), '0', " + ", ".join(
    f"CAST({f.name} AS VARCHAR)" if f.is_integer else f.name for f in inputs.SEARCH_FIELDS
) + ")"
EXPORT_SEARCH_LINES_SQL = f'WITH {inputs.INPUTS_SQL.strip()} SELECT "partition", "offset", {_SEARCH_LINE_SQL} AS line FROM searches'
PARSE_TAG_IDS_SQL = f"""
WITH {inputs.INPUTS_SQL.strip()},
p AS (SELECT "partition", "offset", generate_subscripts(string_split(tag_ids, ','), 1) AS i,
             unnest(string_split(tag_ids, ',')) AS piece FROM searches),
t AS (SELECT "partition", "offset", i,
             TRY_CAST(split_part(piece, ':', 1) AS INTEGER) AS tag_type,
             TRY_CAST(split_part(piece, ':', 2) AS INTEGER) AS tag_id
      FROM p WHERE regexp_full_match(piece, '[0-9]+:[0-9]+'))
SELECT s."partition", s."offset",
       coalesce(list({{'tag_type': t.tag_type, 'tag_id': t.tag_id}} ORDER BY t.i)
                FILTER (WHERE t.tag_type IS NOT NULL AND t.tag_id IS NOT NULL), []) AS tags
FROM searches s LEFT JOIN t ON s."partition" = t."partition" AND s."offset" = t."offset"
GROUP BY 1, 2
"""
QUARANTINE_BY_HOUR_SQL = _CLASSIFIED_SQL + """,
hours AS (SELECT topic, make_timestamp((arrival_ms - arrival_ms % 3600000) * 1000) AS hour, count(*) AS n
          FROM all_lines GROUP BY 1, 2),
q AS (SELECT b.topic, b.reason, make_timestamp((f.arrival_ms - f.arrival_ms % 3600000) * 1000) AS hour
      FROM bad b JOIN formed f USING (topic, "partition", "offset") WHERE b.reason IS NOT NULL)
SELECT q.topic, q.reason, q.hour, count(*) AS quarantined, count(*) / any_value(h.n) AS share
FROM q JOIN hours h USING (topic, hour) GROUP BY 1, 2, 3
"""
