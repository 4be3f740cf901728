"""Typed inputs shared by the reports: landed records -> parsed rows.

Redelivered copies of a Kafka record are equal in every column, so they are
removed *after* the field-count filter and the parse (dropping a copy and
filtering commute): the dedup shuffle then carries only well-formed, typed,
column-pruned rows. Because copies are equal, ``distinct()`` over those rows
is the same as deduplicating on the record key, and it plans as a hash
aggregate with map-side partial dedup (``dropDuplicates`` on a key would
keep ``first()`` of each string column, which needs a sort-based
aggregate). Consumers that only take a minimum over exposures, or collapse
identical search rows anyway, skip the dedup and its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.integers import decimal_digit_table
from adledger.operators.ingest import (
    FIELDS,
    parse_exposures,
    parse_searches,
    quarantine,
    well_formed,
    with_fields,
)
from adledger.schema import SEARCH_FIELDS, SEARCH_TOPIC
from adledger.sources.landed import expose_records, search_records, second_site_records, topic_records
from adledger.sources.topics import kafka_lines

KEEP = ("partition", "offset", "arrival_ms")


def _lines(records: DataFrame) -> DataFrame:
    return kafka_lines(records.select("topic", "partition", "offset", "value", "timestamp"))


def well_formed_lines(records: DataFrame) -> DataFrame:
    """Lines with their ``fields``, well-formed only, copies not yet removed."""
    return well_formed(with_fields(_lines(records)))


def searches(spark: SparkSession, root: str, distinct_records: bool = True, on_error: str = "quarantine",
             keep: tuple[str, ...] = KEEP, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Ingested searches: well formed, integer bid; one row per record by default.

    ``columns`` selects the output (the record key ``partition, offset`` is
    always kept) before the dedup, so its shuffle carries only those.
    """
    parsed = parse_searches(well_formed_lines(search_records(spark, root)), keep=keep, on_error=on_error)
    parsed = parsed.where(F.col("bid").isNotNull())
    if columns is not None:
        parsed = parsed.select("partition", "offset", *[c for c in columns if c not in ("partition", "offset")])
    return parsed.distinct() if distinct_records else parsed


def exposures(spark: SparkSession, root: str, distinct_records: bool = True, on_error: str = "quarantine",
              keep: tuple[str, ...] = KEEP, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Ingested exposures: well formed, integer exposure time; one row per record by default.

    ``columns`` works as for ``searches``.
    """
    parsed = parse_exposures(well_formed_lines(expose_records(spark, root)), keep=keep, on_error=on_error)
    parsed = parsed.where(F.col("expose_ts").isNotNull())
    if columns is not None:
        parsed = parsed.select("partition", "offset", *[c for c in columns if c not in ("partition", "offset")])
    return parsed.distinct() if distinct_records else parsed


def searches_of_both_sites(spark: SparkSession, root: str, columns: tuple[str, ...]) -> DataFrame:
    """``columns`` of the ingested searches of both ad-server sites, one row per record.

    The sites number their records apart, so a record is told by its table as well.
    """

    def one(records: DataFrame, table: int) -> DataFrame:
        lines = well_formed_lines(records.withColumn("topic", F.lit(SEARCH_TOPIC)))
        parsed = parse_searches(lines, keep=("partition", "offset")).where(F.col("bid").isNotNull())
        return parsed.select(F.lit(table).alias("_table"), "partition", "offset", *columns)

    both = one(search_records(spark, root), 0).unionByName(one(second_site_records(spark, root), 1))
    return both.distinct().select(*columns)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed records of both topics failing a strict field, one row per record."""
    return quarantine(well_formed_lines(topic_records(spark, root))).distinct()


__all__ = ["FIELDS", "exposures", "quarantined", "searches", "well_formed_lines"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the typed inputs, over views named after the
# landed tables (search_topic, expose_topic, archive_lines). The reports'
# reference queries start with ``WITH`` + ``INPUTS_SQL``; tests compare each
# query with its reference on small tables.

_DUCK_TYPES = {"LongType()": "BIGINT", "IntegerType()": "INTEGER"}


def integer_sql(text: str, sql_type: str) -> str:
    """DuckDB form of the integer grammar: null unless ``text`` is integer text."""
    source, target = decimal_digit_table()
    norm = f"translate({text}, '{source}', '{target}')"
    return f"(CASE WHEN regexp_full_match({norm}, '[+-]?[0-9]+') THEN TRY_CAST({norm} AS {sql_type}) END)"


def fields_sql(line: str) -> str:
    return (f"(CASE WHEN rtrim({line}, chr(9)) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({line}, chr(9)), chr(9)) END)")


def search_select_sql() -> str:
    cols = []
    for f in SEARCH_FIELDS:
        text = f"f[{f.position + 1}]"
        if f.parse == "text":
            cols.append(f"{text} AS {f.name}")
        else:
            typ = _DUCK_TYPES[repr(f.dtype)]
            value = integer_sql(text, typ)
            cols.append(f"coalesce({value}, {f.default}) AS {f.name}" if f.parse == "lenient" else f"{value} AS {f.name}")
    return ", ".join(cols)


def topic_lines_sql(table: str) -> str:
    return (f'SELECT DISTINCT topic, "partition", "offset", decode(value) AS line, '
            f'epoch_us("timestamp") // 1000 AS arrival_ms FROM {table}')


SEARCH_COLUMNS_SQL = ", ".join(f.name for f in SEARCH_FIELDS)

INPUTS_SQL = f"""
s_lines AS ({topic_lines_sql('search_topic')}),
s_fields AS (SELECT *, {fields_sql('line')} AS f FROM s_lines),
searches AS (
  SELECT "partition", "offset", arrival_ms, {search_select_sql()}
  FROM s_fields WHERE len(f) = 20 AND {integer_sql('f[20]', 'BIGINT')} IS NOT NULL),
e_lines AS ({topic_lines_sql('expose_topic')}),
e_fields AS (SELECT *, {fields_sql('line')} AS f FROM e_lines),
exposures AS (
  SELECT "partition", "offset", arrival_ms, f[2] AS sid, {integer_sql('f[3]', 'BIGINT')} AS expose_ts
  FROM e_fields WHERE len(f) = 4 AND {integer_sql('f[3]', 'BIGINT')} IS NOT NULL),
micro_dedup AS (SELECT sid, arrival_ms // 10000 AS b, min(expose_ts) AS expose_ts FROM exposures GROUP BY 1, 2),
micro_runs AS (SELECT *, b - row_number() OVER (PARTITION BY sid ORDER BY b) AS run FROM micro_dedup),
micro_survivors AS (SELECT sid, b, expose_ts FROM micro_runs
  QUALIFY row_number() OVER (PARTITION BY sid, run ORDER BY b) % 2 = 1),
micro_charges AS (
  SELECT k.expose_ts, {', '.join('s.' + f.name for f in SEARCH_FIELDS)}, k.b AS batch
  FROM searches s JOIN micro_survivors k ON s.sid = k.sid AND k.b - s.arrival_ms // 10000 IN (0, 1)),
event_charges AS (
  SELECT min(e.expose_ts) AS expose_ts, {', '.join('s.' + f.name for f in SEARCH_FIELDS)}
  FROM (SELECT DISTINCT {SEARCH_COLUMNS_SQL} FROM searches) s
  JOIN exposures e ON s.sid = e.sid AND e.expose_ts >= s.ts AND CAST(e.expose_ts AS HUGEINT) - s.ts <= 20000
  GROUP BY ALL)
"""
