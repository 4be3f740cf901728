"""Ingest: log lines -> typed search and exposure tables plus a quarantine.

Input is a DataFrame of lines (``topic, partition, offset, line, arrival_ms``).
A record is well formed when its line has the field count of its topic's log
type: 20 for ``ad-search``, 4 for ``ad-expose`` (field 0, the type code, is
not checked). Well-formed records are then parsed:

* search text fields are kept verbatim; eight integer fields are lenient and
  fall back to a default; ``bid`` is strict;
* the exposure time is strict.

A record failing a strict field is, by default, left out of the typed table
and listed in the quarantine with a reason. ``on_error="fail"`` instead stops
the job on the first such record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions import field, integer_or_null, lenient_integer, split_fields
from adledger.schema import (
    EXPOSE_FIELD_COUNT,
    EXPOSE_SID_POS,
    EXPOSE_TOPIC,
    EXPOSE_TS_POS,
    LONG,
    SEARCH_FIELD_COUNT,
    SEARCH_FIELDS,
    SEARCH_TOPIC,
)

FIELDS = "fields"
BAD_BID = "bad_bid"
BAD_EXPOSE_TS = "bad_expose_ts"
ON_ERROR = ("quarantine", "fail")


def expected_field_count(topic: Column) -> Column:
    return (
        F.when(topic == SEARCH_TOPIC, F.lit(SEARCH_FIELD_COUNT))
        .when(topic == EXPOSE_TOPIC, F.lit(EXPOSE_FIELD_COUNT))
    )


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the line's fields as an array column ``fields``, computed once per line.

    The array comes out of a one-element generator rather than a projection.
    Catalyst pushes filters on parsed fields (field count, strict fields)
    below a projection by inlining the split into each of them, and a filter
    does no common-subexpression elimination, so the line would be split
    several times; a filter on a generator's output stays above it.
    """
    return lines.select("*", F.explode(F.array(split_fields(line))).alias(FIELDS))


def well_formed(fielded: DataFrame, topic_col: str = "topic") -> DataFrame:
    """Rows whose field count matches their topic's log type."""
    return fielded.where(F.size(FIELDS) == expected_field_count(F.col(topic_col)))


def _strict(value: Column, on_error: str, what: str) -> Column:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")
    if on_error == "quarantine":
        return value
    message = F.concat(
        F.lit(f"{what} is not an integer in record "),
        F.coalesce(F.col("partition").cast("string"), F.lit("?")),
        F.lit("/"),
        F.coalesce(F.col("offset").cast("string"), F.lit("?")),
    )
    return F.coalesce(value, F.raise_error(message).cast(LONG))


def search_columns(on_error: str = "quarantine", shift: int = 0) -> list[Column]:
    """Typed search columns from ``fields``; ``bid`` is null when not an integer.

    ``shift`` is where the search line starts within ``fields``: 0 for a
    search line, 2 for a charge line (``2``, exposure time, search line).
    """
    out = []
    for f in SEARCH_FIELDS:
        text = field(FIELDS, f.position + shift)
        if f.parse == "text":
            value = text
        elif f.parse == "lenient":
            value = lenient_integer(text, f.dtype, f.default)
        else:
            value = _strict(integer_or_null(text, f.dtype), on_error, f.name)
        out.append(value.alias(f.name))
    return out


def parse_searches(fielded: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "arrival_ms"),
                   on_error: str = "quarantine") -> DataFrame:
    """Typed searches of well-formed search rows, bid still nullable (see ``accepted``)."""
    return fielded.select(*keep, *search_columns(on_error))


def expose_columns(on_error: str = "quarantine") -> list[Column]:
    return [
        field(FIELDS, EXPOSE_SID_POS).alias("sid"),
        _strict(integer_or_null(field(FIELDS, EXPOSE_TS_POS), LONG), on_error, "expose_ts").alias("expose_ts"),
    ]


def parse_exposures(fielded: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "arrival_ms"),
                    on_error: str = "quarantine") -> DataFrame:
    return fielded.select(*keep, *expose_columns(on_error))


def charge_columns(on_error: str = "quarantine") -> list[Column]:
    """Typed charge columns (``expose_ts`` and the 19 search columns) of a charge line."""
    expose_ts = _strict(integer_or_null(field(FIELDS, 1), LONG), on_error, "expose_ts")
    return [expose_ts.alias("expose_ts"), *search_columns(on_error, shift=2)]


def strict_failure_reason(topic: Column, fields: Column) -> Column:
    """Reason a well-formed record fails its strict field, or null when it passes."""
    bid = integer_or_null(field(fields, 19), LONG)
    expose_ts = integer_or_null(field(fields, EXPOSE_TS_POS), LONG)
    return (
        F.when((topic == SEARCH_TOPIC) & bid.isNull(), F.lit(BAD_BID))
        .when((topic == EXPOSE_TOPIC) & expose_ts.isNull(), F.lit(BAD_EXPOSE_TS))
    )


def quarantine(fielded_well_formed: DataFrame) -> DataFrame:
    """``topic, partition, offset, line, reason`` of records failing a strict field."""
    return (
        fielded_well_formed.select(
            "topic", "partition", "offset", "line",
            strict_failure_reason(F.col("topic"), F.col(FIELDS)).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def tag_log_type(line: Column | str) -> Column:
    """``search``/``exposure``/``charge`` from the type code before the first tab."""
    line = F.col(line) if isinstance(line, str) else line
    code = integer_or_null(F.substring_index(line, "\t", 1), T.IntegerType())
    return (
        F.when(code == 0, F.lit("search"))
        .when(code == 1, F.lit("exposure"))
        .when(code == 2, F.lit("charge"))
    )


def lenient_fallback_columns() -> list[Column]:
    """One boolean column per lenient search field: true when its text fell back."""
    return [
        integer_or_null(field(FIELDS, f.position), f.dtype).isNull().alias(f.name)
        for f in SEARCH_FIELDS
        if f.parse == "lenient"
    ]
