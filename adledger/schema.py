"""Column layout of the three log record kinds.

A search line has 20 tab-separated positions, an exposure line 4 and a charge
line 22 (``2``, the exposure time, then a whole search line). This module is
the one place that knows the positions, Spark types and parse rules; ingest
and export are both driven from it, so a parsed row always writes back to a
line that parses to the same row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SEARCH_TOPIC = "ad-search"
EXPOSE_TOPIC = "ad-expose"

SEARCH_FIELD_COUNT = 20
EXPOSE_FIELD_COUNT = 4
CHARGE_FIELD_COUNT = 22

# Type codes written in field 0 of each line kind.
SEARCH_CODE = 0
EXPOSE_CODE = 1
CHARGE_CODE = 2

# Billing windows, in milliseconds.
BATCH_MS = 10_000  # arrival batch of the deployed micro-batch job
HORIZON_MS = 20_000  # an exposure counts within 20 s after its search


@dataclass(frozen=True)
class Field:
    """One position of a search line.

    ``parse`` is ``"text"`` (kept verbatim), ``"lenient"`` (an integer that
    falls back to ``default`` when the text is not one) or ``"strict"`` (an
    integer whose failure rejects the whole line).
    """

    name: str
    position: int
    dtype: T.DataType
    parse: str
    default: int | None = None

    @property
    def is_integer(self) -> bool:
        return self.parse in ("lenient", "strict")


LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()

# Positions 1..19 of a search line, in line order (position 0 is the type code).
SEARCH_FIELDS: tuple[Field, ...] = (
    Field("sid", 1, STRING, "text"),
    Field("ts", 2, LONG, "lenient", 0),
    Field("tid", 3, STRING, "text"),
    Field("request_id", 4, STRING, "text"),
    Field("resource_type", 5, LONG, "lenient", 0),
    Field("slot_code", 6, STRING, "text"),
    Field("slot_type", 7, LONG, "lenient", 0),
    Field("width", 8, INT, "lenient", 0),
    Field("height", 9, INT, "lenient", 0),
    Field("material_type", 10, STRING, "text"),
    Field("mac", 11, STRING, "text"),
    Field("ip", 12, STRING, "text"),
    Field("plan_id", 13, INT, "lenient", -1),
    Field("unit_id", 14, INT, "lenient", 0),
    Field("idea_id", 15, STRING, "text"),
    Field("ad_code", 16, STRING, "text"),
    Field("tag_ids", 17, STRING, "text"),
    Field("region_id", 18, INT, "lenient", 0),
    Field("bid", 19, LONG, "strict"),
)

SEARCH_COLUMNS: tuple[str, ...] = tuple(f.name for f in SEARCH_FIELDS)
LENIENT_FIELDS: tuple[Field, ...] = tuple(f for f in SEARCH_FIELDS if f.parse == "lenient")

# Exposure line: 0 type code, 1 sid, 2 exposure time (strict), 3 opaque token.
EXPOSE_SID_POS = 1
EXPOSE_TS_POS = 2

RECORD_KEY = ("topic", "partition", "offset")

SEARCH_SCHEMA = T.StructType(
    [T.StructField("partition", INT), T.StructField("offset", LONG), T.StructField("arrival_ms", LONG)]
    + [T.StructField(f.name, f.dtype) for f in SEARCH_FIELDS]
)
EXPOSE_SCHEMA = T.StructType(
    [
        T.StructField("partition", INT),
        T.StructField("offset", LONG),
        T.StructField("arrival_ms", LONG),
        T.StructField("sid", STRING),
        T.StructField("expose_ts", LONG),
    ]
)
CHARGE_COLUMNS: tuple[str, ...] = ("expose_ts",) + SEARCH_COLUMNS
CHARGE_SCHEMA = T.StructType(
    [T.StructField("expose_ts", LONG)] + [T.StructField(f.name, f.dtype) for f in SEARCH_FIELDS]
)

# Spark's Kafka source schema; landed topic tables use it as well.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", STRING),
        T.StructField("partition", INT),
        T.StructField("offset", LONG),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", INT),
    ]
)


def with_field(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """A copy of ``schema`` with one more nullable field (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype)])
