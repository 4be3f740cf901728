"""Builders of small typed inputs for tests."""

from __future__ import annotations

from adledger.schema import EXPOSE_SCHEMA, SEARCH_FIELDS, SEARCH_SCHEMA

BASE_MS = 1_700_000_000_000  # a batch boundary


def search_row(sid: str, ts: int, offset: int, arrival_ms: int | None = None, **overrides):
    values = {f.name: ("" if f.parse == "text" else 0) for f in SEARCH_FIELDS}
    values.update(sid=sid, ts=ts, tid="t1", slot_code="slot1", plan_id=10, bid=1500)
    values.update(overrides)
    return (0, offset, ts if arrival_ms is None else arrival_ms, *[values[f.name] for f in SEARCH_FIELDS])


def expose_row(sid: str, expose_ts: int, offset: int, arrival_ms: int | None = None):
    return (0, offset, expose_ts if arrival_ms is None else arrival_ms, sid, expose_ts)


def searches_df(spark, rows):
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def exposures_df(spark, rows):
    return spark.createDataFrame(rows, EXPOSE_SCHEMA)
