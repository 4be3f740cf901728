"""Ingest of raw records: field counts, lenient and strict fields, quarantine, export."""

import pytest
from pyspark.sql import functions as F

from adledger.functions import search_line
from adledger.operators.ingest import (
    parse_exposures,
    parse_searches,
    quarantine,
    tag_log_type,
    well_formed,
    with_fields,
)

TAB = "\t"
SEARCH = "0\ts1\t1700000001000\tt1\tr1\t1\tslot1\t2\t300\t250\timg\t-\t192.0.2.1\t10\t20\ti1\tad1\t1:11,2:22\t5\t1500"


def lines_df(spark, topic, lines):
    rows = [(topic, 0, i, line, 1_700_000_000_000) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, line string, arrival_ms bigint")


@pytest.mark.parametrize(
    "line, kept",
    [
        ("1\ta\t5\tx", True),
        ("1\ta\t5\tx\t\t", True),
        ("1\ta\t5\t", False),
        ("1\ta\t5\tx\ty", False),
        ("\t\t\t", False),
        ("9\ta\t5\tx", True),
        ("1\t\t5\tx", True),
    ],
)
def test_exposure_field_count(spark, line, kept):
    got = well_formed(with_fields(lines_df(spark, "ad-expose", [line]))).count()
    assert got == (1 if kept else 0)


def test_exposure_strict_time_goes_to_quarantine(spark):
    df = well_formed(with_fields(lines_df(spark, "ad-expose", ["1\ta\t5\tx", "1\ta\t5.0\tx", "1\ta\t 5\tx"])))
    parsed = parse_exposures(df).where(F.col("expose_ts").isNotNull()).collect()
    assert [(r["sid"], r["expose_ts"]) for r in parsed] == [("a", 5)]
    reasons = sorted((r["offset"], r["reason"]) for r in quarantine(df).collect())
    assert reasons == [(1, "bad_expose_ts"), (2, "bad_expose_ts")]


def _with_field(pos, text):
    parts = SEARCH.split(TAB)
    parts[pos] = text
    return TAB.join(parts)


@pytest.mark.parametrize(
    "pos, text, exported",
    [
        (0, "9", "0"),
        (2, "abc", "0"),
        (3, "", ""),
        (5, "2147483648", "2147483648"),
        (8, "2147483648", "0"),
        (8, "+007", "7"),
        (8, " 7", "0"),
        (9, "7.0", "0"),
        (13, "-", "-1"),
        (14, "-", "0"),
        (19, "-5", "-5"),
    ],
)
def test_search_field_exported(spark, pos, text, exported):
    df = well_formed(with_fields(lines_df(spark, "ad-search", [_with_field(pos, text)])))
    row = parse_searches(df).select(search_line().alias("line")).first()
    assert row["line"].split(TAB)[pos] == exported


def test_bad_bid_quarantined_and_empty_bid_dropped(spark):
    df = well_formed(with_fields(lines_df(spark, "ad-search", [_with_field(19, "abc"), _with_field(19, "")])))
    assert df.count() == 1  # an empty bid leaves 19 fields
    assert parse_searches(df).where(F.col("bid").isNotNull()).count() == 0
    assert [r["reason"] for r in quarantine(df).collect()] == ["bad_bid"]


def test_export_then_parse_is_identity(spark):
    odd = [SEARCH, _with_field(8, "+0300"), _with_field(3, "Tp ü "), _with_field(13, "N/A"), _with_field(17, "")]
    parsed = parse_searches(well_formed(with_fields(lines_df(spark, "ad-search", odd))))
    exported = parsed.select("partition", "offset", "arrival_ms", F.lit("ad-search").alias("topic"),
                             search_line().alias("line"))
    reparsed = parse_searches(well_formed(with_fields(exported)))
    assert sorted(parsed.collect()) == sorted(reparsed.collect())


@pytest.mark.parametrize(
    "line, kind",
    [("0\ta", "search"), ("1\ta", "exposure"), ("2\t5", "charge"), ("+01\tx", "exposure"), ("3\ta", None),
     ("#fields type sid", None), ("", None), ("0", "search")],
)
def test_tag_log_type(spark, line, kind):
    got = spark.createDataFrame([(line,)], "v string").select(tag_log_type("v")).first()[0]
    assert got == kind
