"""Horizon matching against brute force on random inputs.

Few sids, times near bucket edges and extreme 64-bit values make ties,
bucket crossings and overflow likely.
"""

from collections import Counter

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from adledger.operators.charges import event_time_charges
from adledger.operators.horizon import earliest_exposure_within_horizon, pairs_within_horizon
from adledger.schema import SEARCH_COLUMNS
from tests.rows import expose_row, exposures_df, search_row, searches_df

SIDS = ["a", "-", ""]
TOP = 2**63 - 1
times = st.one_of(
    st.integers(min_value=-45_000, max_value=45_000),
    st.sampled_from([0, 19_999, 20_000, 20_001, 39_999, 40_000, -1, -20_000, TOP, TOP - 20_000, -TOP - 1]),
)
rows_st = st.lists(st.tuples(st.sampled_from(SIDS), times), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def inside(ts, e):
    return ts <= e <= ts + 20_000


@SETTINGS
@given(searches=rows_st, exposures=rows_st)
def test_pairs_match_brute_force(spark, searches, exposures):
    s = searches_df(spark, [search_row(sid, t, i) for i, (sid, t) in enumerate(searches)])
    e = exposures_df(spark, [expose_row(sid, t, 100 + i) for i, (sid, t) in enumerate(exposures)])
    got = Counter((r["sid"], r["ts"], r["expose_ts"]) for r in pairs_within_horizon(s, e).collect())
    want = Counter((sa, ts, te) for sa, ts in searches for sb, te in exposures if sa == sb and inside(ts, te))
    assert got == want


@SETTINGS
@given(searches=rows_st, exposures=rows_st)
def test_event_time_rule_matches_brute_force(spark, searches, exposures):
    s = searches_df(spark, [search_row(sid, t, i) for i, (sid, t) in enumerate(searches)])
    e = exposures_df(spark, [expose_row(sid, t, 100 + i) for i, (sid, t) in enumerate(exposures)])
    got = Counter((r["sid"], r["ts"], r["expose_ts"]) for r in event_time_charges(s, e).collect())
    want = Counter()
    for sid, ts in set(searches):
        hits = [te for sb, te in exposures if sb == sid and inside(ts, te)]
        if hits:
            want[(sid, ts, min(hits))] += 1
    assert got == want


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@example(searches=[("a", 0)], exposures=[("a", 0), ("a", 0)])
@given(searches=rows_st, exposures=rows_st)
def test_second_exposure_matches_brute_force(spark, searches, exposures):
    s = searches_df(spark, [search_row(sid, t, i) for i, (sid, t) in enumerate(searches)])
    e = exposures_df(spark, [expose_row(sid, t, 100 + i) for i, (sid, t) in enumerate(exposures)])
    got = {
        (r["sid"], r["ts"]): (r["expose_ts"], r["second_expose_ts"] is not None and inside(r["ts"], r["second_expose_ts"]))
        for r in earliest_exposure_within_horizon(s.select(*SEARCH_COLUMNS), e, list(SEARCH_COLUMNS),
                                                  with_second=True).collect()
    }
    want = {}
    for sid, ts in set(searches):
        hits = sorted(te for sb, te in exposures if sb == sid and inside(ts, te))
        if hits:
            want[(sid, ts)] = (hits[0], len(hits) >= 2)
    assert got == want


def test_fail_mode_stops_on_bad_strict_field(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import CapturedException

    from adledger.operators.ingest import parse_searches, well_formed, with_fields

    line = "0\ts1\t1\tt\tr\t1\tsl\t2\t3\t4\timg\t-\tip\t10\t20\ti\tad\t1:1\t5\tabc"
    df = spark.createDataFrame([("ad-search", 0, 7, line, 0)],
                               "topic string, partition int, offset bigint, line string, arrival_ms bigint")
    fielded = well_formed(with_fields(df))
    assert parse_searches(fielded).first()["bid"] is None
    with pytest.raises((PySparkException, CapturedException), match="bid is not an integer"):
        parse_searches(fielded, on_error="fail").collect()
