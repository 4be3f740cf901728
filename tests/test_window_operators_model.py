"""The latest-search lookup and per-record watermarks against brute force."""

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from adledger.operators.horizon import latest_search_within_horizon
from adledger.operators.watermark import flag_on_time, topic_maxima
from tests.rows import expose_row, exposures_df

SIDS = ["a", "-", ""]
TOP = 2**63 - 1
times = st.one_of(
    st.integers(min_value=-45_000, max_value=45_000),
    st.sampled_from([0, 19_999, 20_000, 20_001, 40_000, -1, -20_000, TOP, TOP - 20_000, -TOP - 1]),
)
SETTINGS = settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@example(searches=[("a", 0)], exposures=[("a", 0), ("a", 20_000), ("a", 20_001), ("a", -1)])
@example(searches=[("a", 0), ("a", 15_000)], exposures=[("a", 10_000), ("a", 19_000), ("a", 19_000), ("a", 30_000)])
@given(searches=st.lists(st.tuples(st.sampled_from(SIDS), times), max_size=10),
       exposures=st.lists(st.tuples(st.sampled_from(SIDS), times), max_size=10))
def test_latest_search_matches_brute_force(spark, searches, exposures):
    s = spark.createDataFrame(searches or [("z", 0)], "sid string, ts bigint")
    if not searches:
        s = s.where("false")
    e = exposures_df(spark, [expose_row(sid, t, i) for i, (sid, t) in enumerate(exposures)])
    got = {r["offset"] - 0: (r["in_interval"], r["earliest_in_interval"])
           for r in latest_search_within_horizon(e, s).collect()}

    def earliest(sid, t):
        return any(
            sa == sid and ts <= t <= ts + 20_000
            and not any(sb == sid and ts <= u < t for sb, u in exposures)
            for sa, ts in searches
        )

    want = {
        i: (any(sa == sid and ts <= t <= ts + 20_000 for sa, ts in searches), earliest(sid, t))
        for i, (sid, t) in enumerate(exposures)
    }
    assert got == want


arrivals = st.one_of(
    st.integers(min_value=0, max_value=3_000),
    st.sampled_from([59_999, 60_000, 60_001, 119_999, 120_000, 180_050, 600_000]),
)
events = st.integers(min_value=-60_000, max_value=60_000)


@SETTINGS
@example(rows=[("s", 100, 50_000), ("s", 100, 0), ("s", 101, 29_999), ("s", 101, 30_000)], split=0)
@example(rows=[("s", 59_999, 90_000), ("s", 60_001, 69_999), ("e", 120_000, 5), ("s", 180_050, 70_000)], split=60_000)
@given(rows=st.lists(st.tuples(st.sampled_from(["s", "e"]), arrivals, events), max_size=14),
       split=st.integers(min_value=0, max_value=200_000))
def test_on_time_flags_match_brute_force(spark, rows, split):
    """Flags over one batch equal flags over two batches split at an arrival
    time, with the first batch's maxima carried into the second."""
    schema = "id int, topic string, arrival_ms bigint, event_ms bigint"
    data = [(i, t, a, ev) for i, (t, a, ev) in enumerate(rows)]

    def brute(i):
        _, topic, a, ev = data[i]
        earlier = [x[3] for x in data if x[1] == topic and x[2] < a]
        return not earlier or ev >= max(earlier) - 20_000

    want = {i: brute(i) for i in range(len(data))}
    whole = spark.createDataFrame(data, schema)
    got = {r["id"]: r["on_time"] for r in flag_on_time(whole, slice_ms=100).collect()}
    assert got == want

    first = spark.createDataFrame([d for d in data if d[2] < split], schema)
    second = spark.createDataFrame([d for d in data if d[2] >= split], schema)
    prior = topic_maxima(first)
    staged = {r["id"]: r["on_time"] for r in flag_on_time(first, slice_ms=100).collect()}
    staged.update({r["id"]: r["on_time"] for r in flag_on_time(second, prior=prior, slice_ms=100).collect()})
    assert staged == want
