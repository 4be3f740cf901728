"""The micro-batch rule on tables equals a batch-by-batch model of the live job.

The model walks arrival batches in order (empty batches included), keeps the
earliest exposure per sid, subtracts the sids that survived the batch
before, and joins the survivors with the searches of this batch and the
last. Inputs are random and small, with few sids so that runs, gaps and
shared sids are common.
"""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adledger.operators.charges import micro_batch_charges
from tests.rows import BASE_MS, expose_row, exposures_df, search_row, searches_df

SIDS = ["a", "b", "-", ""]
times = st.integers(min_value=0, max_value=80_000)
searches_st = st.lists(st.tuples(st.sampled_from(SIDS), times, times), max_size=12)
exposures_st = st.lists(st.tuples(st.sampled_from(SIDS), times, times), max_size=20)


def model(searches, exposures):
    by_batch_e = defaultdict(list)
    for sid, t, arrival in exposures:
        by_batch_e[arrival // 10_000].append((sid, t))
    by_batch_s = defaultdict(list)
    for sid, t, arrival in searches:
        by_batch_s[arrival // 10_000].append((sid, t))
    batches = [b for b in list(by_batch_e) + list(by_batch_s)]
    charges = Counter()
    survived = {}
    if not batches:
        return charges
    for b in range(min(batches), max(batches) + 2):
        earliest = {}
        for sid, t in by_batch_e.get(b, []):
            earliest[sid] = min(t, earliest.get(sid, t))
        kept = {sid: t for sid, t in earliest.items() if sid not in survived}
        for sid, ts in by_batch_s.get(b - 1, []) + by_batch_s.get(b, []):
            if sid in kept:
                charges[(sid, ts, kept[sid])] += 1
        survived = kept
    return charges


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(searches=searches_st, exposures=exposures_st)
def test_matches_sequential_model(spark, searches, exposures):
    s_rows = [search_row(sid, BASE_MS + t, i, BASE_MS + a) for i, (sid, t, a) in enumerate(searches)]
    e_rows = [expose_row(sid, BASE_MS + t, 1000 + i, BASE_MS + a) for i, (sid, t, a) in enumerate(exposures)]
    got = Counter(
        (r["sid"], r["ts"] - BASE_MS, r["expose_ts"] - BASE_MS)
        for r in micro_batch_charges(searches_df(spark, s_rows), exposures_df(spark, e_rows)).collect()
    )
    want = model([(s, t, a) for s, t, a in searches], [(s, t, a) for s, t, a in exposures])
    assert got == want

