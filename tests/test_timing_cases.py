"""The two charging rules on hand-built timing cases.

Times are seconds after a batch boundary; arrival equals event time; batches
last 10 s and the horizon is 20 s. The case name is the sid.
"""

from collections import Counter

from adledger.operators.charges import event_time_charges, micro_batch_charges
from tests.rows import BASE_MS, expose_row, exposures_df, search_row, searches_df

# sid: (search seconds, exposure seconds, micro-batch charges, event-time charges)
CASES = {
    "same": ([1], [4], [(1, 4)], [(1, 4)]),
    "next": ([1], [15], [(1, 15)], [(1, 15)]),
    "phase": ([9], [21], [], [(9, 21)]),
    "edge": ([0], [20], [], [(0, 20)]),
    "late": ([1], [25], [], []),
    "dup": ([1], [6, 3], [(1, 3)], [(1, 3)]),
    "repeat": ([1], [4, 12], [(1, 4)], [(1, 4)]),
    "early": ([8], [2], [(8, 2)], []),
    "shadow": ([11], [5, 13], [], [(11, 13)]),
    "third": ([11], [5, 13, 22], [(11, 22)], [(11, 13)]),
    "fanout": ([1, 2], [5], [(1, 5), (2, 5)], [(1, 5), (2, 5)]),
    "twin": ([1, 1], [5], [(1, 5), (1, 5)], [(1, 5)]),
    "orphan": ([], [5], [], []),
    "unseen": ([1], [], [], []),
    "reuse": ([1, 41], [3, 43], [(1, 3), (41, 43)], [(1, 3), (41, 43)]),
}


def _inputs(spark):
    s_rows, e_rows, n = [], [], 0
    for sid, (ss, es, _, _) in CASES.items():
        for sec in ss:
            n += 1
            s_rows.append(search_row(sid, BASE_MS + sec * 1000, n))
        for sec in es:
            n += 1
            e_rows.append(expose_row(sid, BASE_MS + sec * 1000, n))
    return searches_df(spark, s_rows), exposures_df(spark, e_rows)


def _charged(df):
    return Counter(
        (r["sid"], (r["ts"] - BASE_MS) // 1000, (r["expose_ts"] - BASE_MS) // 1000) for r in df.collect()
    )


def _expected(column):
    return Counter((sid, s, e) for sid, case in CASES.items() for s, e in case[column])


def test_micro_batch_rule(spark):
    searches, exposures = _inputs(spark)
    got = _charged(micro_batch_charges(searches, exposures))
    assert got == _expected(2)
    assert sum(got.values()) == 12


def test_event_time_rule(spark):
    searches, exposures = _inputs(spark)
    got = _charged(event_time_charges(searches, exposures))
    assert got == _expected(3)
    assert sum(got.values()) == 13


def test_extreme_times_do_not_overflow(spark):
    top = 9_223_372_036_854_775_807
    searches = searches_df(spark, [search_row("x", top - 5, 1), search_row("y", -top - 1, 2)])
    exposures = exposures_df(spark, [expose_row("x", top, 3), expose_row("y", -top - 1, 4), expose_row("y", top, 5)])
    got = {(r["sid"], r["expose_ts"]) for r in event_time_charges(searches, exposures).collect()}
    assert got == {("x", top), ("y", -top - 1)}


def test_sliding_searches_equal_expanded_survivors(spark):
    from adledger.operators.batches import assign_batch, slide_searches, visible_batches
    from adledger.operators.charges import surviving_exposures

    searches, exposures = _inputs(spark)
    survivors = surviving_exposures(exposures)
    s = assign_batch(searches.select("sid", "ts", "arrival_ms"))
    slid = slide_searches(s).join(
        survivors.withColumnRenamed("batch", "visible_batch"), ["sid", "visible_batch"]
    ).select("sid", "ts", "expose_ts")
    mirrored = s.withColumnRenamed("batch", "search_batch").join(
        visible_batches(survivors), ["sid", "search_batch"]
    ).select("sid", "ts", "expose_ts")
    assert sorted(slid.collect()) == sorted(mirrored.collect())
    assert slid.count() == 12
