"""Exposure facts, sid collisions and busiest device spans against brute force.

Each random case gets sids or devices of its own, so one Spark job checks all of
them. Times near slice and bucket edges and at the ends of the 64-bit range are likely.
"""

import random
from collections import defaultdict

from adledger.operators.collisions import sid_collisions
from adledger.operators.stitch import exposure_facts
from adledger.plans.traffic import busiest_spans
from tests.rows import expose_row, exposures_df, search_row, searches_df

TOP = 2**63 - 1
EDGES = [0, 999, 1_000, 1_001, -1, -1_000, TOP, TOP - 1_000, -TOP - 1, -TOP]


def some_time(pick, spread):
    return pick.choice(EDGES) if pick.random() < 0.1 else pick.randrange(-spread, spread)


def latest_search(searches, sid, at):
    """(partition, offset, ts) of the search that serves an exposure of ``sid`` at ``at``."""
    own = [(p, o, ts) for p, o, s, ts in searches if s == sid]
    before = [x for x in own if x[2] <= at]
    if before:
        return min(before, key=lambda x: (-x[2], x[0], x[1]))
    return min(own, key=lambda x: (x[2], x[0], x[1]), default=(None, None, None))


def test_exposure_facts_match_brute_force_with_a_hot_sid(spark):
    pick = random.Random(1)
    searches, exposures = [], []
    for case in range(150):
        for _ in range(pick.randrange(6)):
            searches.append((pick.randrange(2), len(searches), f"s{case}", some_time(pick, 3_000)))
        for _ in range(pick.randrange(6)):
            exposures.append((f"s{case}", some_time(pick, 3_000)))
    # The placeholder sid holds most exposures, many at the same time.
    searches += [(0, len(searches) + i, "-", pick.randrange(-5_000, 5_000)) for i in range(20)]
    exposures += [("-", pick.randrange(-6_000, 6_000) // 10 * 10) for _ in range(3_000)]
    s = searches_df(spark, [(p, *search_row(sid, ts, o, bid=o)[1:]) for p, o, sid, ts in searches])
    e = exposures_df(spark, [expose_row(sid, t, i) for i, (sid, t) in enumerate(exposures)])
    rows = exposure_facts(e, s, columns=("ts", "bid"), slice_ms=1_000).collect()
    got = {r["offset"]: (r["search_partition"], r["search_offset"], r["ts"]) for r in rows}
    assert len(rows) == len(exposures)
    assert got == {i: latest_search(searches, sid, at) for i, (sid, at) in enumerate(exposures)}
    assert all(r["bid"] == r["search_offset"] for r in rows)


def collide(a, b):
    return abs(a[0] - b[0]) <= 1_000 and (a[1] != b[1] or (a[2] != b[2] and a[3] != b[3]))


def test_collisions_match_all_pairs(spark):
    pick = random.Random(2)
    cases = {}
    for case in range(1_500):
        spread, tids = pick.choice([1_500, 3_000, 6_000]), pick.choice([1, 1, 1, 2])
        cases[f"c{case}"] = [
            (some_time(pick, spread), f"t{pick.randrange(tids)}", pick.randrange(3), f"r{pick.randrange(3)}")
            for _ in range(pick.randrange(1, 7))
        ]
    # One request with many campaigns is no collision, however often its sid occurs.
    cases["0000000000000000"] = [(t, "t0", t % 50, "r0") for t in range(5_000)]
    rows = [(sid, *x) for sid, found in cases.items() for x in found]
    df = spark.createDataFrame(rows, "sid string, ts long, tid string, plan_id int, request_id string")
    got = {r["sid"]: tuple(r)[1:] for r in sid_collisions(df, within_ms=1_000).collect()}
    want = {}
    for sid, found in cases.items():
        if sid[0] == "c" and any(collide(a, b) for a in found for b in found):
            times = [x[0] for x in found]
            want[sid] = (len(found), len({x[1] for x in found}), len({x[2] for x in found}), min(times), max(times))
    assert 100 < len(want) < 1_400
    assert got == want


def test_busiest_spans_match_brute_force(spark):
    pick = random.Random(3)
    shown = [(f"m{case}", "ip", some_time(pick, 2_500)) for case in range(200) for _ in range(pick.randrange(1, 12))]
    df = spark.createDataFrame(shown, "mac string, ip string, expose_ts long")
    got = {r["mac"]: (r["peak"], r["peak_ts"], r["exposures"]) for r in busiest_spans(df, span_ms=1_000).collect()}
    times = defaultdict(list)
    for mac, _, at in shown:
        times[mac].append(at)
    want = {}
    for mac, own in times.items():
        counts = {t: sum(t <= u <= t + 1_000 for u in own) for t in own}
        peak = max(counts.values())
        want[mac] = (peak, min(t for t, n in counts.items() if n == peak), len(own))
    assert got == want
