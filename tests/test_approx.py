"""Approximate reports against exact answers computed from the same charges."""

import math
from collections import defaultdict

import pytest

from adledger.plans import charging, spend
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_delay_quantiles_within_rank_tolerance(spark, scale):
    root = data_root(scale)
    delays = defaultdict(list)
    for r in charging.charges_event_time(spark, root).select("tid", "ts", "expose_ts").collect():
        delays[r["tid"]].append(r["expose_ts"] - r["ts"])
    got = {r["tid"]: r for r in spend.charge_delay_quantiles_approx(spark, root).collect()}
    assert set(got) == set(delays)
    for tid, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[tid]["charges"] == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = got[tid][col]
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks, (tid, col, v)
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (tid, col, v, target, ranks)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_devices_error_bounds(spark, scale):
    root = data_root(scale)
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in charging.charges_micro_batch(spark, root).select("plan_id", "mac", "ip").collect():
        exact[r["plan_id"]].add((r["mac"], r["ip"]))
        counts[r["plan_id"]] += 1
    got = spend.approx_distinct_devices_by_plan(spark, root).collect()
    assert {r["plan_id"] for r in got} == set(exact)
    errors = []
    for r in got:
        assert r["charges"] == counts[r["plan_id"]]
        true = len(exact[r["plan_id"]])
        errors.append(abs(r["devices"] - true) / true)
    assert max(errors) <= 0.20
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
