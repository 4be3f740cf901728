"""Release of unexposed searches and live pairs, on made-up records read in three runs, against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

from adledger.schema import KAFKA_SCHEMA
from adledger.streaming.ledger import GROUPS, LedgerTable, run_charge_ledger
from adledger.streaming.pairs import run_pairs
from adledger.streaming.releases import LAG_MS, WAIT_MS, ReleaseTable, run_releases
from adledger.streaming.sources import read_record_files
from tests.test_streaming import BASE, expose_line, record, search_line

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def arrivals():
    """``(topic, offset, sid, event time, arrival)``, by arrival; some exposures are late or come before the search."""
    pick, rows = random.Random(11), []
    for i in range(150):
        sid, ts = pick.choice(["-", f"s{i}"]), BASE + pick.randrange(200_000)
        rows += [("ad-search", sid, ts, ts + wait) for wait in pick.choice([[0], [9_000], [0, 30_000]])]
        rows += [("ad-expose", sid, at, at + pick.choice([0, 15_000, 55_000])) for at in [ts + pick.randrange(-3_000, 24_000)] * pick.randrange(3)]
    return [(topic, i, *rest) for i, (topic, *rest) in enumerate(sorted(rows, key=lambda r: r[3]))]


def replay(spark, folder, arrivals, start):
    """Append the records in three parts and run the job anew after each, the second time with redelivered copies."""
    third = len(arrivals) // 3
    for n, part in enumerate([arrivals[:third], arrivals[third - 5 : 2 * third], arrivals[2 * third :], None]):
        rows = [record(t, i, (search_line if t == "ad-search" else expose_line)(sid, at), arrival) for t, i, sid, at, arrival in part or []]
        if part is None:
            rows = [record("ad-search", 9_999, "", arrivals[-1][4] + 2 * (WAIT_MS + LAG_MS))]
        spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for query in start(read_record_files(spark, folder, files_per_trigger=100)):
            query.awaitTermination()


def test_releases_equal_brute_force_over_restarts(spark, tmp_path, arrivals):
    table = ReleaseTable(str(tmp_path / "released"))
    replay(spark, str(tmp_path / "in"), arrivals, lambda records: run_releases(records, str(tmp_path / "ckpt"), [table], NOW))
    due = {}
    for topic, _, sid, ts, arrival in arrivals:
        if topic == "ad-search":
            due[sid, ts] = min(arrival + WAIT_MS, due.get((sid, ts), arrival + WAIT_MS))
    shown = [(sid, at, arrival) for topic, _, sid, at, arrival in arrivals if topic == "ad-expose"]
    expected = {(release, sid, ts) for (sid, ts), release in due.items()
                if not any(s == sid and ts <= at <= ts + 20_000 and arrival <= release for s, at, arrival in shown)}
    rows = table.read(spark).collect()
    assert len(rows) == len(expected) > 20 and {(r["release_ms"], r["sid"], r["ts"]) for r in rows} == expected


def test_live_pairs_equal_brute_force_and_leave_wrong_clocks_out(spark, tmp_path, arrivals):
    wrong = [("ad-expose", 5_000, "-", BASE + 10**12, BASE + 1), ("ad-search", 5_001, "-", -(2**63), BASE + 2)]
    path = str(tmp_path / "pairs")
    replay(spark, str(tmp_path / "in"), wrong + arrivals, lambda records: [run_pairs(records, str(tmp_path / "ckpt"), path, NOW)])
    sides = {topic: [(i, sid, at) for t, i, sid, at, _ in arrivals if t == topic] for topic in ("ad-search", "ad-expose")}
    expected = sorted((i, j) for i, sid, ts in sides["ad-search"] for j, other, at in sides["ad-expose"] if sid == other and ts <= at <= ts + 20_000)
    found = spark.read.parquet(path).select("search_offset", "expose_offset").collect()
    assert sorted(map(tuple, found)) == expected and len(expected) > 50


@pytest.mark.parametrize("run, table", [(run_charge_ledger, LedgerTable), (run_releases, ReleaseTable)])
def test_sids_of_a_minute_share_a_few_state_groups(spark, tmp_path, run, table):
    start = BASE - BASE % 60_000 + 30_000
    rows = [record("ad-search", i, search_line(f"s{i}", start + i), start + i) for i in range(300)]
    rows += [record("ad-expose", i, expose_line(f"s{i}", start + i + 9), start + i + 9) for i in range(0, 300, 2)]
    spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    queries = run(read_record_files(spark, str(tmp_path / "in")), str(tmp_path / "ckpt"), [table(str(tmp_path / "out"))], NOW)
    for query in queries:
        query.awaitTermination()
    assert 0 < queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] <= GROUPS
