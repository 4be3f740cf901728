"""Streaming jobs on small replays of made-up Kafka records.

Each replay file is one trigger. The micro-batch job must end with exactly
the table rule's charges, also across a restart, a retried batch and idle
gaps; records arriving after their batch was closed are quarantined.
"""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adledger.operators.charges import micro_batch_charges
from adledger.operators.ingest import parse_exposures, parse_searches, well_formed, with_fields
from adledger.schema import KAFKA_SCHEMA
from adledger.sources.topics import kafka_lines
from adledger.streaming.event_time import EventTimeCharging, run_event_time_charging
from adledger.streaming.landing import run_log_landing
from adledger.streaming.ledger import LedgerTable, run_charge_ledger
from adledger.streaming.micro_batch import MicroBatchCharging, run_micro_batch_charging
from adledger.streaming.rollups import BatchMetrics, plan_totals
from adledger.streaming.sinks import ChargeTable
from adledger.streaming.sources import read_record_files

BASE = 1_700_000_000_000


def search_line(sid, ts, plan=10, bid=1500):
    return f"0\t{sid}\t{ts}\tt1\tr1\t1\tslot1\t2\t300\t250\timg\t-\t192.0.2.1\t{plan}\t20\ti1\tad1\t1:11\t5\t{bid}"


def expose_line(sid, ts):
    return f"1\t{sid}\t{ts}\ttok"


def record(topic, offset, line, arrival_ms, partition=0):
    stamp = dt.datetime.fromtimestamp(arrival_ms / 1000, tz=dt.timezone.utc)
    return (None, line.encode(), topic, partition, offset, stamp, 0)


def make_files(spark, folder, groups):
    """Write each group of records as one Parquet file, oldest first."""
    for i, rows in enumerate(groups):
        path = os.path.join(folder, f"{i:04d}")
        spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    return os.path.join(folder, "*", "*.parquet")


def table_charges(spark, groups):
    records = spark.createDataFrame([r for g in groups for r in g], KAFKA_SCHEMA)
    fielded = well_formed(with_fields(kafka_lines(records)))
    s = parse_searches(fielded.where(F.col("topic") == "ad-search")).where("bid is not null").distinct()
    e = parse_exposures(fielded.where(F.col("topic") == "ad-expose")).where("expose_ts is not null")
    return micro_batch_charges(s, e)


def charge_keys(df):
    return Counter((r["sid"], r["ts"], r["expose_ts"]) for r in df.collect())


def scenario():
    """Searches and exposures over several 10 s batches, with repeats, a run
    of three batches, an idle gap, a redelivered search and bad lines."""
    s, e = "ad-search", "ad-expose"
    return [
        [record(s, 0, search_line("a", BASE + 1000), BASE + 1000),
         record(e, 0, expose_line("a", BASE + 4000), BASE + 4000),
         record(s, 1, search_line("b", BASE + 9000), BASE + 9000),
         record(s, 1, search_line("b", BASE + 9000), BASE + 9000),  # redelivered copy
         record(e, 1, expose_line("c", BASE + 5000), BASE + 5000)],
        [record(e, 2, expose_line("b", BASE + 12000), BASE + 12000),
         record(s, 2, search_line("c", BASE + 11000), BASE + 11000),
         record(e, 3, expose_line("c", BASE + 13000), BASE + 13000),
         record(s, 3, search_line("x", BASE + 14000, bid="abc"), BASE + 14000),  # bad bid
         record(e, 4, expose_line("-", BASE + 15000), BASE + 15000)],
        [record(e, 5, expose_line("c", BASE + 22000), BASE + 22000),
         record(e, 6, expose_line("-", BASE + 25000), BASE + 25000),
         record(s, 4, search_line("-", BASE + 24000), BASE + 24000)],
        [record(s, 5, search_line("a", BASE + 61000), BASE + 61000),  # after an idle gap
         record(e, 7, expose_line("a", BASE + 63000), BASE + 63000),
         record(e, 8, expose_line("-", BASE + 65000), BASE + 65000)],
    ]


def test_micro_batch_stream_equals_table(spark, tmp_path):
    groups = scenario()
    files = make_files(spark, str(tmp_path / "in"), groups)
    table = ChargeTable(str(tmp_path / "out" / "charges"))
    plans = plan_totals(str(tmp_path))
    query, handler = run_micro_batch_charging(
        read_record_files(spark, files), str(tmp_path / "ckpt"), [table], consumers=[plans],
        trigger={"availableNow": True}, lateness_ms=0,
    )
    query.awaitTermination()
    handler.drain(spark, KAFKA_SCHEMA)
    want = charge_keys(table_charges(spark, groups))
    assert sum(want.values()) >= 4
    assert charge_keys(table.read(spark)) == want
    totals = {r["plan_id"]: (r["charges"], r["bid_total"]) for r in plans.table(spark).collect()}
    assert totals == {10: (sum(want.values()), 1500 * sum(want.values()))}


def test_micro_batch_stream_survives_restart(spark, tmp_path):
    groups = scenario()
    folder = str(tmp_path / "in")
    table = ChargeTable(str(tmp_path / "out" / "charges"))
    ckpt = str(tmp_path / "ckpt")
    files = make_files(spark, folder, groups[:2])
    q, _ = run_micro_batch_charging(read_record_files(spark, files), ckpt, [table],
                                        trigger={"availableNow": True}, lateness_ms=0)
    q.awaitTermination()
    for i, rows in enumerate(groups[2:], start=2):
        path = os.path.join(folder, f"{i:04d}")
        spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.parquet(path)
    q, second = run_micro_batch_charging(read_record_files(spark, files), ckpt, [table],
                                         trigger={"availableNow": True}, lateness_ms=0)
    q.awaitTermination()
    second.drain(spark, KAFKA_SCHEMA)
    assert charge_keys(table.read(spark)) == charge_keys(table_charges(spark, groups))


def test_retried_batch_gives_same_output(spark, tmp_path):
    groups = scenario()
    table = ChargeTable(str(tmp_path / "charges"))
    handler = MicroBatchCharging(str(tmp_path / "state"), [table], quarantine_path=str(tmp_path / "q"),
                                 lateness_ms=0)
    frames = [spark.createDataFrame(g, KAFKA_SCHEMA) for g in groups]
    handler.process(frames[0], 0)
    handler.process(frames[1], 1)
    once = charge_keys(table.read(spark))
    handler.process(frames[1], 1)  # the same batch again, as after a failure
    assert charge_keys(table.read(spark)) == once
    for i, f in enumerate(frames[2:], start=2):
        handler.process(f, i)
    handler.drain(spark, KAFKA_SCHEMA)
    assert charge_keys(table.read(spark)) == charge_keys(table_charges(spark, groups))


def test_record_after_its_batch_closed_is_quarantined(spark, tmp_path):
    s = "ad-search"
    handler = MicroBatchCharging(str(tmp_path / "state"), [ChargeTable(str(tmp_path / "c"))],
                                 quarantine_path=str(tmp_path / "q"), lateness_ms=0)
    handler.process(spark.createDataFrame([record(s, 0, search_line("a", BASE + 1000), BASE + 31000)],
                                          KAFKA_SCHEMA), 0)
    handler.process(spark.createDataFrame([record(s, 1, search_line("b", BASE + 2000), BASE + 2000)],
                                          KAFKA_SCHEMA), 1)
    q = spark.read.parquet(str(tmp_path / "q"))
    assert [(r["offset"], r["reason"]) for r in q.collect()] == [(1, "late_arrival")]


def test_landing_stream_drops_redeliveries_across_batches(spark, tmp_path):
    s, e = "ad-search", "ad-expose"
    groups = [
        [record(s, 0, search_line("a", BASE), BASE), record(e, 0, expose_line("a", BASE + 1), BASE + 1)],
        [record(s, 0, search_line("a", BASE), BASE),  # redelivered in a later batch
         record(s, 1, search_line("b", BASE + 5, bid="7.0"), BASE + 5),
         record(e, 1, "1\ta\t5", BASE + 6)],
    ]
    files = make_files(spark, str(tmp_path / "in"), groups)
    query, handler = run_log_landing(read_record_files(spark, files), str(tmp_path / "ckpt"),
                                     str(tmp_path / "tables"), trigger={"availableNow": True})
    query.awaitTermination()
    got = {r["topic"]: r.asDict() for r in handler.counters(spark).collect()}
    assert got["ad-search"] == {"topic": "ad-search", "rows": 3, "records": 2, "redelivered": 1,
                                "wrong_field_count": 0, "quarantined": 1, "ingested": 1}
    assert got["ad-expose"] == {"topic": "ad-expose", "rows": 2, "records": 2, "redelivered": 0,
                                "wrong_field_count": 1, "quarantined": 0, "ingested": 1}
    assert spark.read.parquet(str(tmp_path / "tables" / "searches")).count() == 1


def test_event_time_stream_drops_late_exposure(spark, tmp_path):
    s, e = "ad-search", "ad-expose"
    groups = [
        [record(s, 0, search_line("a", BASE + 1000), BASE + 1000),
         record(s, 1, search_line("b", BASE + 2000), BASE + 2000),
         record(e, 0, expose_line("b", BASE + 90_000), BASE + 3000)],
        [record(e, 1, expose_line("a", BASE + 5000), BASE + 4000),  # 85 s behind the exposure watermark
         record(e, 2, expose_line("b", BASE + 10_000), BASE + 5000)],
        [record(s, 2, search_line("c", BASE + 100_000), BASE + 100_000),
         record(e, 3, expose_line("c", BASE + 101_000), BASE + 101_000)],
    ]
    files = make_files(spark, str(tmp_path / "in"), groups)
    table = ChargeTable(str(tmp_path / "out"))
    query, handler = run_event_time_charging(read_record_files(spark, files), str(tmp_path / "ckpt"), [table],
                                             trigger={"availableNow": True})
    query.awaitTermination()
    handler.drain(spark, KAFKA_SCHEMA)
    got = {(r["sid"], r["expose_ts"] - BASE) for r in table.read(spark).collect()}
    assert got == {("c", 101_000)}


def test_event_time_keeps_exposures_until_the_first_search(spark, tmp_path):
    e = "ad-expose"
    table = ChargeTable(str(tmp_path / "out"))
    handler = EventTimeCharging(str(tmp_path / "state"), [table], str(tmp_path / "bad"))
    early = [record(e, 0, expose_line("a", BASE + 5000), BASE + 5000), record(e, 1, expose_line("z", BASE + 200_000), BASE + 200_000)]
    handler.process(spark.createDataFrame(early, KAFKA_SCHEMA), 0)
    handler.process(spark.createDataFrame([record("ad-search", 0, search_line("a", BASE + 1000), BASE + 201_000)], KAFKA_SCHEMA), 1)
    handler.drain(spark, KAFKA_SCHEMA)
    assert {(r["sid"], r["expose_ts"] - BASE) for r in table.read(spark).collect()} == {("a", 5000)}


@pytest.mark.parametrize("job", [MicroBatchCharging, EventTimeCharging])
@pytest.mark.parametrize("seen_before", [False, True])
def test_partition_delivered_40_s_behind_keeps_its_charges(spark, tmp_path, job, seen_before):
    s, e = "ad-search", "ad-expose"
    start = BASE - 100_000
    first = [record(t, 0, line("f", start), start, p) for t, line in ((s, search_line), (e, expose_line)) for p in (0, 1)]
    fast = [record(t, 1 + i, line(f"x{i}", BASE + i * 5000), BASE + i * 5000) for i in range(10) for t, line in ((s, search_line), (e, expose_line))]
    slow = [record(s, 1, search_line("a", BASE + 1000), BASE + 1000, 1), record(e, 1, expose_line("a", BASE + 4000), BASE + 4000, 1)]
    table = ChargeTable(str(tmp_path / "c"))
    handler = job(str(tmp_path / "state"), [table])
    groups = [first, fast[:2], fast[2:], slow] if seen_before else [fast, slow]
    if seen_before:
        groups[1] += [record(t, 2, line("y", BASE), BASE, 1) for t, line in ((s, search_line), (e, expose_line))]
    for i, rows in enumerate(groups):
        handler.process(spark.createDataFrame(rows, KAFKA_SCHEMA), i)
    handler.drain(spark, KAFKA_SCHEMA)
    sids = {r["sid"] for r in table.read(spark).collect()}
    assert sids >= {"a"} | {f"x{i}" for i in range(10)}


@pytest.mark.parametrize("lateness_ms", [0, 10_000])
def test_micro_batch_lateness_only_delays(spark, tmp_path, lateness_ms):
    groups = scenario()
    table = ChargeTable(str(tmp_path / "c"))
    handler = MicroBatchCharging(str(tmp_path / "state"), [table], lateness_ms=lateness_ms)
    for i, g in enumerate(groups):
        handler.process(spark.createDataFrame(g, KAFKA_SCHEMA), i)
    handler.drain(spark, KAFKA_SCHEMA)
    assert charge_keys(table.read(spark)) == charge_keys(table_charges(spark, groups))


def test_micro_batch_out_of_order_within_lateness(spark, tmp_path):
    """Records of one batch split across micro-batches (as across partitions)
    are still charged exactly when the lateness covers the disorder."""
    groups = scenario()
    flat = [r for g in groups for r in g]
    # Deliver in three micro-batches whose arrival ranges overlap by up to 8 s.
    by_time = sorted(flat, key=lambda r: r[5])
    parts = [[], [], []]
    for r in by_time:
        t = (r[5].timestamp() * 1000) - BASE
        parts[0 if t < 12_000 else 1 if t < 30_000 else 2].append(r)
    late = [r for r in parts[1] if (r[5].timestamp() * 1000) - BASE < 20_000][:2]
    parts[1] = [r for r in parts[1] if r not in late]
    parts[2] = late + parts[2]
    table = ChargeTable(str(tmp_path / "c"))
    handler = MicroBatchCharging(str(tmp_path / "state"), [table], quarantine_path=str(tmp_path / "q"),
                                 lateness_ms=20_000)
    for i, rows in enumerate(parts):
        handler.process(spark.createDataFrame(rows, KAFKA_SCHEMA), i)
    handler.drain(spark, KAFKA_SCHEMA)
    assert late
    assert charge_keys(table.read(spark)) == charge_keys(table_charges(spark, groups))
    assert spark.read.parquet(str(tmp_path / "q")).where("reason = 'late_arrival'").count() == 0


@pytest.mark.parametrize("job", [MicroBatchCharging, EventTimeCharging])
def test_drain_after_an_idle_restart_changes_nothing(spark, tmp_path, job):
    table = ChargeTable(str(tmp_path / "c"))
    first = job(str(tmp_path / "state"), [table])
    for i, rows in enumerate(scenario()):
        first.process(spark.createDataFrame(rows, KAFKA_SCHEMA), i)
    first.drain(spark, KAFKA_SCHEMA)
    charged = charge_keys(table.read(spark))
    job(str(tmp_path / "state"), [table]).drain(spark, KAFKA_SCHEMA)
    assert charge_keys(table.read(spark)) == charged and charged


def test_old_state_is_deleted_and_totals_outlive_a_restart(spark, tmp_path):
    plans, metrics = plan_totals(str(tmp_path)), BatchMetrics(str(tmp_path))
    handler = MicroBatchCharging(str(tmp_path / "state"), [], consumers=[plans], lateness_ms=0, metrics=metrics)
    groups = scenario() + [[record("ad-search", 10 + i, search_line(f"n{i}", BASE + 100_000 + i), BASE + 100_000 + i)] for i in range(3)]
    for i, rows in enumerate(groups):
        handler.process(spark.createDataFrame(rows, KAFKA_SCHEMA), i)
    names = os.listdir(tmp_path / "state")
    assert {"meta", "searches", "progress", "finished"} <= set(names)
    assert all(sum(n.startswith("epoch=") for n in os.listdir(tmp_path / "state" / name)) == 2 for name in names)
    before = plans.table(spark).collect()
    assert before and plan_totals(str(tmp_path)).table(spark).collect() == before
    rows = metrics.table(spark).orderBy("epoch").collect()
    assert [r["records"] for r in rows] == [len(g) for g in groups]
    assert sum(r["charges"] for r in rows) == before[0]["charges"]
    assert all(r["wall_ms"] > 0 and r["batches_closed"] >= 0 for r in rows)


def ledger_by_hand(records):
    """Brute force of the ledger rule over ``(topic, sid, time, arrival)``."""
    out = set()
    for sid, ts in {(s, t) for topic, s, t, _ in records if topic == "ad-search"}:
        first = min(a // 10_000 for topic, s, t, a in records if topic == "ad-search" and (s, t) == (sid, ts))
        shown = [(a // 10_000, t) for topic, s, t, a in records if topic == "ad-expose" and s == sid and ts <= t <= ts + 20_000]
        if shown:
            batch = max(first, min(shown)[0])
            out.add((batch, min(t for b, t in shown if b <= batch), sid, ts))
    return out


def test_ledger_charges_late_records_once_across_a_restart(spark, tmp_path):
    """One partition is silent for five minutes, and its records then belong to long past times."""
    pick = random.Random(5)
    records = []
    for i in range(120):
        sid, ts = pick.choice(["-", f"s{i}"]), BASE + pick.randrange(60_000)
        late = pick.choice([0, 0, 300_000])
        records += [("ad-search", sid, ts, ts + late)] * pick.choice([1, 1, 2])
        records += [("ad-expose", sid, ts + pick.randrange(-5_000, 25_000), ts + 5_000 + pick.choice([0, 300_000])) for _ in range(pick.randrange(4))]
    # Files end where an arrival batch ends.
    groups = [[], [], []]
    for i, (topic, sid, at, arrival) in enumerate(records):
        line = search_line(sid, at) if topic == "ad-search" else expose_line(sid, at)
        groups[0 if arrival < BASE + 40_000 else 1 if arrival < BASE + 320_000 else 2].append(record(topic, i, line, arrival))
    groups[0].append(record("ad-search", 999, search_line("bad", BASE, bid="x"), BASE))
    folder, ledger = str(tmp_path / "in"), LedgerTable(str(tmp_path / "ledger"))
    for upto in (1, 3):
        files = make_files(spark, folder, groups[:1]) if upto == 1 else files
        for i, rows in enumerate(groups[1:upto], start=1):
            spark.createDataFrame(rows, KAFKA_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{i:04d}"))
        for query in run_charge_ledger(read_record_files(spark, files), str(tmp_path / "ckpt"), [ledger], {"availableNow": True}):
            query.awaitTermination()
    rows = ledger.read(spark).collect()
    assert len(rows) == len({(r["sid"], r["ts"]) for r in rows}) > 50
    assert {(r["batch"], r["expose_ts"], r["sid"], r["ts"]) for r in rows} == ledger_by_hand(records)
    assert [r["offset"] for r in spark.read.parquet(str(tmp_path / "ckpt" / "quarantine")).collect()] == [999]
