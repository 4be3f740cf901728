"""Session settings and streaming snapshots."""

import datetime as dt

import pytest

from adledger.functions.time import truncate_ms
from adledger.schema import KAFKA_SCHEMA
from adledger.session import checkpoint_dir, configure
from adledger.streaming.landing import LogLanding
from adledger.streaming.store import SnapshotStore


def test_configure_keeps_deployed_settings(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    spark.conf.set(key, "9")
    try:
        configure(spark)
        assert spark.conf.get(key) == "9"
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set(key, "4")


def test_checkpoint_dir_comes_from_the_session(spark, tmp_path):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured is None:
        # Tests set their own only where the deployment names none.
        spark.sparkContext.setCheckpointDir(str(tmp_path))
        assert checkpoint_dir(spark).startswith(str(tmp_path))
    else:
        assert checkpoint_dir(spark) == configured


def test_snapshots_prune_only_their_own(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    other = SnapshotStore(spark, str(tmp_path))
    df = spark.createDataFrame([(1,)], "x int")
    other.write(df, "s", 0)
    store.write(df, "s", 1)
    store.write(df, "s", 2)
    store.prune(before=2)
    assert (tmp_path / "s" / "epoch=0").exists()  # written by another store
    assert not (tmp_path / "s" / "epoch=1").exists()
    assert (tmp_path / "s" / "epoch=2").exists()


def test_landing_keeps_records_without_offsets(spark, tmp_path):
    """Socket records carry no offset; none of them is taken for a redelivery."""
    stamp = dt.datetime(2023, 11, 14, tzinfo=dt.timezone.utc)
    line = "1\ta\t5\tx".encode()
    handler = LogLanding(str(tmp_path / "state"), str(tmp_path / "out"))
    handler(spark.createDataFrame([(None, line, "ad-expose", 0, 3, stamp, 0)], KAFKA_SCHEMA), 0)
    handler(spark.createDataFrame([(None, line, "ad-expose", 0, None, stamp, 0)], KAFKA_SCHEMA), 1)
    counters = {r["topic"]: r for r in handler.counters(spark).collect()}
    assert counters["ad-expose"]["ingested"] == 2
    assert spark.read.parquet(str(tmp_path / "out" / "exposures")).count() == 2


def test_landing_keeps_every_record_without_offset_of_one_batch(spark, tmp_path):
    stamp = dt.datetime(2023, 11, 14, tzinfo=dt.timezone.utc)
    rows = [(None, f"1\ta\t{i}\tx".encode(), "ad-expose", 0, None, stamp, 0) for i in range(5)]
    LogLanding(str(tmp_path / "state"), str(tmp_path / "out"))(spark.createDataFrame(rows, KAFKA_SCHEMA), 0)
    assert spark.read.parquet(str(tmp_path / "out" / "exposures")).count() == 5


def test_times_at_the_ends_of_the_range_have_no_hour(spark):
    times = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (3_600_001,)], "t long")
    assert [r[0] is None for r in times.select(truncate_ms("t", 3_600_000)).collect()] == [True, True, False]


def test_unknown_error_mode_is_rejected():
    from adledger.operators.ingest import search_columns

    with pytest.raises(ValueError):
        search_columns(on_error="ignore")
