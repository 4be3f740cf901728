"""Batch jobs write their tables and replace them on a rerun."""

import pytest

from adledger.plans import charging, ingest_reports, jobs
from tests.conftest import data_root


def test_write_ingested_and_rerun(spark, tmp_path):
    root = data_root("sf0.001")
    paths = jobs.write_ingested(spark, root, str(tmp_path))
    counts = {k: spark.read.parquet(v).count() for k, v in paths.items()}
    assert counts["searches"] == ingest_reports.ingest_searches(spark, root).count()
    assert counts["exposures"] == ingest_reports.ingest_exposures(spark, root).count()
    assert counts["quarantine"] == ingest_reports.quarantine_bad_lines(spark, root).count()
    jobs.write_ingested(spark, root, str(tmp_path))
    assert {k: spark.read.parquet(v).count() for k, v in paths.items()} == counts


@pytest.mark.parametrize("rule", ["micro_batch", "event_time"])
def test_write_charges_and_rerun(spark, tmp_path, rule):
    root = data_root("sf0.001")
    want = (charging.charges_micro_batch if rule == "micro_batch" else charging.charges_event_time)(spark, root)
    n = want.count()
    for _ in range(2):
        paths = jobs.write_charges(spark, root, str(tmp_path), rule)
        assert spark.read.parquet(paths["charges"]).count() == n
        lines = spark.read.text(paths["lines"]).collect()
        assert len(lines) == n
        assert all(r["value"].startswith("2\t") and len(r["value"].split("\t")) == 22 for r in lines)


def test_unknown_rule_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        jobs.write_charges(spark, data_root("sf0.001"), str(tmp_path), "other")
