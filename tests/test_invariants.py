"""Invariants on real tables: results ignore partitioning, and charges obey
their rules' bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from adledger.plans import charging
from tests.conftest import data_root


@pytest.mark.parametrize("query", [charging.charges_micro_batch, charging.charges_event_time,
                                   charging.uncharged_exposure_reasons], ids=lambda q: q.__name__)
def test_results_ignore_partition_count(spark, query):
    root = data_root("odd")
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(Counter(tuple(r) for r in query(spark, root).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert results[0] == results[1]


def test_event_time_charges_lie_within_the_horizon(spark):
    charges = charging.charges_event_time(spark, data_root("odd"))
    delay = F.col("expose_ts") - F.col("ts")
    assert charges.where((delay < 0) | (delay > 20_000)).count() == 0
    key = [c for c in charges.columns if c != "expose_ts"]
    assert charges.groupBy(*key).count().where("count > 1").count() == 0


def test_no_search_record_is_charged_twice_by_the_micro_batch_rule(spark):
    from adledger.operators.charges import micro_batch_charges
    from adledger.plans import inputs

    root = data_root("odd")
    searches = inputs.searches(spark, root)
    exposures = inputs.exposures(spark, root, distinct_records=False)
    # Make every search row unique by its record so repeats can be told apart.
    tagged = searches.withColumn("request_id", F.concat_ws("/", "request_id", "partition", "offset"))
    charges = micro_batch_charges(tagged, exposures)
    assert charges.groupBy("request_id").count().where("count > 1").count() == 0
    assert charges.count() == charging.charges_micro_batch(spark, root).count()


def test_export_then_ingest_gives_back_the_same_rows(spark):
    """Parsing each exported search line yields the row it was written from."""
    from adledger.operators.ingest import parse_searches, well_formed, with_fields
    from adledger.plans import ingest_reports, inputs

    root = data_root("odd")
    exported = ingest_reports.export_search_lines(spark, root).select(
        F.lit("ad-search").alias("topic"), "partition", "offset", "line", F.lit(0).cast("long").alias("arrival_ms")
    )
    reparsed = parse_searches(well_formed(with_fields(exported)), keep=("partition", "offset"))
    original = inputs.searches(spark, root).drop("arrival_ms")
    assert reparsed.count() == original.count()
    assert reparsed.exceptAll(original).count() == 0
    assert original.exceptAll(reparsed).count() == 0
