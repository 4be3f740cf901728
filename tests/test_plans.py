"""Physical plan checks: no Python in the hot path, no cartesian products,
filters and column pruning reaching the scans."""

import pytest

from adledger.plans import backfill, charging, ingest_reports, spend
from tests.conftest import data_root

QUERIES = {
    "charges_micro_batch": charging.charges_micro_batch,
    "charges_event_time": charging.charges_event_time,
    "join_within_horizon": charging.join_within_horizon,
    "uncharged_exposure_reasons": charging.uncharged_exposure_reasons,
    "compare_charge_modes": charging.compare_charge_modes,
    "late_exposures_behind_watermark": charging.late_exposures_behind_watermark,
    "ingest_summary": ingest_reports.ingest_summary,
    "spend_by_tag": spend.spend_by_tag,
    "repeat_exposure_rate_by_publisher": spend.repeat_exposure_rate_by_publisher,
    "delivery_funnel_by_slot": spend.delivery_funnel_by_slot,
    "backfill_charges_from_archive": backfill.backfill_charges_from_archive,
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_jvm_only_and_has_no_product(spark, name):
    plan = plan_text(QUERIES[name](spark, data_root("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(ingest_reports.offset_gap_report(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_event_time_rule_shuffles_search_rows_once(spark):
    """The collapse of identical search rows reuses the window's (sid, bucket)
    partitioning. The other shuffle reduces exposures to distinct times of a sid."""
    df = charging.charges_event_time(spark, data_root("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2, plan
    widest, exposures = plan.split("Exchange hashpartitioning")[1:]
    assert "struct(sid" in widest and "struct(sid" not in exposures


# The event-time rule includes one narrow shuffle that reduces exposures to distinct
# times, so that no group grows with a hot sid's traffic. The reasons are decided per
# such time in two levels of time slices and joined back; all but the last move only
# sids and times.
EXCHANGE_BUDGET = {
    charging.charges_micro_batch: 4,
    charging.join_within_horizon: 2,
    charging.uncharged_exposure_reasons: 8,
    charging.compare_charge_modes: 8,
    spend.repeat_exposure_rate_by_publisher: 4,
    ingest_reports.ingest_searches: 1,
    backfill.backfill_charges_from_archive: 2,
}


@pytest.mark.parametrize("query", list(EXCHANGE_BUDGET), ids=lambda q: q.__name__)
def test_shuffle_count_stays_within_budget(spark, query):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(query(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange")
    assert exchanges <= EXCHANGE_BUDGET[query], plan
