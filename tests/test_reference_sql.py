"""Each report against its DuckDB reference SQL on landed tables.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.001`` is the
smallest regular scale.
"""

import pytest

from adledger.plans import backfill, charging, corrections, ingest_reports, spend, traffic
from tests.compare import assert_same
from tests.conftest import data_root

CASES = {
    "kafka_lines": (ingest_reports.kafka_lines_report, ingest_reports.KAFKA_LINES_SQL),
    "drop_redelivered_records": (ingest_reports.drop_redelivered_records, ingest_reports.DROP_REDELIVERED_RECORDS_SQL),
    "filter_well_formed": (ingest_reports.filter_well_formed, ingest_reports.FILTER_WELL_FORMED_SQL),
    "ingest_searches": (ingest_reports.ingest_searches, ingest_reports.INGEST_SEARCHES_SQL),
    "ingest_exposures": (ingest_reports.ingest_exposures, ingest_reports.INGEST_EXPOSURES_SQL),
    "quarantine_bad_lines": (ingest_reports.quarantine_bad_lines, ingest_reports.QUARANTINE_BAD_LINES_SQL),
    "ingest_summary": (ingest_reports.ingest_summary, ingest_reports.INGEST_SUMMARY_SQL),
    "offset_gap_report": (ingest_reports.offset_gap_report, ingest_reports.OFFSET_GAP_REPORT_SQL),
    "lenient_default_report": (ingest_reports.lenient_default_report, ingest_reports.LENIENT_DEFAULT_REPORT_SQL),
    "implausible_times": (ingest_reports.implausible_times, ingest_reports.IMPLAUSIBLE_TIMES_SQL),
    "arrival_lag_report": (ingest_reports.arrival_lag_report, ingest_reports.ARRIVAL_LAG_REPORT_SQL),
    "tag_log_types": (ingest_reports.tag_log_types, ingest_reports.TAG_LOG_TYPES_SQL),
    "parse_tag_ids": (ingest_reports.parse_tag_ids, ingest_reports.PARSE_TAG_IDS_SQL),
    "shared_sid_searches": (ingest_reports.shared_sid_searches, ingest_reports.SHARED_SID_SEARCHES_SQL),
    "top_exposed_sids": (ingest_reports.top_exposed_sids, ingest_reports.TOP_EXPOSED_SIDS_SQL),
    "export_search_lines": (ingest_reports.export_search_lines, ingest_reports.EXPORT_SEARCH_LINES_SQL),
    "dedup_in_batch": (charging.dedup_in_batch_report, charging.DEDUP_IN_BATCH_SQL),
    "suppress_repeats": (charging.suppress_repeats_report, charging.SUPPRESS_REPEATS_SQL),
    "join_within_horizon": (charging.join_within_horizon, charging.JOIN_WITHIN_HORIZON_SQL),
    "charges_micro_batch": (charging.charges_micro_batch, charging.CHARGES_MICRO_BATCH_SQL),
    "charges_event_time": (charging.charges_event_time, charging.CHARGES_EVENT_TIME_SQL),
    "export_charge_lines": (charging.export_charge_lines, charging.EXPORT_CHARGE_LINES_SQL),
    "publish_charge_lines": (charging.publish_charge_lines, charging.PUBLISH_CHARGE_LINES_SQL),
    "compare_charge_modes": (charging.compare_charge_modes, charging.COMPARE_CHARGE_MODES_SQL),
    "uncharged_exposure_reasons": (charging.uncharged_exposure_reasons, charging.UNCHARGED_EXPOSURE_REASONS_SQL),
    "batch_volume_report": (charging.batch_volume_report, charging.BATCH_VOLUME_REPORT_SQL),
    "spend_by_plan": (spend.spend_by_plan, spend.SPEND_BY_PLAN_SQL),
    "spend_by_publisher": (spend.spend_by_publisher, spend.SPEND_BY_PUBLISHER_SQL),
    "spend_by_region": (spend.spend_by_region, spend.SPEND_BY_REGION_SQL),
    "spend_by_tag": (spend.spend_by_tag, spend.SPEND_BY_TAG_SQL),
    "hourly_spend_by_publisher": (spend.hourly_spend_by_publisher, spend.HOURLY_SPEND_BY_PUBLISHER_SQL),
    "charge_delay_histogram": (spend.charge_delay_histogram, spend.CHARGE_DELAY_HISTOGRAM_SQL),
    "delivery_funnel_by_slot": (spend.delivery_funnel_by_slot, spend.DELIVERY_FUNNEL_BY_SLOT_SQL),
    "repeat_exposure_rate_by_publisher": (
        spend.repeat_exposure_rate_by_publisher, spend.REPEAT_EXPOSURE_RATE_BY_PUBLISHER_SQL),
    "backfill_charges_from_archive": (
        backfill.backfill_charges_from_archive, backfill.BACKFILL_CHARGES_FROM_ARCHIVE_SQL),
    "audit_logged_charges": (backfill.audit_logged_charges, backfill.AUDIT_LOGGED_CHARGES_SQL),
    "late_exposures_behind_watermark": (
        charging.late_exposures_behind_watermark, charging.LATE_EXPOSURES_BEHIND_WATERMARK_SQL),
    "quarantine_by_hour": (ingest_reports.quarantine_by_hour, ingest_reports.QUARANTINE_BY_HOUR_SQL),
    "exposure_facts": (traffic.exposure_facts, traffic.EXPOSURE_FACTS_SQL),
    "sid_collision_report": (traffic.sid_collision_report, traffic.SID_COLLISION_REPORT_SQL),
    "invalid_traffic_report": (traffic.invalid_traffic_report, traffic.INVALID_TRAFFIC_REPORT_SQL),
    "billing_corrections": (corrections.billing_corrections, corrections.BILLING_CORRECTIONS_SQL),
    "charges_by_deadline": (corrections.charges_by_deadline, corrections.CHARGES_BY_DEADLINE_SQL),
    "budget_overruns": (corrections.budget_overruns, corrections.BUDGET_OVERRUNS_SQL),
    "recover_quarantined_charges": (
        corrections.recover_quarantined_charges, corrections.RECOVER_QUARANTINED_CHARGES_SQL),
    "charge_history": (backfill.charge_history, backfill.CHARGE_HISTORY_SQL),
    "publisher_reconciliation": (spend.publisher_reconciliation, spend.PUBLISHER_RECONCILIATION_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_against_reference(spark, name, scale):
    query, sql = CASES[name]
    root = data_root(scale)
    assert_same(query(spark, root), sql, root)
