"""Every feed job against its reference SQL, on the sf0.01 tables and on the
small table copy full of NULLs, repeated rows and repeated keys."""

import os

import pytest

from daywatch.plans import audit, cases, detector, feed, jobs, shared_tables, sweeps
from daywatch.plans import reference_sql as R
from tests.compare import duck, same_rows, spark_rows

CASES = [
    (feed.normalise_feed, R.NORMALISED_ROWS),
    (feed.quarantine_malformed, R.MALFORMED_ROWS),
    (feed.legacy_epoch, R.LEGACY_ROWS),
    (feed.first_available, R.FEED_AS_STORED),
    (feed.checked_source, R.FEED_AS_STORED),
    (feed.verify_sources, R.SOURCE_TABLE_CHECK),
    (feed.feed_date_bounds, R.DATE_BOUNDS),
    (feed.march_transactions, R.MARCH_ROWS),
    (feed.chosen_order_transactions, R.CHOSEN_ORDER_ROWS),
    (feed.distinct_orders, R.DISTINCT_ORDERS),
    (feed.order_picklist, R.ORDER_PICKLIST),
    (detector.order_daily_counts, R.DAILY_COUNTS),
    (detector.order_daily_scores, R.DAILY_SCORES),
    (detector.order_baselines, R.ORDER_BASELINES),
    (detector.undated_scores, R.UNDATED_DAY_ANOMALIES),
    (detector.order_anomalies, R.ANOMALIES),
    (detector.anomalies_at_z2, R.ANOMALIES_Z2),
    (detector.anomalies_busy_days, R.ANOMALIES_MIN_COUNT_5),
    (detector.anomalies_spring, R.ANOMALIES_MARCH_APRIL),
    (detector.anomalies_selected, R.ANOMALIES_SELECTED),
    (detector.dips, R.DIPS),
    (detector.mature_anomalies, R.ANOMALIES_LONG_HISTORY),
    (detector.flagged_order_days, R.FLAGGED_DAYS),
    (detector.flagged_rows, R.FLAGGED_ROWS),
    (detector.ranked_anomalies, R.TOP_ANOMALIES),
    (detector.headline, R.HEADLINE),
    (detector.headline_filtered, R.HEADLINE_FILTERED),
    (detector.annotated_series, R.ANNOTATED_SERIES),
    (detector.capped_series, R.CAPPED_SERIES),
    (detector.drilldown_series, R.FLEET_SERIES),
    (detector.anomaly_history, R.ANOMALY_HISTORY),
    (detector.flag_calendar, R.FLAG_CALENDAR),
    (detector.enriched_anomalies, R.ENRICHED),
    (detector.workshop_summary, R.WORKSHOP_SUMMARY),
    (detector.review_queue, R.REVIEW_QUEUE),
    (detector.workshop_anomalies, R.WORKSHOP_ANOMALIES),
    (detector.service_code_anomalies, R.SERVICE_CODE_ANOMALIES),
    (detector.vehicle_anomalies, R.VEHICLE_ANOMALIES),
    (detector.segment_anomalies, R.SEGMENT_ANOMALIES),
    (detector.legacy_anomalies, R.LEGACY_ANOMALIES),
    (detector.combined_anomalies, R.COMBINED_ANOMALIES),
    (detector.amount_anomalies, R.AMOUNT_ANOMALIES),
    (detector.local_day_anomalies, R.LOCAL_DAY_ANOMALIES),
    (detector.canonical_anomalies, R.CANONICAL_ANOMALIES),
    (detector.latest_versions, R.LATEST_VERSIONS),
    (detector.deduplicated_anomalies, R.DEDUPLICATED_ANOMALIES),
    (detector.trailing_anomalies, R.TRAILING_ANOMALIES),
    (detector.robust_anomalies, R.ROBUST_ANOMALIES),
    (detector.trimmed_anomalies, R.TRIMMED_ANOMALIES),
    (detector.unknown_orders, R.UNKNOWN_ORDERS),
    (detector.redelivery, R.REDELIVERY),
    (detector.late_profile, R.LATE_PROFILE),
    (detector.anomalies_as_of, R.ANOMALIES_AS_OF),
    (detector.restatements, R.RESTATEMENTS),
    (detector.weekday_anomalies, R.WEEKDAY_ANOMALIES),
    (detector.channel_payment_anomalies, R.CHANNEL_PAYMENT_ANOMALIES),
    (audit.audit_log, R.AUDIT_LOG),
    (cases.anomaly_explanations, R.EXPLANATIONS),
    (cases.repeat_billing, R.REPEAT_BILLING),
    (cases.overpriced_bills, R.OVERPRICED),
    (sweeps.review_labels, R.LATEST_REVIEW_LABELS),
    (sweeps.settings_sweep, R.SETTINGS_SWEEP),
    (sweeps.settings_metrics, R.SETTINGS_METRICS),
    (sweeps.review_agreement, R.REVIEW_AGREEMENT),
    (shared_tables.supplier_shipment_anomalies, R.SUPPLIER_SHIPMENT_ANOMALIES),
    (shared_tables.customer_order_anomalies, R.CUSTOMER_ORDER_ANOMALIES),
    (shared_tables.event_type_anomalies, R.EVENT_TYPE_ANOMALIES),
    (shared_tables.user_event_anomalies, R.USER_EVENT_ANOMALIES),
    (shared_tables.supplier_top_anomalies, R.SUPPLIER_TOP_ANOMALIES),
    (shared_tables.supplier_capped_series, R.SUPPLIER_CAPPED_SERIES),
]

if hasattr(jobs, "curated_load"):
    CASES += [
        (jobs.nightly_scan, R.ANOMALIES),
        (jobs.curated_load, R.CURATED_ROWS),
        (jobs.flagged_export, R.FLAGGED_ROWS),
        (jobs.dashboard_report, R.TOP_ANOMALIES),
        (jobs.incremental_refresh, R.ANOMALIES),
        (jobs.state_merge, R.LATEST_VERSIONS),
        (jobs.dashboard_run, R.DASHBOARD_RUN),
        (jobs.repair_timestamps, R.REPAIRED_ROWS),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    cols, want = duck(data_dir, sql)
    assert got.columns == cols
    ok, why = same_rows(spark_rows(got), want)
    assert ok, why
