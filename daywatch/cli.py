"""Run one job over a folder of parquet tables and write its result.

    spark-submit daywatch/cli.py anomalies /data/feed --out /data/results/anomalies
    spark-submit daywatch/cli.py dashboard-report --table main.feed --table feed --start 2025-03-01 --z 2.5 --order OS-1
    python -m daywatch.cli --list

The result is written as parquet (replacing an earlier result at ``--out``) or,
without ``--out``, its first rows are printed.  The dashboard report also takes a
date range, thresholds and orders, and reads a catalog table where one is named.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators.scoring import DEFAULT, Thresholds
from daywatch.plans import classifier, detector, feed, jobs, shared_tables, sweeps

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "normalise": feed.normalise_feed,
    "quarantine": feed.quarantine_malformed,
    "legacy-epoch": feed.legacy_epoch,
    "verify-sources": feed.verify_sources,
    "date-bounds": feed.feed_date_bounds,
    "picklist": feed.order_picklist,
    "daily-counts": detector.order_daily_counts,
    "daily-scores": detector.order_daily_scores,
    "baselines": detector.order_baselines,
    "anomalies": detector.order_anomalies,
    "dips": detector.dips,
    "flagged-days": detector.flagged_order_days,
    "flagged-transactions": detector.flagged_rows,
    "top-anomalies": detector.ranked_anomalies,
    "headline": detector.headline,
    "annotated-series": detector.annotated_series,
    "history": detector.anomaly_history,
    "calendar": detector.flag_calendar,
    "enriched": detector.enriched_anomalies,
    "workshop-summary": detector.workshop_summary,
    "review-queue": detector.review_queue,
    "workshop-anomalies": detector.workshop_anomalies,
    "service-code-anomalies": detector.service_code_anomalies,
    "vehicle-anomalies": detector.vehicle_anomalies,
    "segment-anomalies": detector.segment_anomalies,
    "legacy-anomalies": detector.legacy_anomalies,
    "combined-anomalies": detector.combined_anomalies,
    "amount-anomalies": detector.amount_anomalies,
    "local-day-anomalies": detector.local_day_anomalies,
    "canonical-anomalies": detector.canonical_anomalies,
    "latest-versions": detector.latest_versions,
    "deduplicated-anomalies": detector.deduplicated_anomalies,
    "trailing-anomalies": detector.trailing_anomalies,
    "trimmed-anomalies": detector.trimmed_anomalies,
    "robust-anomalies": detector.robust_anomalies,
    "approx-distinct": detector.approx_distinct_orders,
    "approx-quantiles": detector.approx_quantiles,
    "heavy-orders": detector.heavy_orders,
    "unknown-orders": detector.unknown_orders,
    "redeliveries": detector.redelivery,
    "late-arrivals": detector.late_profile,
    "restatements": detector.restatements,
    "review-labels": sweeps.review_labels,
    "settings-sweep": sweeps.settings_sweep,
    "settings-metrics": sweeps.settings_metrics,
    "review-agreement": sweeps.review_agreement,
    "fraud-scores": classifier.fraud_scores,
    "dashboard-report": jobs.dashboard_report,
    "nightly-scan": jobs.nightly_scan,
    "curated-load": jobs.curated_load,
    "export-flagged": jobs.flagged_export,
    "incremental-refresh": jobs.incremental_refresh,
    "state-merge": jobs.state_merge,
    "supplier-anomalies": shared_tables.supplier_shipment_anomalies,
    "customer-order-anomalies": shared_tables.customer_order_anomalies,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daywatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as parquet, replacing an earlier result")
    report = parser.add_argument_group("dashboard-report")
    report.add_argument("--table", action="append", help="catalog table to read instead of a folder; repeat it for names to try next")
    report.add_argument("--start", help="first day, as YYYY-MM-DD")
    report.add_argument("--end", help="last day")
    report.add_argument("--z", type=float, default=DEFAULT.z, help="least |z| of a flagged day")
    report.add_argument("--min-days", type=int, default=DEFAULT.min_days, help="least number of active days of an order")
    report.add_argument("--min-count", type=int, default=DEFAULT.min_count, help="least number of transactions on a flagged day")
    report.add_argument("--order", action="append", help="order to report on; repeat it for more (default: all)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    on_dashboard = args.job == "dashboard-report"
    if args.job not in JOBS or not (args.data_dir or (on_dashboard and args.table)):
        parser.error("give a job from --list and a data folder")
    settings = {"t": Thresholds(args.z, args.min_days, args.min_count), "start": args.start, "end": args.end, "entities": args.order}
    if not on_dashboard and (args.table or settings != {"t": DEFAULT, "start": None, "end": None, "entities": None}):
        parser.error("only dashboard-report takes a table, dates, thresholds and orders")
    session = spark or SparkSession.builder.appName(f"daywatch {args.job}").getOrCreate()
    if on_dashboard and args.table:
        result = jobs.table_report(session, args.table, **settings)
    elif on_dashboard:
        result = jobs.dashboard_report(session, args.data_dir, **settings)
    else:
        result = JOBS[args.job](session, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
